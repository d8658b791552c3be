"""Stateful scans that compute per-row results on an ordered stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.operators.measures import max_of, max_by_row
from weirline.operators.scan import OrderedScan
from weirline.operators.slices import SliceBoundaries
from weirline.schemas import SEQ
from weirline.session import run_concurrently
from weirline.sinks.tables import PartitionedTable, SnapshotTable
from weirline.streaming.job import BatchHandler

# Summary column holding the maximum value of the first ordering column seen for each key.
LAST_POSITION = "last_position"

_OUT_OF_ORDER_MESSAGE = "a batch holds rows that belong before rows of an earlier batch"


class StatefulScan:
    """Runs a scan on each batch, resuming from the stored summary of previous batches.

    For each key, all rows in a batch must sort after those of previous batches. An out-of-order
    batch fails before writing any output.
    """

    def __init__(
        self,
        scan: OrderedScan,
        summaries: SnapshotTable | PartitionedTable,
        emit: BatchHandler,
    ):
        self._scan = scan
        self._emit = emit
        self._summaries = summaries

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scan = self._scan
        summaries = self._summaries.touched_by(batch)
        state = summaries.before(batch_id)
        slices, _ = run_concurrently(
            batch.sparkSession,
            lambda: SliceBoundaries.of(batch, scan.keys, scan.order),
            lambda: summaries.replace(self._checked_summary(batch, state), batch_id),
        )
        prev_summary = None if state is None else state.drop(LAST_POSITION)
        if prev_summary is not None and not scan.totals:
            prev_summary = prev_summary.filter(F.col(scan.order[0]).isNotNull())
        self._emit(scan(batch, prev_summary, slices), batch_id)

    def _checked_summary(self, batch: DataFrame, state: DataFrame | None) -> DataFrame:
        position = F.col(self._scan.order[0])
        bounds = {
            "_first": max_by_row(position),
            "_reached": max_of(F.when(F.lit(False), position)),
            LAST_POSITION: max_of(position),
        }
        scan = replace(self._scan, totals={**self._scan.totals, **bounds})
        prev_summary = (
            None
            if state is None
            else state.withColumn("_reached", F.col(LAST_POSITION))
        )
        summary = scan.summary(union_all(scan.contributions(batch), prev_summary))
        order_check = F.when(
            F.expr("_first < _reached"), F.raise_error(_OUT_OF_ORDER_MESSAGE)
        )
        validated = summary.withColumn(
            LAST_POSITION, order_check.otherwise(F.col(LAST_POSITION))
        )
        return validated.drop("_first", "_reached")


def advance_position(
    batch: DataFrame,
    prev_max_seq: int | None,
    bounds: tuple[int | None, int | None] | None = None,
) -> int | None:
    """Return the largest ``seq`` so far. Raise if the batch starts at or before ``prev_max_seq``.

    If the batch's minimum and maximum ``seq`` are known, pass them as ``bounds`` to avoid a read.
    """
    min_seq, max_seq = bounds or batch.agg(F.min(SEQ), F.max(SEQ)).first()
    if None not in (min_seq, prev_max_seq) and min_seq <= prev_max_seq:
        raise ValueError(_OUT_OF_ORDER_MESSAGE)
    return prev_max_seq if max_seq is None else max_seq
