"""Streaming event-time windows whose results are independent of batch boundaries.

Spark's watermark advances once per batch and silently drops late rows. Here each row is checked
against its own high-water mark (see :mod:`weirline.operators.lateness`), and late rows can be kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.times import NEG_INFINITY_MS
from weirline.operators.columns import union_all
from weirline.operators.lateness import HIGH_WATER_MARK, Lateness, WindowClock
from weirline.operators.measures import (
    Measures,
    merge_aggregates,
    partial_aggregates,
    row_count,
)
from weirline.operators.windows import (
    COUNT,
    FIRST_END,
    LAST_END,
    SlidingWindows,
    rank_counts,
    spans_after,
    spans_through,
    merge_spans_by_window,
    sum_span_counts_by_window,
    with_window_span,
)
from weirline.session import cached, run_concurrently
from weirline.sinks.base import Sink
from weirline.sinks.tables import SnapshotTable
from weirline.storage import Folder


@dataclass(frozen=True)
class WindowQuery:
    """Specification of a windowed aggregation.

    Attributes:
        keys: The grouping columns within a window.
        time_ms: The event time. All rows advance the high-water mark, even those filtered out.
        windows: The window size and slide.
        lateness: How long a window accepts rows after its end.
        counted: The predicate selecting the rows to aggregate.
        measures: The aggregates to compute. Defaults to the row count, as ``COUNT``.
        ranks: If set, keep only the top N values of the last key, ranked by row count.
        finish: A final transformation applied to the results of complete windows.
    """

    keys: Sequence[str]
    time_ms: Column
    windows: SlidingWindows
    lateness: Lateness
    counted: Column
    measures: Measures | None = None
    ranks: int | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None


class WindowStream:
    """Writes each window's result once, when it closes, and keeps state only for open windows.

    Args:
        query: The windowed aggregation to compute.
        state_folder: The state location for open windows.
        results: Sink for final results.
        late: Sink for rows that match ``query.counted`` but arrive after all their windows close.
        provisional: Sink for results that late rows may still update, written on every batch.
    """

    def __init__(
        self,
        query: WindowQuery,
        state_folder: Folder,
        results: Sink,
        late: Sink | None = None,
        provisional: Sink | None = None,
    ):
        self._query = query
        self._measures = query.measures or {COUNT: row_count()}
        self._open = SnapshotTable(state_folder)
        self._results = results
        self._late = late
        self._provisional = provisional

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        query = self._query
        windows = self._query.windows
        lateness = self._query.lateness
        prev_high_water_ms = self._open.note_before(
            batch_id, "high_water_ms", NEG_INFINITY_MS
        )
        clock = WindowClock(
            batch, query.time_ms, windows, [lateness], prev_high_water_ms
        )
        rows = clock.marked_rows().filter(query.counted)
        spans = self._with_new_rows(self._open.before(batch_id), rows)
        high_water_ms = clock.final_ms()
        open_spans = spans_after(spans, windows, high_water_ms - lateness.total_ms)

        def write_results(sink: Sink, spans: DataFrame, delay_ms: int) -> None:
            sink.write(
                self._finished(spans_through(spans, windows, high_water_ms - delay_ms)),
                batch_id,
            )

        writes = [
            partial(write_results, self._results, spans, lateness.total_ms),
            partial(
                self._open.replace, open_spans, batch_id, high_water_ms=high_water_ms
            ),
        ]
        if self._provisional:
            writes.append(
                partial(write_results, self._provisional, open_spans, lateness.delay_ms)
            )
        if self._late:
            late_rows = rows.filter(
                lateness.has_closed(windows.last_end(query.time_ms))
            )
            writes.append(partial(self._late.write, late_rows, batch_id))
        with cached(spans):
            run_concurrently(batch.sparkSession, *writes)

    def close(self) -> None:
        """Flush the remaining open windows at end of input."""
        batch_id = self._open.next_batch_id()
        spans = self._open.before(batch_id)
        if spans is None:
            return
        results = self._finished(spans)
        self._results.write(results, batch_id)
        if self._provisional:
            self._provisional.write(results.limit(0), batch_id)

    def _with_new_rows(self, spans: DataFrame | None, rows: DataFrame) -> DataFrame:
        query = self._query
        span_keys = [*self._query.keys, FIRST_END, LAST_END]
        closed_through_ms = F.col(HIGH_WATER_MARK) - query.lateness.total_ms
        rows = with_window_span(rows, query.time_ms, query.windows, closed_through_ms)
        new_spans = rows.groupBy(*span_keys).agg(*partial_aggregates(self._measures))
        if spans is None:
            return new_spans
        return (
            union_all(new_spans, spans)
            .groupBy(*span_keys)
            .agg(*merge_aggregates(self._measures))
        )

    def _finished(self, spans: DataFrame) -> DataFrame:
        query = self._query
        if query.ranks is not None:
            *group_keys, item_key = query.keys
            per_window = rank_counts(
                spans, item_key, query.windows, query.ranks, group_keys
            )
        elif query.measures is None:
            per_window = sum_span_counts_by_window(spans, query.keys, query.windows)
        else:
            per_window = merge_spans_by_window(
                spans, query.keys, query.windows, query.measures
            )
        return query.finish(per_window) if query.finish else per_window
