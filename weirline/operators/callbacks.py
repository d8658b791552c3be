"""Apply user-defined Python callbacks per partition or per window using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.operators.windows import WINDOW_END, with_window_end

_RESULTS_PER_BATCH = 10_000

Resource = TypeVar("Resource")


@dataclass(frozen=True)
class WindowRows:
    """All rows of one window, sorted by their columns with nulls last.

    Attributes:
        count: The number of rows.
        known: The non-null count of each column.
        chunks: A single-pass iterator of batches, each with one NumPy array per column. It does
            not have to be fully consumed. As in pandas, numeric nulls become NaN.
    """

    count: int
    known: Mapping[str, int]
    chunks: Iterator[Mapping[str, np.ndarray]]


WindowFunction = Callable[[tuple, tuple[int, int], WindowRows], Sequence[Any]]


def map_in_tasks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Resource, int], pa.RecordBatch],
    schema: StructType,
    setup: Callable[[int], Resource],
    teardown: Callable[[Resource], None],
) -> DataFrame:
    """Map Arrow batches using a resource that is opened and closed once per task.

    ``setup(partition_id)`` opens the resource before the task reads its first row, and
    ``func(batch, resource, partition_id)`` maps each input batch to one matching ``schema``.
    ``teardown(resource)`` closes the resource, even if processing fails.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        resource = setup(partition_id)
        try:
            for batch in batches:
                yield func(batch, resource, partition_id)
        finally:
            teardown(resource)

    return df.mapInArrow(process_partition, schema)


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    size_ms: int,
    columns: Sequence[str],
    func: WindowFunction,
    result_schema: StructType,
) -> DataFrame:
    """Call ``func(key, (start_ms, end_ms), window_rows)`` for each key and tumbling window.

    ``func`` must return one value per field of ``result_schema``. Windows need not fit in memory:
    Spark counts and sorts the rows, spilling to disk if needed, and Python holds one batch at a
    time. Each window is still processed by a single call, so prefer
    :func:`~weirline.operators.windows.aggregate_by_window` for mergeable aggregates.
    """
    group_cols = [*keys, WINDOW_END]
    df = with_window_end(df, time_ms, size_ms)
    schema = StructType([*(df.schema[name] for name in group_cols), *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def iter_window_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_window(batch, group_cols, columns)
        )
        for (*key, end_ms, counts), window_chunks in groupby(chunks, itemgetter(0)):
            non_null_counts = dict(zip(columns, counts[1:], strict=True))
            window_rows = WindowRows(
                counts[0], non_null_counts, map(itemgetter(1), window_chunks)
            )
            yield *key, end_ms, *func(
                tuple(key), (end_ms - size_ms, end_ms), window_rows
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_window_results(batches)
        while batch_rows := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch(
                [*map(list, zip(*batch_rows, strict=True))], schema=arrow_schema
            )

    # Order the window so that the counts and the callback share a single sort.
    full_frame = (
        Window.partitionBy(*group_cols)
        .orderBy(*(F.asc_nulls_last(name) for name in columns))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    counts = F.array(
        *(F.count(name).over(full_frame) for name in ("*", *columns))
    ).alias("_counts")
    return df.select(*group_cols, counts, *columns).mapInArrow(
        process_partition, schema
    )


def group_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a sorted batch, using null-safe equality."""
    is_start = np.zeros(len(batch), dtype=bool)
    is_start[:1] = True
    for name in group_cols:
        current = batch[name][1:]
        previous = batch[name][:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        is_start[1:] |= np.asarray(
            pc.coalesce(pc.not_equal(current, previous), null_mismatch)
        )
    return np.flatnonzero(is_start)


def _split_batch_by_window(
    batch: pa.RecordBatch, group_cols: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``((*group_values, counts), column_arrays)`` for each window in a sorted batch."""
    starts = group_starts(batch, group_cols)
    headers = zip(
        *batch.select([*group_cols, "_counts"]).take(starts).to_pydict().values(),
        strict=True,
    )
    arrays = {name: np.asarray(batch[name]) for name in columns}
    for header, (start, stop) in zip(
        headers, pairwise([*starts.tolist(), len(batch)]), strict=True
    ):
        yield header, {name: array[start:stop] for name, array in arrays.items()}
