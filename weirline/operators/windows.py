"""Tumbling and sliding time windows.

Input rows are never duplicated per window. They are pre-aggregated into *spans*: partial
aggregates for all rows of a key that share the same first and last window. Only the spans, whose
count depends on keys and time range rather than event volume, are then exploded into windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.times import HOUR, MINUTE, floor_to
from weirline.operators.measures import (
    Measures,
    merge_aggregates,
    partial_aggregates,
    row_count,
)
from weirline.operators.ranking import top_n

WINDOW_END = "window_end_ms"
FIRST_END = "first_end_ms"
LAST_END = "last_end_ms"
COUNT = "cnt"

_BLOCK = "_block_ms"
# Time block size in window lengths, large enough that few spans cross a block boundary.
_WINDOW_LENGTHS_PER_BLOCK = 8


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[start, end)`` of ``size_ms``, one starting at each multiple of ``slide_ms``."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("window size and slide must be positive")

    @classmethod
    def tumbling(cls, size_ms: int) -> SlidingWindows:
        """Create contiguous, non-overlapping windows."""
        return cls(size_ms, size_ms)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that a timestamp can belong to."""
        return -(-self.size_ms // self.slide_ms)

    def latest_end(self, time_ms: Column) -> Column:
        """Return the latest window end at or before ``time_ms``."""
        return floor_to(time_ms, self.slide_ms, self.size_ms)

    def first_end(self, time_ms: Column) -> Column:
        """Return the first window end after ``time_ms``."""
        return self.latest_end(time_ms) + self.slide_ms

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the last window that starts at or before ``time_ms``."""
        return floor_to(time_ms, self.slide_ms) + self.size_ms


# One-hour windows sliding every five minutes.
LAST_HOUR = SlidingWindows(HOUR, 5 * MINUTE)


def with_window_end(df: DataFrame, time_ms: Column, size_ms: int) -> DataFrame:
    """Add the end of each row's tumbling window. Rows with a null timestamp are dropped."""
    end = SlidingWindows.tumbling(size_ms).last_end(time_ms)
    return df.withColumn(WINDOW_END, end).filter(f"{WINDOW_END} IS NOT NULL")


def count_by_window(
    df: DataFrame, keys: Sequence[str], time_ms: Column, windows: SlidingWindows
) -> DataFrame:
    """Count rows per key and window. Rows with a null timestamp are dropped."""
    return sum_span_counts_by_window(
        aggregate_by_span(df, keys, time_ms, windows), keys, windows
    )


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    windows: SlidingWindows,
    measures: Measures,
    output_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate mergeable measures per key and window.

    ``output_exprs`` maps output column names to expressions over the merged measures. If omitted,
    the measures themselves are returned.
    """
    merged = merge_spans_by_window(
        aggregate_by_span(df, keys, time_ms, windows, measures), keys, windows, measures
    )
    if output_exprs is None:
        return merged
    return merged.select(
        *keys, WINDOW_END, *(expr.alias(name) for name, expr in output_exprs.items())
    )


def with_window_span(
    df: DataFrame,
    time_ms: Column,
    windows: SlidingWindows,
    closed_ms: Column | None = None,
) -> DataFrame:
    """Add the ends of each row's first and last window, dropping rows that belong to no window.

    A row with a non-null ``closed_ms`` is excluded from windows that end at or before that time.
    """
    after_ms = time_ms if closed_ms is None else F.greatest(time_ms, closed_ms)
    ends = {FIRST_END: windows.first_end(after_ms), LAST_END: windows.last_end(time_ms)}
    return df.withColumns(ends).filter(f"{FIRST_END} <= {LAST_END}")


def aggregate_by_span(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    windows: SlidingWindows,
    measures: Measures | None = None,
    closed_ms: Column | None = None,
) -> DataFrame:
    """Compute partial aggregates per key and span of windows from ``FIRST_END`` to ``LAST_END``.

    ``measures`` defaults to a row count in the ``COUNT`` column.
    """
    df = with_window_span(df, time_ms, windows, closed_ms)
    return df.groupBy(*keys, FIRST_END, LAST_END).agg(
        *partial_aggregates(measures or {COUNT: row_count()})
    )


def spans_after(spans: DataFrame, windows: SlidingWindows, time_ms: int) -> DataFrame:
    """Restrict spans to the windows that end after ``time_ms``."""
    min_end = f"{_latest_window_end(windows, time_ms) + windows.slide_ms}L"
    spans = spans.filter(f"{LAST_END} >= {min_end}")
    return spans.withColumn(FIRST_END, F.expr(f"greatest({FIRST_END}, {min_end})"))


def spans_through(spans: DataFrame, windows: SlidingWindows, time_ms: int) -> DataFrame:
    """Restrict spans to the windows that end at or before ``time_ms``."""
    max_end = f"{_latest_window_end(windows, time_ms)}L"
    spans = spans.filter(f"{FIRST_END} <= {max_end}")
    return spans.withColumn(LAST_END, F.expr(f"least({LAST_END}, {max_end})"))


def merge_spans_by_window(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows, measures: Measures
) -> DataFrame:
    """Merge spans into one row per key and window."""
    if windows.overlap == 1:
        return spans.select(*keys, F.col(LAST_END).alias(WINDOW_END), *measures)
    return (
        _explode_windows(_repartition_by_time_block(spans, keys, windows), windows)
        .groupBy(*keys, _BLOCK, WINDOW_END)
        .agg(*merge_aggregates(measures))
        .drop(_BLOCK)
    )


def sum_span_counts_by_window(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Sum ``COUNT`` like :func:`merge_spans_by_window`, but without a per-window aggregation."""
    disjoint_spans = _to_disjoint_spans(spans, keys, windows)
    return _explode_windows(disjoint_spans, windows).select(*keys, WINDOW_END, COUNT)


def rank_counts(
    spans: DataFrame,
    item_col: str,
    windows: SlidingWindows,
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` items by ``COUNT`` per window and ``group_cols`` value.

    An item outranked by ``n`` others with an identical span cannot make the top ``n`` in any of
    that span's windows, so most items are pruned before the spans are exploded.

    ``group_cols`` creates many small rankings, and a task holds too few rows of each to prune
    before a shuffle. The candidates are therefore repartitioned first, then exploded and ranked in
    the same partition. A block has at most ``n`` candidates per span, regardless of its item count.
    """
    disjoint_spans = _to_disjoint_spans(spans, [*group_cols, item_col], windows)
    candidates = top_n(disjoint_spans, [FIRST_END, LAST_END, *group_cols], item_col, n)
    rank_keys = [WINDOW_END, *group_cols]
    if group_cols:
        # Without an explicit count, AQE would coalesce partitions based on their pre-explode size.
        num_partitions = int(
            spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        candidates = _repartition_by_time_block(
            candidates, group_cols, windows, num_partitions
        )
        rank_keys.append(_BLOCK)
    counts = _explode_windows(candidates, windows).select(*rank_keys, item_col, COUNT)
    return top_n(counts, rank_keys, item_col, n).drop(_BLOCK)


def _to_disjoint_spans(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Split a key's overlapping spans into disjoint ones, each with its total per-window count.

    Uses a sweep line: each span emits a positive delta at its first window and a negative delta
    after its last. The running sum of the deltas gives the count from one delta to the next.
    """
    if windows.overlap == 1:
        return spans
    slide = f"{windows.slide_ms}L"
    deltas = _repartition_by_time_block(spans, keys, windows).selectExpr(
        "*",
        f"stack(2, {FIRST_END}, {COUNT}, {LAST_END} + {slide}, -{COUNT}) AS (_from_ms, _change)",
    )
    by_time = Window.partitionBy(*keys, _BLOCK).orderBy("_from_ms")
    return deltas.select(
        *keys,
        F.col("_from_ms").alias(FIRST_END),
        (F.lead("_from_ms").over(by_time) - windows.slide_ms).alias(LAST_END),
        F.sum("_change")
        .over(by_time.rowsBetween(Window.unboundedPreceding, 0))
        .alias(COUNT),
    ).filter(f"{COUNT} > 0 AND {FIRST_END} <= {LAST_END}")


def _explode_windows(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    ends = f"sequence({FIRST_END}, {LAST_END}, {windows.slide_ms}L)"
    return spans.selectExpr("*", f"explode({ends}) AS {WINDOW_END}")


def _latest_window_end(windows: SlidingWindows, time_ms: int) -> int:
    return time_ms - (time_ms - windows.size_ms) % windows.slide_ms


def _repartition_by_time_block(
    spans: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split spans at time block boundaries and repartition by key and block.

    A block holds a fixed number of windows, so it is a bounded unit of work for any key.
    """
    block_size_ms = _WINDOW_LENGTHS_PER_BLOCK * windows.overlap * windows.slide_ms
    first_block, last_block = (
        f"{end} - pmod({end} - {windows.size_ms}L, {block_size_ms}L)"
        for end in (FIRST_END, LAST_END)
    )
    clipped_ends = {
        FIRST_END: F.expr(f"greatest({FIRST_END}, {_BLOCK})"),
        LAST_END: F.expr(
            f"least({LAST_END}, {_BLOCK} + {block_size_ms - windows.slide_ms}L)"
        ),
    }
    blocks = (
        f"explode(sequence({first_block}, {last_block}, {block_size_ms}L)) AS {_BLOCK}"
    )
    clipped = spans.selectExpr("*", blocks).withColumns(clipped_ends)
    return (
        clipped.repartition(num_partitions, *keys, _BLOCK)
        if num_partitions
        else clipped.repartition(*keys, _BLOCK)
    )
