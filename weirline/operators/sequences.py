"""Rolling aggregates, count windows and comparisons with the previous row.

Most functions return an :class:`~weirline.operators.scan.OrderedScan`. Apply it directly to a batch
DataFrame, or to a stream through :class:`~weirline.streaming.scans.StatefulScan`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from weirline.operators.measures import Measures, partial_aggregates, row_count
from weirline.operators.scan import OrderedScan
from weirline.operators.windows import COUNT

ORDINAL = "ordinal"
BLOCK_NO = "block_no"


def row_number_scan(
    keys: Sequence[str], order: Sequence[str], output_col: str = COUNT
) -> OrderedScan:
    """Build a scan that adds a 1-based row number per key."""
    return OrderedScan(keys, order, {output_col: row_count()})


def lag_scan(keys: Sequence[str], order: Sequence[str], *columns: str) -> OrderedScan:
    """Build a scan that adds ``previous_<column>``: each column's value in the key's previous row."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": F.lag(name).over(window) for name in columns}

    return OrderedScan(keys, order, recent=build_lag_columns, preceding=1)


def is_jump(value_col: str, threshold: float) -> Column:
    """Return whether the absolute change exceeds ``threshold``. Apply :func:`lag_scan` first."""
    return F.abs(F.col(value_col) - F.col(f"previous_{value_col}")) > threshold


def jump_filter_scan(
    keys: Sequence[str], order: Sequence[str], value_col: str, threshold: float
) -> OrderedScan:
    """Build a scan that keeps rows whose value differs from the previous by over ``threshold``."""
    exceeds_threshold = is_jump(value_col, threshold)
    return replace(
        lag_scan(keys, order, value_col), finish=lambda df: df.filter(exceeds_threshold)
    )


def moving_mean_scan(
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    size: int,
    output_col: str,
) -> OrderedScan:
    """Build a scan that adds ``COUNT`` and a moving mean named ``output_col``.

    The frame covers the current row and up to ``size - 1`` preceding rows.
    """
    if size < 1:
        raise ValueError("a frame holds at least one row")

    def build_frame_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - size, 0)
        return {
            COUNT: F.count(order[0]).over(frame),
            output_col: F.avg(value_col).over(frame),
        }

    return OrderedScan(
        keys, order, recent=build_frame_stats, preceding=max(size - 1, 1)
    )


def sliding_count_window_scan(
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    size: int,
    slide: int,
    output_col: str,
) -> OrderedScan:
    """Build a :func:`moving_mean_scan` that emits every ``slide``-th row of a key.

    ``ORDINAL`` holds the row number within the key.
    """
    if slide < 1:
        raise ValueError("a window slides by at least one row")
    return replace(
        moving_mean_scan(keys, order, value_col, size, output_col),
        totals={ORDINAL: row_count()},
        finish=lambda df: df.filter(f"{ORDINAL} % {slide} = 0"),
    )


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    measures: Measures,
) -> DataFrame:
    """Aggregate tumbling windows of ``size`` rows per key, dropping an incomplete final window."""
    if size < 1:
        raise ValueError("a block holds at least one row")
    return (
        df.transform(row_number_scan(keys, order, ORDINAL))
        .groupBy(*keys, F.expr(f"({ORDINAL} - 1) div {size} + 1").alias(BLOCK_NO))
        .agg(*partial_aggregates({**measures, "_rows": row_count()}))
        .filter(f"_rows = {size}")
        .drop("_rows")
    )
