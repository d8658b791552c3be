"""Exact distinct counts: per window, cumulative across windows and running per row.

Each count is derived from the first occurrence of each value. That aggregate is partially computed
before the shuffle, so heavily skewed values cost no more than any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.operators.measures import row_count
from weirline.operators.scan import OrderedScan
from weirline.operators.slices import SliceBoundaries
from weirline.operators.windows import WINDOW_END
from weirline.schemas import SEQ

DISTINCT_COUNT = "distinct_cnt"
ROW_COUNT = "row_cnt"
NEW_COUNT = "new_cnt"
CUMULATIVE_COUNT = "cumulative_cnt"


def with_duplicate_flag(
    df: DataFrame, value_col: str, order: str = SEQ, output_col: str = "seen"
) -> DataFrame:
    """Flag rows whose value already appeared in an earlier row. ``order`` must be unique."""
    first_seen_df = (
        df.groupBy(value_col).agg(F.min(order).alias("_first")).select("_first")
    )
    # Use the order column as the join key to avoid skew from frequent values.
    joined_df = df.join(first_seen_df, F.col(order) == F.col("_first"), "left")
    return joined_df.withColumn(output_col, F.isnull("_first")).drop("_first")


def running_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, order: str = SEQ
) -> DataFrame:
    """Replace ``value_col`` with a running ``ROW_COUNT`` and ``DISTINCT_COUNT`` per key.

    Nulls are excluded from the distinct count. A marker row is inserted before each value's first
    occurrence, so the distinct count is the running count of markers.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    markers_df = non_null_df.groupBy(*keys, value_col).agg(F.min(order).alias(order))
    markers_df = markers_df.drop(value_col).withColumn("_is_row", F.lit(0))
    df = df.drop(value_col).withColumn("_is_row", F.lit(1))
    measures = {
        ROW_COUNT: row_count(F.expr("_is_row = 1")),
        DISTINCT_COUNT: row_count(F.expr("_is_row = 0")),
    }
    scan = OrderedScan(keys, [order, "_is_row"], measures)
    counts_df = scan(
        union_all(df, markers_df), slices=SliceBoundaries.of(df, keys, scan.order)
    )
    return counts_df.filter("_is_row = 1").drop("_is_row")


def cumulative_distinct(df: DataFrame, value_col: str) -> DataFrame:
    """Count the distinct, first-seen and cumulative distinct values per ``WINDOW_END``.

    The output columns are ``DISTINCT_COUNT``, ``NEW_COUNT`` and ``CUMULATIVE_COUNT``. The
    cumulative count includes the current window.
    """
    distinct_df = df.select(value_col, WINDOW_END).distinct()
    first_seen_df = distinct_df.groupBy(value_col).agg(
        F.min(WINDOW_END).alias(WINDOW_END)
    )
    window_counts_df = (
        union_all(
            distinct_df.selectExpr(WINDOW_END, "true AS _present"),
            first_seen_df.selectExpr(WINDOW_END, "true AS _new"),
        )
        .groupBy(WINDOW_END)
        .agg(
            F.count("_present").alias(DISTINCT_COUNT), F.count("_new").alias(NEW_COUNT)
        )
    )
    # An unpartitioned sum is safe: only one row per time window remains, whatever the input volume.
    running_frame = Window.orderBy(WINDOW_END).rowsBetween(Window.unboundedPreceding, 0)
    return window_counts_df.withColumn(
        CUMULATIVE_COUNT, F.sum(NEW_COUNT).over(running_frame)
    )
