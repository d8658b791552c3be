"""Select the first, last or top N rows per group, and format rankings as text reports.

Spark optimizes a filter on ``row_number`` into a per-group limit that each task applies before the
shuffle, so these operators scale to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.text import fill_template
from weirline.functions.times import format_time

RANK = "row_num"

# Report layout: the timestamp format, the line for each rank and the trailing separator.
_REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"
_REPORT_LINE_TEMPLATE = "NO {}: {} = {} {} = {}\n"
_REPORT_SEPARATOR = "=" * 36


@dataclass(frozen=True)
class ReportLabels:
    """Report labels for the window end, the ranked item and its count."""

    heading: str
    item: str
    count: str


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = RANK,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, with a 1-based row number in ``rank``."""
    if n < 1:
        raise ValueError("at least one row per group must be kept")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows per group by ``order``."""
    if n == 1:
        return latest_per_group(df, keys, order)
    desc_order = [F.desc(name) for name in order]
    return first_n_per_group(df, keys, desc_order, n, rank="_from_end").drop(
        "_from_end"
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per group using ``max_by``. ``order`` must be unique within a group."""
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    latest_aggs = (
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_aggs)


def top_n(
    df: DataFrame, keys: Sequence[str], item_col: str, n: int, count_col: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` items per group by count, breaking ties by ascending ``item_col``.

    The output columns are ``keys``, the rank, and then the remaining input columns.
    """
    other_cols = [name for name in df.columns if name not in keys]
    return first_n_per_group(df, keys, [F.desc(count_col), item_col], n).select(
        *keys, RANK, *other_cols
    )


def top_values(df: DataFrame, keys: Sequence[str], value_col: str, n: int) -> DataFrame:
    """Return each key's highest values as exactly ``n`` ranked rows, padded with nulls if needed.

    Tied values get separate ranks.
    """
    top_df = first_n_per_group(
        df.select(*keys, value_col), keys, [F.desc(value_col)], n
    )
    rank_structs = [
        F.struct(
            F.lit(rank).alias(RANK),
            F.max(F.when(F.col(RANK) == rank, F.col(value_col))).alias(value_col),
        )
        for rank in range(1, n + 1)
    ]
    grouped_df = top_df.groupBy(*keys).agg(F.array(*rank_structs).alias("_ranks"))
    return grouped_df.select(*keys, F.inline("_ranks"))


def format_ranking_report(
    ranked_df: DataFrame,
    window_end_col: str,
    item_col: str,
    labels: ReportLabels,
    count_col: str = "cnt",
) -> DataFrame:
    """Format a :func:`top_n` ranking as one text block per window, in a ``report`` column."""
    values = (
        F.col(RANK),
        F.lit(labels.item),
        F.col(item_col),
        F.lit(labels.count),
        F.col(count_col),
    )
    line = fill_template(_REPORT_LINE_TEMPLATE, *values)
    lines = F.sort_array(F.collect_list(F.struct(RANK, line.alias("line"))))["line"]
    report = fill_template(
        "{}{}\n{}{}\n\n",
        F.lit(labels.heading),
        format_time(F.col(window_end_col), _REPORT_TIME_FORMAT),
        F.array_join(lines, ""),
        F.lit(_REPORT_SEPARATOR),
    )
    return ranked_df.groupBy(window_end_col).agg(report.alias("report"))
