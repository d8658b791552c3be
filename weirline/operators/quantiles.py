"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.measures import sum_of
from weirline.operators.scan import OrderedScan
from weirline.operators.windows import COUNT


def counts_and_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's total row ``COUNT`` and the exact median of its non-null values.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This function
    instead ranks the values in slices and selects the middle ranks.
    """
    group_key = F.struct(*keys).alias("_group")
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias(COUNT), F.count(value_col).alias("_values")
    )
    counts_df = counts_df.select("*", group_key)
    non_null_df = df.filter(F.col(value_col).isNotNull())
    ranked_df = (
        non_null_df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
        .transform(OrderedScan(keys, [value_col], {"_rank": sum_of(F.col("_copies"))}))
        .select(group_key, value_col, "_copies", "_rank")
    )
    low, high = F.min(value_col), F.max(value_col)
    medians_df = (
        ranked_df.join(counts_df.select("_group", "_values"), "_group")
        .filter("2 * (_rank - _copies) <= _values AND _values <= 2 * _rank")
        .groupBy("_group")
        .agg(F.when(low == high, low).otherwise(low / 2 + high / 2).alias(output_col))
    )
    return counts_df.join(medians_df, "_group", "left").select(*keys, COUNT, output_col)
