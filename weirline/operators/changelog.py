"""Represent result updates as a changelog of additions and retractions.

A consumer materializes the current result by deleting retracted rows and inserting added rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.operators.measures import Measures
from weirline.operators.scan import OrderedScan

IS_ADD = "is_add"


def row_changes(
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    result_exprs: Mapping[str, Column],
) -> OrderedScan:
    """Build a scan that, for each row, retracts the key's previous result and adds the new one.

    ``result_exprs`` maps output column names to expressions over the running measures. The first
    row of a key emits no retraction.
    """
    result = F.struct(*(expr.alias(name) for name, expr in result_exprs.items()))

    def to_changelog(df: DataFrame) -> DataFrame:
        pair = F.stack(F.lit(2), F.lit(False), "_old", F.lit(True), result).alias(
            IS_ADD, "_result"
        )
        changes_df = df.select(*order, *keys, pair).filter("_result IS NOT NULL")
        return changes_df.select(*order, IS_ADD, *keys, "_result.*")

    return OrderedScan(
        keys,
        order,
        measures,
        recent=lambda window: {"_old": F.lag(result).over(window)},
        preceding=1,
        finish=to_changelog,
    )


def table_changes(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Diff two snapshots into retractions and additions. Neither may contain duplicate rows."""
    if old_df is None:
        return new_df.select(F.lit(True).alias(IS_ADD), "*")
    signed_df = union_all(
        old_df.selectExpr("*", "-1 AS _sign"), new_df.selectExpr("*", "1 AS _sign")
    )
    diff_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    return diff_df.select(F.expr(f"_sign > 0 AS {IS_ADD}"), *new_df.columns)
