"""Helpers for computed columns, unions and empty DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without letting downstream filters re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the expression at every reference, so
    expensive work such as parsing is repeated. A single-row generator blocks that pushdown without
    adding a shuffle or affecting code generation. Filters on other columns are still pushed down.
    """
    computed = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(computed)))


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates.

    Missing columns are filled with null. A ``None`` input represents a table that does not exist
    yet and is skipped.
    """
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df for df in dfs if df is not None),
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from downstream query plans."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)
