"""Helpers for controlling and inspecting DataFrame partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.schemas import SEQ


def repartition_evenly(
    df: DataFrame, num_partitions: int, unique_col: str = SEQ
) -> DataFrame:
    """Distribute rows evenly across partitions, regardless of key skew.

    Hash partitioning on a unique column is deterministic across task retries and avoids the sort
    that Spark needs to make round-robin partitioning deterministic.
    """
    return df.repartition(num_partitions, unique_col)


def repartition_by_keys(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition rows so that equal keys, including nulls, share a partition."""
    return df.repartition(num_partitions, *keys)


def with_partition_id(df: DataFrame, output_col: str = "partition_no") -> DataFrame:
    """Add a column with each row's Spark partition ID."""
    return df.withColumn(output_col, F.spark_partition_id())
