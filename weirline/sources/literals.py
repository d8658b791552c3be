"""Create DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records whose values are in schema field order.

    The data is passed to Spark as an Arrow table, so reading it does not start a Python worker.
    """
    row_dicts = [dict(zip(schema.names, values, strict=True)) for values in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
