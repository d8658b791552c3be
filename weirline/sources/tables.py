"""Load a job's input as a batch or streaming DataFrame."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from weirline.schemas import Table
from weirline.sources.kafka import is_topic_address, read_topic
from weirline.sources.text import (
    read_csv_stream,
    read_lines_stream,
    read_csv,
    read_lines,
)

# Job input: a path, a ``kafka://servers/topic`` address, or a DataFrame with the expected columns.
Source = str | DataFrame
# Format of a path source: a dataset folder containing ``<table>.parquet``, or text or CSV files.
InputFormat = Literal["parquet", "text", "csv"]


def load(
    spark: SparkSession,
    source: Source,
    table: Table,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Load the table from ``source`` with its declared schema."""
    if isinstance(source, DataFrame):
        return source
    if is_topic_address(source):
        return read_topic(spark, source)
    if input_format == "text":
        return read_lines(spark, source)
    if input_format == "csv":
        return read_csv(spark, source, table.schema)
    if input_format == "parquet":
        return spark.read.schema(table.schema).parquet(f"{source}/{table.name}.parquet")
    raise ValueError(f"unknown input format: {input_format}")


def load_stream(
    spark: SparkSession,
    source: Source,
    table: Table,
    input_format: InputFormat,
    max_bytes: int,
    max_messages: int,
) -> DataFrame:
    """Load the table as a streaming DataFrame that also picks up newly added files.

    A micro-batch reads up to ``max_messages`` from a topic, or up to ``max_bytes`` of files but
    always at least one file.
    """
    if isinstance(source, DataFrame):
        if not source.isStreaming:
            raise ValueError("this job reads a path, a topic or a streaming DataFrame")
        return source
    if is_topic_address(source):
        return read_topic(spark, source, max_messages)
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes)
    if input_format == "text":
        return read_lines_stream(reader, source)
    if input_format == "csv":
        return read_csv_stream(reader, source, table.schema)
    if input_format == "parquet":
        # The file source requires a directory or a glob. Using a glob also matches a single file.
        return reader.schema(table.schema).parquet(f"{source}/{{{table.name}.parquet}}")
    raise ValueError(f"unknown input format: {input_format}")
