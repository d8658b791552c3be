"""Batch and streaming readers for plain text and CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from weirline.schemas import SEQ

# Headerless RFC 4180 CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads fields matching `nullValue` as null, which by default includes `""`. With a sentinel
# that never matches, only unquoted empty fields are null.
KEEP_EMPTY_STRINGS = {"nullValue": uuid.uuid4().hex}

_SPLIT_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")
# File streams ingest files in order of modification time.
_STREAM_SPLIT_COLUMNS = ("_metadata.file_modification_time", *_SPLIT_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files, assigning a 1-based ``seq`` across files in name order."""
    lines = _as_lines(spark.read.text(str(path)), _SPLIT_COLUMNS)
    return numbered(lines, compute_split_end_seqs(lines))


def read_lines_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream lines from a folder. ``seq`` holds the file split until :func:`numbered` is called."""
    return _as_lines(reader.text(str(path)), _STREAM_SPLIT_COLUMNS)


def read_csv_stream(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_lines_stream`, but parse rows as :func:`read_csv` does in multiline mode.

    An existing ``seq`` column in the files is preserved.
    """
    df = (
        reader.schema(schema)
        .options(**_csv_read_options(line_breaks=True))
        .csv(str(path))
    )
    return (
        df
        if SEQ in schema.names
        else df.select(F.struct(*_STREAM_SPLIT_COLUMNS).alias(SEQ), "*")
    )


def needs_sequence_numbers(df: DataFrame) -> bool:
    """Return whether ``seq`` still holds a file split identifier."""
    return SEQ in df.columns and isinstance(df.schema[SEQ].dataType, StructType)


def compute_split_end_seqs(df: DataFrame, seq_offset: int = 0) -> DataFrame:
    """Compute ``last_seq``, the sequence number of the last row in each file split.

    Each task numbers its rows locally. The per-split row counts then provide the global offsets,
    which avoids sorting the rows.
    """
    splits = (
        _with_monotonic_id(df)
        .groupBy(SEQ)
        .agg(F.count("*").alias("_rows"), F.max("_number").alias("_last"))
    )
    return splits.withColumn(
        "last_seq", seq_offset + F.sum("_rows").over(Window.orderBy(SEQ))
    )


def numbered(df: DataFrame, split_ends: DataFrame) -> DataFrame:
    """Replace the split in ``seq`` with a row number, using :func:`compute_split_end_seqs`."""
    row_number = F.expr("_number - _last + last_seq")
    joined = _with_monotonic_id(df).join(split_ends, SEQ, "left")
    return joined.withColumn(SEQ, row_number).select(*df.columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Read headerless CSV files. Unquoted empty fields are null, and ``""`` is an empty string.

    The read fails on any row that does not match the schema. ``line_breaks`` allows multiline
    quoted fields, but limits parallelism to one task per file.
    """
    return (
        spark.read.schema(schema)
        .options(**_csv_read_options(line_breaks))
        .csv(str(path))
    )


def _csv_read_options(line_breaks: bool) -> dict[str, str]:
    options = {**CSV_OPTIONS, **KEEP_EMPTY_STRINGS, "mode": "FAILFAST"}
    return options | ({"multiLine": "true", "lineSep": "\n"} if line_breaks else {})


def _as_lines(text_df: DataFrame, split_columns: tuple[str, ...]) -> DataFrame:
    return text_df.select(
        F.struct(*split_columns).alias(SEQ), F.col("value").alias("line")
    )


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_number", F.monotonically_increasing_id())
