"""Jobs that split, union and repartition sensor readings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.numbers import parse_decimal
from weirline.functions.text import split_tokens, utf16_length
from weirline.operators.columns import union_all, with_computed
from weirline.operators.layout import (
    repartition_by_keys,
    repartition_evenly,
    with_partition_id,
)
from weirline.plans.sensors.readings import (
    HIGH_TEMPERATURE,
    READINGS_SCHEMA,
    SENSOR_KEYS,
    load_readings,
)
from weirline.schemas import SENSOR_LINES, SENSOR_READING_SCHEMA, SEQ
from weirline.session import task_count, run_concurrently
from weirline.sinks.console import with_label, show
from weirline.sinks.files import save
from weirline.sources.literals import from_records
from weirline.sources.parsing import filter_valid, parse_delimited, rejected
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder

_MIN_PARTITIONS = 8


def split_by_threshold(
    readings: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those above the threshold and the rest, dropping null temperatures."""
    is_high = F.col("temperature") > threshold
    return readings.filter(is_high), readings.filter(~is_high)


def sensor_line_transforms(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = HIGH_TEMPERATURE,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Explode raw sensor lines, including invalid ones, into three kinds of rows.

    'length' holds the line length in UTF-16 code units, 'field' holds one comma-separated field and
    its position, and 'high' holds the whole line if its third field is a number above the threshold.
    """
    lines = load(spark, source, SENSOR_LINES, input_format).filter("line IS NOT NULL")
    lines = with_computed(lines, {"fields": split_tokens(F.col("line"), ",")})
    is_high = parse_decimal(F.get("fields", 2)) > threshold
    # Build one array of outputs per line so the input is read and split only once.
    outputs = F.concat(
        F.array(utf16_length(F.col("line")).cast("string")),
        "fields",
        F.when(is_high, F.array("line")).otherwise(F.array()),
    )
    exploded = lines.select(
        SEQ,
        F.size("fields").alias("fields"),
        F.posexplode(outputs).alias("item", "content"),
    )
    return exploded.selectExpr(
        SEQ,
        "CASE WHEN item = 0 THEN 'length' WHEN item > fields THEN 'high' ELSE 'field' END AS kind",
        "if(item BETWEEN 1 AND fields, item - 1, 0) AS pos",
        "content",
    )


def route_high_low(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    threshold: float = HIGH_TEMPERATURE,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Split raw sensor lines into high and low readings.

    Valid rows are written to ``readings``, partitioned into ``route=high`` and ``route=low``. Each
    partition can be read independently. Lines that cannot be parsed go to ``quarantine``.
    """
    lines = parse_delimited(
        load(spark, source, SENSOR_LINES, input_format), SENSOR_READING_SCHEMA
    )
    route = F.when(F.col("temperature") > threshold, "high").otherwise("low")
    folder = resolve_job_folder(spark, output, "route_high_low")
    routed, _ = run_concurrently(
        spark,
        lambda: save(
            filter_valid(lines).withColumn("route", route),
            folder / "readings",
            by="route",
        ),
        lambda: save(rejected(lines), folder / "quarantine"),
    )
    return routed


def merge_streams(
    spark: SparkSession, source: Source, *, threshold: float = HIGH_TEMPERATURE
) -> DataFrame:
    """Union high and low readings into one status feed. Only warnings include the temperature."""
    high, low = split_by_threshold(load_readings(spark, source), threshold)
    return union_all(
        high.selectExpr(
            SEQ, "id", "temperature", "'high temperature warning!' AS message"
        ),
        low.selectExpr(SEQ, "id", "'normal' AS message"),
    )


def union_readings(
    spark: SparkSession, source: Source, *, threshold: float = HIGH_TEMPERATURE
) -> DataFrame:
    """Union the high readings, the low readings and the full input without deduplicating."""
    readings = load_readings(spark, source).select(*READINGS_SCHEMA.names)
    return union_all(*split_by_threshold(readings, threshold), readings)


def add_literal_readings(
    readings: DataFrame,
    records: Iterable[Sequence],
    schema: StructType,
    preview: bool = False,
) -> DataFrame:
    """Union literal records with the stored readings, projected to ``schema``.

    ``label`` marks each row as 'stored' or 'literal'. If ``preview`` is set, the first rows of each
    input are also printed under its label.
    """
    dfs_by_label = {
        "stored": readings.select(*schema.names),
        "literal": from_records(readings.sparkSession, records, schema),
    }
    if preview:
        for label, df in dfs_by_label.items():
            show(df, label)
    return union_all(*(with_label(df, label) for label, df in dfs_by_label.items()))


def redistribute_readings(
    spark: SparkSession, source: Source, *, partitions: int | None = None
) -> DataFrame:
    """Return each reading's partition id under two partitioning strategies.

    'spread' is balanced regardless of key skew. 'by_key' co-locates each sensor's readings, so it
    inherits any skew across sensors. Both default to at least eight partitions.
    """
    if partitions is None:
        partitions = max(_MIN_PARTITIONS, task_count(spark))
    readings = load_readings(spark, source).select(*READINGS_SCHEMA.names)
    balanced = with_partition_id(repartition_evenly(readings, partitions))
    by_key = with_partition_id(repartition_by_keys(readings, partitions, SENSOR_KEYS))
    return union_all(
        balanced.selectExpr("'spread' AS layout", "*"),
        by_key.selectExpr("'by_key' AS layout", "*"),
    )
