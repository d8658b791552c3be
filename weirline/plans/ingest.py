"""Ingest raw text lines into typed catalog tables.

Each job writes valid rows to ``<output>/table``, registers them in the catalog as ``table``, and
writes invalid lines to ``<output>/quarantine``. With ``strict``, invalid lines fail the job.
The result is a load report: one row per input line with ``seq``, ``is_valid`` and the typed
columns, which are null for invalid lines.

The input is read and parsed once, so the files of both outputs share one combined schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND, event_time
from weirline.operators.columns import union_all
from weirline.schemas import (
    ACCESS_LOG,
    BEHAVIOR_LINES,
    SENSOR_LINES,
    SENSOR_READING_SCHEMA,
    SEQ,
    SHOP_EVENT_SCHEMA,
)
from weirline.sinks.files import save_partitioned
from weirline.sources.catalog import create_table, unique_table_name
from weirline.sources.parsing import (
    IS_VALID,
    REJECTED_LINES_SCHEMA,
    filter_valid,
    parse_access_log,
    parse_delimited,
    fail_on_invalid,
)
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder


def ingest_behavior_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str | None = None,
    strict: bool = False,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Load shop lines ``user_id,item_id,category_id,behavior,ts`` and add their ``event_time``."""
    events = parse_delimited(
        load(spark, source, BEHAVIOR_LINES, input_format), SHOP_EVENT_SCHEMA
    )
    events = events.withColumn("event_time", event_time("ts", SECOND))
    return _ingest(events, "shop_events", output, table, strict)


def ingest_sensor_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str | None = None,
    strict: bool = False,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Load sensor lines ``id,ts,temperature`` and add their ``event_time``."""
    readings = parse_delimited(
        load(spark, source, SENSOR_LINES, input_format), SENSOR_READING_SCHEMA
    )
    readings = readings.withColumn("event_time", event_time("ts"))
    return _ingest(readings, "readings", output, table, strict)


def ingest_access_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str | None = None,
    zone: str = "UTC",
    strict: bool = False,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Load access log lines as requests, parsing timestamps in the time zone ``zone``."""
    requests = parse_access_log(load(spark, source, ACCESS_LOG, input_format), zone)
    return _ingest(requests, "requests", output, table, strict)


def _ingest(
    parsed: DataFrame,
    dataset_name: str,
    output: str | None,
    table: str | None,
    strict: bool,
) -> DataFrame:
    spark = parsed.sparkSession
    folder = resolve_job_folder(spark, output, dataset_name)
    table = table or unique_table_name(dataset_name)
    if spark.catalog.tableExists(table):
        raise ValueError(f"the table {table} already exists")
    if strict:
        parsed = fail_on_invalid(parsed)
    is_valid = F.col(IS_VALID)
    output_df = parsed.withColumn("line", F.when(~is_valid, F.col("line")))
    destination = F.when(is_valid, "table").otherwise("quarantine")
    save_partitioned(output_df, folder, destination, ["table", "quarantine"])
    create_table(table, filter_valid(parsed).schema, folder / "table")
    quarantined = spark.read.schema(REJECTED_LINES_SCHEMA).parquet(
        (folder / "quarantine").path
    )
    return union_all(
        quarantined.selectExpr(SEQ, f"false AS {IS_VALID}"),
        spark.table(table).selectExpr("*", f"true AS {IS_VALID}"),
    )
