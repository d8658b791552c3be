"""Jobs that copy, export, query and ingest sensor readings using named tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND, event_time
from weirline.plans.sensors.readings import READINGS_SCHEMA, load_readings
from weirline.schemas import (
    DOUBLE,
    SENSOR_LINES,
    SENSOR_READING_SCHEMA,
    SENSOR_READINGS,
    STRING,
    make_schema,
)
from weirline.session import run_concurrently
from weirline.sinks.tables import AppendTable
from weirline.sources.catalog import (
    create_table,
    create_table_like,
    register_view_and_query,
    unique_table_name,
)
from weirline.sources.parsing import (
    REJECTED_LINES_SCHEMA,
    filter_valid,
    parse_delimited,
    rejected,
)
from weirline.sources.tables import InputFormat, Source, load
from weirline.sources.text import KEEP_EMPTY_STRINGS
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob

TEMPERATURES_SCHEMA = make_schema(id=STRING, temperature=DOUBLE)

ALL_ROWS_QUERY = "SELECT * FROM IDENTIFIER(:table)"
ONE_SENSOR_QUERY = "SELECT seq, id, ts, temperature FROM sensor WHERE id = :sensor_id"


def insert_into(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    source_table: str = "sensor_source",
    target_table: str | None = None,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Create a table with the readings' schema in ``<output>/table``, and copy all rows into it."""
    target_table = target_table or unique_table_name("sensor_copy")
    readings = load(spark, source, SENSOR_READINGS, input_format)
    all_rows = register_view_and_query(
        source_table, readings, ALL_ROWS_QUERY, table=source_table
    )
    folder = resolve_job_folder(spark, output, "insert_into") / "table"
    create_table_like(target_table, source_table, folder)
    all_rows.write.insertInto(target_table)
    return spark.table(target_table)


def export_sensor_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sensor_id: str = "1009",
    table: str | None = None,
) -> DataFrame:
    """Append one sensor's temperatures to a catalog table backed by headerless CSV files.

    If ``table`` does not exist, it is created in ``<output>/table``.
    """
    table = table or unique_table_name("sensor_extract")
    if not spark.catalog.tableExists(table):
        folder = resolve_job_folder(spark, output, "export_sensor_csv") / "table"
        create_table(table, TEMPERATURES_SCHEMA, folder, stored_as="csv")
    readings = load_readings(spark, source).filter(F.col("id") == sensor_id)
    readings.select(*TEMPERATURES_SCHEMA.names).write.insertInto(table)
    return spark.read.options(**KEEP_EMPTY_STRINGS).table(table)


def sql_on_view(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    query: str = ONE_SENSOR_QUERY,
    sensor_id: str = "1001",
    delay_ms: int = 5 * SECOND,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Query the readings stream through the ``sensor`` view and append the output to ``result``.

    The default query filters on ``:sensor_id``. Output is append-only, so Spark rejects queries
    that would update rows already written. Queries can use windowed aggregations on
    ``event_time``, which has a watermark delay of ``delay_ms``.
    """
    job = StreamJob(spark, "sql_on_view", output, options)
    readings = job.stream(source, SENSOR_READINGS, input_format)
    readings = readings.withColumn("event_time", event_time("ts"))
    readings = readings.withWatermark("event_time", f"{delay_ms} milliseconds")
    return job.append(
        register_view_and_query("sensor", readings, query, sensor_id=sensor_id),
        "result",
    )


def stream_sensor_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream raw sensor lines into the ``readings`` table, routing invalid ones to ``quarantine``.

    Each line is written exactly once, even across restarts and failures, and a run with no new
    input writes nothing. ``options`` sets the checkpoint location and trigger interval.
    """
    job = StreamJob(spark, "stream_sensor_lines", output, options)
    readings = AppendTable(job.folder / "readings", READINGS_SCHEMA)
    quarantine = AppendTable(job.folder / "quarantine", REJECTED_LINES_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_delimited(lines, SENSOR_READING_SCHEMA)
        run_concurrently(
            lines.sparkSession,
            lambda: readings.write(filter_valid(parsed), batch_id),
            lambda: quarantine.write(rejected(parsed), batch_id),
        )

    job.run(job.log(source, SENSOR_LINES, input_format), write_batch)
    return readings.read()


def run_checkpointed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Exercise checkpoint recovery: stop :func:`stream_sensor_lines` after one batch and restart it.

    The two runs share state only through the output and checkpoint folders.
    """
    output = resolve_job_folder(spark, output, "run_checkpointed").path
    first_run_options = replace(options, until="caught_up", stop_after=1)
    stream_sensor_lines(
        spark, source, output, input_format=input_format, options=first_run_options
    )
    return stream_sensor_lines(
        spark, source, output, input_format=input_format, options=options
    )
