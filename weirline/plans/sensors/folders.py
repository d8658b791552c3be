"""Streaming ingestion of text and CSV files of readings from a landing folder.

Files are read in order of modification time, then name, with line order preserved. They must appear
atomically, so write them elsewhere and move them in. Rerunning a job with the same output resumes
with the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.measures import max_of, row_count
from weirline.operators.scan import OrderedScan
from weirline.operators.sequences import ORDINAL
from weirline.plans.sensors.readings import SENSOR_KEYS, all_not_null
from weirline.plans.sensors.stats import stats_changelog_scan
from weirline.plans.sensors.tables import ALL_ROWS_QUERY, TEMPERATURES_SCHEMA
from weirline.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    SENSOR_LINES,
    SENSOR_READING_SCHEMA,
    SEQ,
    STRING,
    Table,
    make_schema,
)
from weirline.session import cached, run_concurrently
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.catalog import register_view_and_query
from weirline.sources.parsing import (
    IS_VALID,
    REJECTED_LINES_SCHEMA,
    filter_valid,
    parse_delimited,
    rejected,
)
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import StatefulScan

RUNNING_MAX_SCHEMA = make_schema(
    id=STRING, ordinal=BIGINT, ts=BIGINT, temperature=DOUBLE, max_temperature=DOUBLE
)
CHANGELOG_SCHEMA = make_schema(id=STRING, cnt=BIGINT, is_add=BOOLEAN, avg_temp=DOUBLE)

TEMPERATURES_QUERY = (
    "SELECT id, temperature FROM IDENTIFIER(:table) WHERE id = :sensor_id"
)


def follow_text_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream text files of ``id,ts,temperature`` lines and track each sensor's maximum temperature.

    Each reading is appended to ``readings`` with its per-sensor ``ordinal`` and the running maximum
    temperature. Lines that cannot be parsed go to ``quarantine``.
    """
    job = StreamJob(spark, "follow_text_folder", output, options)
    readings_table = AppendTable(job.folder / "readings", RUNNING_MAX_SCHEMA)
    quarantine_table = AppendTable(job.folder / "quarantine", REJECTED_LINES_SCHEMA)
    measures = {ORDINAL: row_count(), "max_temperature": max_of(F.col("temperature"))}
    stateful_scan = StatefulScan(
        OrderedScan(SENSOR_KEYS, [SEQ], measures),
        SnapshotTable(job.state),
        readings_table.write,
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        invalid_line = F.when(~F.col(IS_VALID), F.col("line"))
        with cached(
            parse_delimited(lines, SENSOR_READING_SCHEMA).withColumn(
                "line", invalid_line
            )
        ) as parsed:
            run_concurrently(
                lines.sparkSession,
                lambda: stateful_scan(filter_valid(parsed), batch_id),
                lambda: quarantine_table.write(rejected(parsed), batch_id),
            )

    job.run(job.stream(source, SENSOR_LINES, "text"), process_batch)
    return readings_table.read()


def follow_csv_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "sensor_files",
    sensor_id: str = "1009",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Register headerless ``id,ts,temperature`` CSV files as a streaming table and process it.

    Each row with a non-null id retracts its sensor's count and mean in ``changes`` and adds the new
    values. Rows matching ``sensor_id`` are selected in SQL and appended to ``temperatures``.
    """
    job = StreamJob(spark, "follow_csv_table", output, options)
    changes_table = AppendTable(job.folder / "changes", CHANGELOG_SCHEMA)
    temperatures_table = AppendTable(job.folder / "temperatures", TEMPERATURES_SCHEMA)
    stateful_scan = StatefulScan(
        stats_changelog_scan(), SnapshotTable(job.state), changes_table.write
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # In the stream's own session the view name resolves to the batch, so it is read only once.
        temperatures = register_view_and_query(
            table, batch, TEMPERATURES_QUERY, table=table, sensor_id=sensor_id
        )
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: stateful_scan(
                    batch.filter(all_not_null("id")).drop("ts"), batch_id
                ),
                lambda: temperatures_table.write(temperatures, batch_id),
            )

    csv_stream = job.stream(source, Table(table, SENSOR_READING_SCHEMA), "csv")
    job.run(
        register_view_and_query(table, csv_stream, ALL_ROWS_QUERY, table=table),
        process_batch,
    )
    return changes_table.read()
