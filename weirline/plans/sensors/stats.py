"""Per-sensor statistics: overall aggregates, changelogs and moving averages.

Jobs with an ``sql`` flag implement the same computation in both SQL and the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND, floor_to
from weirline.operators.changelog import row_changes, table_changes
from weirline.operators.measures import contributions, finalize_mean, merge_aggregates
from weirline.operators.ranking import RANK, top_values
from weirline.operators.scan import OrderedScan
from weirline.operators.sequences import moving_mean_scan
from weirline.operators.slices import IS_CONTEXT, SLICE, SliceBoundaries
from weirline.operators.windows import COUNT
from weirline.plans.sensors.readings import (
    SENSOR_KEYS,
    all_not_null,
    load_readings,
    time_ms,
)
from weirline.plans.sensors.windows import count_and_mean_measures
from weirline.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    SENSOR_READINGS,
    SEQ,
    STRING,
    TIMESTAMP,
    make_schema,
)
from weirline.sinks.files import write_single_csv
from weirline.sinks.tables import AppendTable, MergedTable, SnapshotTable, UpsertTable
from weirline.sources.tables import InputFormat, Source
from weirline.sources.text import read_csv
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.reorder import EventTimeReorderBuffer
from weirline.streaming.scans import StatefulScan

_STATS_FIELDS = {"id": STRING, COUNT: BIGINT, "avg_temp": DOUBLE}
STATS_SCHEMA = make_schema(**_STATS_FIELDS)
STATS_CHANGELOG_SCHEMA = make_schema(batch_no=BIGINT, is_add=BOOLEAN, **_STATS_FIELDS)
MOVING_STATS_SCHEMA = make_schema(
    seq=BIGINT, id=STRING, event_time=TIMESTAMP, cnt=BIGINT, avg_temp=DOUBLE
)

STATS_QUERY = """
    SELECT id, count(id) AS cnt, avg(temperature) AS avg_temp
    FROM {readings}
    GROUP BY id
"""

# The input is split into slices, each with copies of its preceding rows as window context.
MOVING_STATS_QUERY = f"""
    WITH framed AS (
        SELECT *, count(*) OVER recent AS cnt, avg(temperature) OVER recent AS avg_temp
        FROM {{readings}}
        WINDOW recent AS (
            PARTITION BY id, {SLICE}
            ORDER BY second_ms, seq
            ROWS BETWEEN {{preceding}} PRECEDING AND CURRENT ROW
        )
    )
    SELECT * FROM framed WHERE NOT {IS_CONTEXT}
"""

_ORDER_BY_SECOND = ("second_ms", SEQ)


def compute_sensor_stats(readings: DataFrame, sql: bool = False) -> DataFrame:
    """Aggregate a table or stream to ``STATS_SCHEMA``. Null ids form a group with a count of 0."""
    if sql:
        return readings.sparkSession.sql(STATS_QUERY, readings=readings)
    return readings.groupBy(*SENSOR_KEYS).agg(
        F.count("id").alias(COUNT), F.avg("temperature").alias("avg_temp")
    )


def group_stats(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sql: bool = False,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Upsert each sensor's running count and mean into the ``stats`` table."""
    job = StreamJob(spark, "group_stats", output, options)
    stats = UpsertTable(job.folder / "stats", STATS_SCHEMA, SENSOR_KEYS)
    readings = job.stream(source, SENSOR_READINGS, input_format)
    job.run_updates(compute_sensor_stats(readings, sql), stats.write)
    return stats.read()


def group_stats_changelog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream each sensor's count and mean as a changelog of retractions and additions.

    For each sensor in a batch, append a retraction of its previous result, if any, and its new
    result to ``changes``.
    """
    job = StreamJob(spark, "group_stats_changelog", output, options)
    measures = count_and_mean_measures()
    partials = MergedTable(
        job.state,
        None,
        lambda df: df.groupBy(*SENSOR_KEYS).agg(*merge_aggregates(measures)),
    )
    changes = AppendTable(job.folder / "changes", STATS_CHANGELOG_SCHEMA)

    def finalize_stats(df: DataFrame | None) -> DataFrame | None:
        avg_temp = finalize_mean("temperature").alias("avg_temp")
        return None if df is None else df.select(*SENSOR_KEYS, COUNT, avg_temp)

    def write_changelog(readings: DataFrame, batch_id: int) -> None:
        partials.write(
            readings.select(*SENSOR_KEYS, *contributions(measures)), batch_id
        )
        diff = table_changes(
            finalize_stats(partials.before(batch_id)), finalize_stats(partials.read())
        )
        changes.write(diff.selectExpr(f"{batch_id}L AS batch_no", "*"), batch_id)

    readings = job.log(source, SENSOR_READINGS).filter(all_not_null("id"))
    job.run(readings.select(SEQ, "id", "temperature"), write_changelog)
    return changes.read()


def to_changelog(spark: SparkSession, source: Source) -> DataFrame:
    """For every reading, retract its sensor's previous count and mean and add the new ones.

    Replaying the rows in ``seq`` order, retractions first, yields each sensor's final aggregate.
    """
    readings = load_readings(spark, source, "id").select(SEQ, "id", "temperature")
    return readings.transform(stats_changelog_scan())


def stats_changelog_scan() -> OrderedScan:
    """Build the ordered scan used by :func:`to_changelog`."""
    finalizers = {COUNT: F.col(COUNT), "avg_temp": finalize_mean("temperature")}
    return row_changes(SENSOR_KEYS, [SEQ], count_and_mean_measures(), finalizers)


def export_stats_single_file(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the per-sensor summary to the one file ``sensor_stats.csv``, for handing over.

    Another run with the same output replaces the file's content.
    """
    file = (
        resolve_job_folder(spark, output, "export_stats_single_file")
        / "sensor_stats.csv"
    )
    write_single_csv(compute_sensor_stats(load_readings(spark, source, "id")), file)
    # A null mean is written as an empty string, which Spark's CSV reader rejects as a number.
    csv_schema = make_schema(id=STRING, cnt=BIGINT, avg_temp=STRING)
    exported = read_csv(spark, file.path, csv_schema, line_breaks=True)
    return exported.withColumn("avg_temp", F.col("avg_temp").try_cast(DOUBLE))


def top_two_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sensor's two highest temperatures as two rows. Null ids form one group.

    ``unpadded_temperature`` is null if a sensor has too few values. ``top_temperature`` matches a
    top-two accumulator initialized to zero, so it is never null or negative.
    """
    top_temperatures = top_values(
        load_readings(spark, source), SENSOR_KEYS, "temperature", 2
    )
    return top_temperatures.selectExpr(
        *SENSOR_KEYS,
        RANK,
        "greatest(temperature, 0D) AS top_temperature",
        "temperature AS unpadded_temperature",
    )


def moving_stats(
    spark: SparkSession, source: Source, *, preceding: int = 2, sql: bool = False
) -> DataFrame:
    """Compute the moving count and mean temperature over the current and ``preceding`` rows.

    Each sensor's readings are ordered by event time truncated to seconds, then by arrival order.
    """
    readings = _truncate_to_second(load_readings(spark, source, "id")).filter(
        all_not_null("second_ms")
    )
    if sql:
        boundaries = SliceBoundaries.of(readings, SENSOR_KEYS, _ORDER_BY_SECOND)
        sliced = boundaries.with_context(boundaries.assign(readings), preceding)
        return _with_event_time(
            spark.sql(MOVING_STATS_QUERY, readings=sliced, preceding=preceding)
        )
    return _with_event_time(readings.transform(_moving_stats_scan(preceding)))


def moving_stats_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    preceding: int = 2,
    delay_ms: int = 5 * SECOND,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append moving averages to ``stats`` once the watermark reaches their readings.

    Streaming version of :func:`moving_stats`. A reading is dropped as late if its event time,
    truncated to seconds, is at least ``delay_ms`` behind the latest truncated event time seen.
    """
    job = StreamJob(spark, "moving_stats_stream", output, options)
    stats = AppendTable(job.folder / "stats", MOVING_STATS_SCHEMA)
    stateful_scan = StatefulScan(
        _moving_stats_scan(preceding),
        SnapshotTable(job.state / "recent"),
        lambda df, batch_id: stats.write(_with_event_time(df), batch_id),
    )
    reorder_buffer = EventTimeReorderBuffer(
        job.state / "held",
        F.col("second_ms"),
        delay_ms,
        wanted=all_not_null("id"),
        handle=lambda df, batch_id, watermark_ms: stateful_scan(df, batch_id),
    )
    job.run(
        _truncate_to_second(job.log(source, SENSOR_READINGS)),
        reorder_buffer,
        at_end=reorder_buffer.close,
    )
    return stats.read()


def _truncate_to_second(readings: DataFrame) -> DataFrame:
    return readings.select(
        SEQ, "id", floor_to(time_ms(), SECOND).alias("second_ms"), "temperature"
    )


def _moving_stats_scan(preceding: int) -> OrderedScan:
    return moving_mean_scan(
        SENSOR_KEYS, _ORDER_BY_SECOND, "temperature", preceding + 1, "avg_temp"
    )


def _with_event_time(stats: DataFrame) -> DataFrame:
    stats = stats.withColumn("event_time", F.timestamp_millis("second_ms"))
    return stats.select(*MOVING_STATS_SCHEMA.names)
