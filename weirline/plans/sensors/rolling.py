"""Running aggregates and count windows over each sensor's readings, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weirline.operators.measures import (
    highest_row,
    max_of,
    finalize_mean,
    mean_measures,
    merge_aggregates,
    max_by_row,
    row_count,
)
from weirline.operators.scan import OrderedScan
from weirline.operators.sequences import (
    BLOCK_NO,
    aggregate_count_windows,
    row_number_scan,
    sliding_count_window_scan,
)
from weirline.plans.sensors.readings import (
    HIGH_TEMPERATURE,
    SENSOR_KEYS,
    all_not_null,
    load_readings,
    load_temperature_stream,
)
from weirline.schemas import BIGINT, DOUBLE, SENSOR_READINGS, SEQ, STRING, make_schema
from weirline.sinks.tables import AppendTable, MergedTable, SnapshotTable
from weirline.sources.tables import Source
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import StatefulScan

RUNNING_COUNTS_SCHEMA = make_schema(seq=BIGINT, id=STRING, cnt=BIGINT)
RUNNING_MAX_SCHEMA = make_schema(
    seq=BIGINT, id=STRING, max_ts=BIGINT, max_temperature=DOUBLE
)
COUNT_WINDOWS_SCHEMA = make_schema(
    id=STRING, ordinal=BIGINT, seq=BIGINT, cnt=BIGINT, avg_temp=DOUBLE
)
PROFILES_SCHEMA = make_schema(
    id=STRING,
    recent=ArrayType(make_schema(seq=BIGINT, temperature=DOUBLE)),
    high_cnt=BIGINT,
    low_cnt=BIGINT,
    max_temperature=DOUBLE,
)


def running_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """For each reading, append its sensor's running count, starting at 1, to ``counts``."""
    job = StreamJob(spark, "running_count", output, options)
    counts_table = AppendTable(job.folder / "counts", RUNNING_COUNTS_SCHEMA)
    readings = (
        job.log(source, SENSOR_READINGS).filter(all_not_null("id")).select(SEQ, "id")
    )
    stateful_scan = StatefulScan(
        row_number_scan(SENSOR_KEYS, [SEQ]),
        SnapshotTable(job.state),
        counts_table.write,
    )
    job.run(readings, stateful_scan)
    return counts_table.read()


def rolling_max_by(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """For each reading, append its sensor's maximum-temperature reading so far to ``hottest``.

    Temperature ties are broken by earliest arrival.
    """
    job = StreamJob(spark, "rolling_max_by", output, options)
    scan = OrderedScan(
        SENSOR_KEYS,
        [SEQ],
        totals={"hottest": highest_row("temperature", SEQ, "ts")},
        finish=lambda df: df.selectExpr(
            SEQ, "id", "hottest.ts AS max_ts", "hottest.temperature AS max_temperature"
        ),
    )
    max_table = AppendTable(job.folder / "hottest", RUNNING_MAX_SCHEMA)
    stateful_scan = StatefulScan(scan, SnapshotTable(job.state), max_table.write)
    job.run(load_temperature_stream(job, source, "ts"), stateful_scan)
    return max_table.read()


def rolling_reduce(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's own timestamp with its sensor's running maximum temperature."""
    readings = load_readings(spark, source, "id", "temperature")
    scan = OrderedScan(
        SENSOR_KEYS, [SEQ], {"max_temperature": max_of(F.col("temperature"))}
    )
    return scan(readings).select(SEQ, "id", "ts", "max_temperature")


def sliding_count_window(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size: int = 10,
    slide: int = 2,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append the mean of a sensor's last ``size`` readings to ``means`` every ``slide`` readings.

    A sensor's first windows may contain fewer than ``size`` readings.
    """
    job = StreamJob(spark, "sliding_count_window", output, options)
    scan = sliding_count_window_scan(
        SENSOR_KEYS, [SEQ], "temperature", size, slide, "avg_temp"
    )
    means_table = AppendTable(job.folder / "means", COUNT_WINDOWS_SCHEMA)
    stateful_scan = StatefulScan(scan, SnapshotTable(job.state), means_table.write)
    job.run(load_temperature_stream(job, source), stateful_scan)
    return means_table.read()


def tumbling_count_window(
    spark: SparkSession, source: Source, *, size: int = 10
) -> DataFrame:
    """Return each sensor's mean temperature per tumbling window of ``size`` readings."""
    readings = load_readings(spark, source, "id", "temperature")
    bounds = {"first_seq": max_by_row(F.col(SEQ)), "last_seq": max_of(F.col(SEQ))}
    windows = aggregate_count_windows(
        readings, SENSOR_KEYS, [SEQ], size, bounds | mean_measures("temperature")
    )
    return windows.select(
        "id", BLOCK_NO, *bounds, finalize_mean("temperature").alias("avg_temp")
    )


def key_profile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    keep: int = 3,
    threshold: float = HIGH_TEMPERATURE,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Incrementally maintain one summary row per sensor in ``profiles``.

    A profile contains the last ``keep`` temperatures (oldest first), the counts of high and low
    readings, and the maximum temperature.
    """
    if keep < 1:
        raise ValueError("a profile keeps at least one temperature")
    job = StreamJob(spark, "key_profile", output, options)
    temperature = F.col("temperature")
    measures = {
        "high_cnt": row_count(temperature > threshold),
        "low_cnt": row_count(temperature <= threshold),
        "max_temperature": max_of(temperature),
    }
    scan = OrderedScan(SENSOR_KEYS, [SEQ], measures, preceding=keep)
    # collect_list is bounded: each sensor has its stored profile plus at most `keep` new readings.
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    recent = F.reverse(F.slice(newest_first, 1, keep)).alias("recent")
    profiles_table = MergedTable(
        job.folder / "profiles",
        PROFILES_SCHEMA,
        lambda partials: partials.groupBy(*SENSOR_KEYS).agg(
            recent, *merge_aggregates(measures)
        ),
    )

    def update_profiles(readings: DataFrame, batch_id: int) -> None:
        reading_array = F.when(F.isnotnull(SEQ), F.array(F.struct(SEQ, "temperature")))
        summary = scan.summary(scan.contributions(readings))
        profiles_table.write(
            summary.select(*SENSOR_KEYS, reading_array.alias("recent"), *measures),
            batch_id,
        )

    job.run(load_temperature_stream(job, source), update_profiles)
    return profiles_table.read().selectExpr(
        *SENSOR_KEYS, "recent.temperature AS recent_temps", *measures
    )
