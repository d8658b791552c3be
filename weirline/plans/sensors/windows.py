"""Per-sensor aggregations over event-time and processing-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.times import HOUR, MINUTE, SECOND
from weirline.operators.callbacks import WindowFunction, WindowRows, apply_to_windows
from weirline.operators.lateness import Lateness
from weirline.operators.measures import (
    Measures,
    finalize_mean,
    mean_measures,
    row_count,
)
from weirline.operators.quantiles import counts_and_medians
from weirline.operators.sessions import sessionize
from weirline.operators.windows import (
    COUNT,
    LAST_HOUR,
    WINDOW_END,
    SlidingWindows,
    count_by_window,
    aggregate_by_window,
    with_window_end,
)
from weirline.plans.sensors.readings import (
    READINGS_SCHEMA,
    SENSOR_KEYS,
    arrival_ms,
    all_not_null,
    load_readings,
    time_ms,
)
from weirline.schemas import BIGINT, DOUBLE, SENSOR_READINGS, SEQ, STRING, make_schema
from weirline.sinks.tables import AppendTable
from weirline.sources.tables import Source
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

WINDOW_STATS_SCHEMA = make_schema(
    id=STRING, window_end_ms=BIGINT, cnt=BIGINT, avg_temp=DOUBLE
)
COUNT_AND_MEDIAN_SCHEMA = make_schema(cnt=BIGINT, median_temp=DOUBLE)


def count_and_mean_measures() -> Measures:
    """Return the mergeable partial aggregates for the reading count and mean temperature."""
    return {COUNT: row_count(), **mean_measures("temperature")}


def tumbling_stats(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = 5 * SECOND,
    delay_ms: int = 5 * SECOND,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each sensor's reading count and mean temperature per tumbling window to ``stats``.

    A window is emitted once, when event time is ``delay_ms`` past its end. Readings that arrive
    after that are dropped as late.
    """
    job = StreamJob(spark, "tumbling_stats", output, options)
    query = WindowQuery(
        keys=SENSOR_KEYS,
        time_ms=time_ms(),
        windows=SlidingWindows.tumbling(size_ms),
        lateness=Lateness(delay_ms),
        counted=all_not_null("id"),
        measures=count_and_mean_measures(),
        finish=lambda partials: partials.withColumn(
            "avg_temp", finalize_mean("temperature")
        ),
    )
    stats = AppendTable(job.folder / "stats", WINDOW_STATS_SCHEMA)
    window_stream = WindowStream(query, job.state, stats)
    readings = job.log(source, SENSOR_READINGS).select(*READINGS_SCHEMA.names)
    job.run(readings, window_stream, at_end=window_stream.close)
    return stats.read()


def window_aggregate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sensor's count and mean temperature in 1-hour windows sliding every 5 minutes.

    For other metrics, call :func:`~weirline.operators.windows.aggregate_by_window` with different
    partial aggregates and finalizers.
    """
    readings = load_readings(spark, source, "id", "temperature")
    finalizers = {COUNT: F.col(COUNT), "avg_temp": finalize_mean("temperature")}
    return aggregate_by_window(
        readings,
        SENSOR_KEYS,
        time_ms(),
        LAST_HOUR,
        count_and_mean_measures(),
        finalizers,
    )


def session_count(
    spark: SparkSession, source: Source, *, gap_ms: int = MINUTE
) -> DataFrame:
    """Count each sensor's readings per session window.

    A session ends after more than ``gap_ms`` of inactivity.
    """
    readings = load_readings(spark, source, "id")
    return sessionize(readings, SENSOR_KEYS, time_ms(), gap_ms, {COUNT: row_count()})


def processing_time_totals(
    spark: SparkSession, source: Source, *, size_ms: int = 10 * SECOND
) -> DataFrame:
    """Count and sum each sensor's readings per processing-time window.

    ``first_ts`` is the event time of the reading that arrived first.
    """
    readings = with_window_end(
        load_readings(spark, source, "id"), arrival_ms(), size_ms
    )
    return readings.groupBy(*SENSOR_KEYS, WINDOW_END).agg(
        F.count("*").alias(COUNT),
        F.sum("temperature").alias("sum_temp"),
        F.min_by("ts", SEQ).alias("first_ts"),
    )


def processing_time_sliding(spark: SparkSession, source: Source) -> DataFrame:
    """Count each sensor's readings in 1-hour processing-time windows sliding every 5 minutes."""
    return count_by_window(
        load_readings(spark, source, "id"), SENSOR_KEYS, arrival_ms(), LAST_HOUR
    )


def compute_count_and_median(
    key: tuple, window: tuple[int, int], rows: WindowRows
) -> tuple:
    """Return a window's row count and exact median temperature (None if all values are null)."""
    non_null_count = rows.known["temperature"]
    mid_indices, mid_values, offset = (
        {(non_null_count - 1) // 2, non_null_count // 2},
        [],
        0,
    )
    for chunk in rows.chunks if non_null_count else ():
        values = chunk["temperature"]
        mid_values += [
            values[i - offset] for i in mid_indices if 0 <= i - offset < len(values)
        ]
        offset += len(values)
    return rows.count, (
        sum(value / len(mid_values) for value in mid_values) if mid_values else None
    )


def window_apply(
    spark: SparkSession,
    source: Source,
    *,
    size_ms: int = 10 * SECOND,
    function: WindowFunction = compute_count_and_median,
    columns: tuple[str, ...] = ("temperature",),
    results: StructType = COUNT_AND_MEDIAN_SCHEMA,
) -> DataFrame:
    """Apply ``function`` to each sensor's readings in each processing-time window.

    The function receives the ``columns`` of an arbitrarily large window and returns values matching
    the ``results`` schema. The default returns the row count and exact median temperature.
    """
    readings = load_readings(spark, source, "id")
    return apply_to_windows(
        readings, SENSOR_KEYS, arrival_ms(), size_ms, columns, function, results
    )


def window_medians(
    spark: SparkSession, source: Source, *, size_ms: int = HOUR
) -> DataFrame:
    """Compute each sensor's count and exact median temperature in long processing-time windows.

    Unlike :func:`window_apply`, this distributes the ranking of even a single window across tasks.
    """
    readings = with_window_end(
        load_readings(spark, source, "id"), arrival_ms(), size_ms
    )
    return counts_and_medians(
        readings, [*SENSOR_KEYS, WINDOW_END], "temperature", "median_temp"
    )
