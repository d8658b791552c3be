"""Alerts and timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND
from weirline.operators.rises import RiseDetector
from weirline.operators.sequences import jump_filter_scan
from weirline.plans.sensors.readings import (
    JUMP_THRESHOLD_DEGREES,
    READINGS_SCHEMA,
    SENSOR_KEYS,
    arrival_ms,
    all_not_null,
    load_readings,
    load_temperature_stream,
    time_ms,
)
from weirline.schemas import BIGINT, DOUBLE, SENSOR_READINGS, SEQ, STRING, make_schema
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.tables import Source
from weirline.streaming.clock import ProcessingTimeTimers, run_with_timers
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.reorder import EventTimeReorderBuffer
from weirline.streaming.rises import RiseAlertStream
from weirline.streaming.scans import StatefulScan

JUMP_ALERTS_SCHEMA = make_schema(
    seq=BIGINT, id=STRING, previous_temperature=DOUBLE, temperature=DOUBLE
)
RISE_ALERTS_SCHEMA = make_schema(rise_seq=BIGINT, id=STRING, alert_ms=BIGINT)
TIMER_FIRINGS_SCHEMA = make_schema(
    id=STRING, kind=STRING, due_ms=BIGINT, cnt=BIGINT, fired_ms=BIGINT
)

_TEMPERATURE_RISE_DETECTOR = RiseDetector(SENSOR_KEYS, time="ts", value="temperature")


def jump_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    threshold: float = JUMP_THRESHOLD_DEGREES,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append to ``alerts`` whenever a temperature changes by more than ``threshold`` degrees.

    Each reading is compared with the sensor's previous temperature in arrival order, whether or not
    that one triggered an alert.
    """
    job = StreamJob(spark, "jump_alerts", output, options)
    alerts_table = AppendTable(job.folder / "alerts", JUMP_ALERTS_SCHEMA)
    scan = jump_filter_scan(SENSOR_KEYS, [SEQ], "temperature", threshold)
    stateful_scan = StatefulScan(scan, SnapshotTable(job.state), alerts_table.write)
    job.run(load_temperature_stream(job, source), stateful_scan)
    return alerts_table.read()


def rising_alerts(
    spark: SparkSession,
    source: Source,
    *,
    intervals_ms: tuple[int, ...] = (1, 10 * SECOND),
) -> DataFrame:
    """Find where a sensor's temperature rose and then did not fall for an event-time interval.

    Each interval is evaluated independently. A non-decreasing run of readings alerts once, at the
    time of its first rise plus the interval, even if the input ends before then.
    """
    readings = load_readings(spark, source, "id", "temperature").filter(
        time_ms().isNotNull()
    )
    return _TEMPERATURE_RISE_DETECTOR.alerts(
        _TEMPERATURE_RISE_DETECTOR.runs(readings), intervals_ms
    )


def rising_alerts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    interval_ms: int = 10 * SECOND,
    delay_ms: int = SECOND,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Detect temperatures that rise and then do not fall in a slightly out-of-order stream.

    Readings less than ``delay_ms`` late are reordered by event time; older ones are dropped. An
    alert is appended to ``alerts`` as soon as the watermark rules out any reading that could
    cancel it.
    """
    job = StreamJob(spark, "rising_alerts_stream", output, options)
    alerts_table = AppendTable(job.folder / "alerts", RISE_ALERTS_SCHEMA)
    alert_stream = RiseAlertStream(
        _TEMPERATURE_RISE_DETECTOR, interval_ms, job.state / "runs", alerts_table
    )
    is_valid = all_not_null("id", "temperature")
    reorder_buffer = EventTimeReorderBuffer(
        job.state / "held", time_ms(), delay_ms, is_valid, alert_stream
    )
    readings = job.log(source, SENSOR_READINGS).select(*READINGS_SCHEMA.names)
    job.run(readings, reorder_buffer, at_end=reorder_buffer.close)
    return alerts_table.read()


def deadline_events(
    spark: SparkSession,
    source: Source,
    *,
    after_event_ms: int = 10,
    after_arrival_ms: int = SECOND,
) -> DataFrame:
    """Return the event-time and processing-time timers that each reading registers.

    Timers are deduplicated by sensor, ``time_domain`` and ``fire_ms``.
    """
    timers = F.create_map(
        F.lit("EVENT_TIME"),
        time_ms() + after_event_ms,
        F.lit("PROCESSING_TIME"),
        arrival_ms() + after_arrival_ms,
    )
    return (
        load_readings(spark, source, "id")
        .select("id", F.explode(timers).alias("time_domain", "fire_ms"))
        .filter(all_not_null("fire_ms"))
        .distinct()
    )


def wall_clock_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    window_ms: int = 10 * SECOND,
    timer_ms: int = SECOND,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Emit per-sensor processing-time counts and timers, for readings with no usable event time.

    ``firings`` gets a 'window' row with each sensor's reading count per ``window_ms`` window, and a
    'timer' row ``timer_ms`` after each batch containing that sensor. Nothing fires early, so a run
    over a stored table blocks until the wall clock passes the end of its last window.
    """
    job = StreamJob(spark, "wall_clock_monitor", output, options)
    firings_table = AppendTable(job.folder / "firings", TIMER_FIRINGS_SCHEMA)
    sensor_ids = (
        job.stream(source, SENSOR_READINGS)
        .filter(all_not_null("id"))
        .select(*SENSOR_KEYS)
    )
    run_with_timers(
        job,
        sensor_ids,
        ProcessingTimeTimers(
            SENSOR_KEYS, window_ms, timer_ms, job.state, firings_table
        ),
    )
    return firings_table.read()
