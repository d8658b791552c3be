"""Maximum-temperature reading per tumbling window, with late data handling.

A window of ``size_ms`` fires when event time is ``delay_ms`` past its end. Readings can revise it
for another ``lateness_ms`` (the allowed lateness); after that they are late. Event time is the
maximum ``ts`` seen so far across all sensors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND
from weirline.operators.lateness import Lateness, WindowClock
from weirline.operators.measures import (
    Measures,
    highest_row,
    partial_aggregates,
    row_count,
)
from weirline.operators.scan import OrderedScan
from weirline.operators.slices import SliceBoundaries
from weirline.operators.windows import WINDOW_END, SlidingWindows, with_window_end
from weirline.plans.sensors.readings import (
    READINGS_SCHEMA,
    SENSOR_KEYS,
    all_not_null,
    load_readings,
    time_ms,
)
from weirline.schemas import BIGINT, DOUBLE, SENSOR_READINGS, SEQ, STRING, make_schema
from weirline.session import cached
from weirline.sinks.files import save, save_all
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.tables import Source
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

WINDOW_SIZE_MS = 5 * SECOND
WATERMARK_DELAY_MS = SECOND
ALLOWED_LATENESS_MS = 500

WINDOW_MAX_SCHEMA = make_schema(
    id=STRING, window_end_ms=BIGINT, seq=BIGINT, ts=BIGINT, temperature=DOUBLE
)

_WINDOW_KEYS = (*SENSOR_KEYS, WINDOW_END)


def tumbling_max_by(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = WINDOW_SIZE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Write each sensor's maximum reading per window to ``hottest`` and late readings to ``late``.

    Temperature ties are broken by earliest arrival.
    """
    policy = Lateness(delay_ms, lateness_ms)
    readings = _load_readings_with_lateness(spark, source, size_ms, [policy]).filter(
        all_not_null("temperature")
    )
    # Each late reading forms its own group, so a single aggregation produces both outputs.
    late_seq = F.when(policy.has_closed(F.col(WINDOW_END)), F.col(SEQ)).alias(
        "late_seq"
    )
    folder = resolve_job_folder(spark, output, "tumbling_max_by")
    with cached(
        readings.groupBy(*_WINDOW_KEYS, late_seq).agg(
            *partial_aggregates(_max_temperature_measures())
        )
    ) as groups:
        max_df = _flatten_max_reading(groups.filter("late_seq IS NULL"))
        late_df = _flatten_max_reading(groups.filter(all_not_null("late_seq"))).select(
            *READINGS_SCHEMA.names, WINDOW_END
        )
        return save_all(folder, hottest=max_df, late=late_df)["hottest"]


def tumbling_max_by_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = WINDOW_SIZE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each sensor's maximum reading per window to ``hottest`` as the windows close.

    Windows that have fired but can still be revised are written to ``provisional``, and late
    readings are appended to ``late``. The final outputs match those of :func:`tumbling_max_by`.
    """
    job = StreamJob(spark, "tumbling_max_by_stream", output, options)
    query = WindowQuery(
        keys=SENSOR_KEYS,
        time_ms=time_ms(),
        windows=SlidingWindows.tumbling(size_ms),
        lateness=Lateness(delay_ms, lateness_ms),
        counted=all_not_null("id", "temperature"),
        measures=_max_temperature_measures(),
        finish=_flatten_max_reading,
    )
    max_table = AppendTable(job.folder / "hottest", WINDOW_MAX_SCHEMA)
    window_stream = WindowStream(
        query,
        job.state,
        max_table,
        late=AppendTable(job.folder / "late", READINGS_SCHEMA),
        provisional=SnapshotTable(job.folder / "provisional", WINDOW_MAX_SCHEMA),
    )
    readings = job.log(source, SENSOR_READINGS).select(*READINGS_SCHEMA.names)
    job.run(readings, window_stream, at_end=window_stream.close)
    return max_table.read()


def late_readings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = WINDOW_SIZE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Write readings that arrived after their window closed to ``late``, with the window end."""
    policy = Lateness(delay_ms, lateness_ms)
    readings = _load_readings_with_lateness(spark, source, size_ms, [policy]).filter(
        all_not_null("temperature")
    )
    return save(
        _late(readings, policy),
        resolve_job_folder(spark, output, "late_readings") / "late",
    )


def window_with_lateness(
    spark: SparkSession,
    source: Source,
    *,
    size_ms: int = WINDOW_SIZE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Return the maximum reading emitted by each window firing, numbered by ``firing_no``.

    On-time readings share a single firing. Each further reading within the allowed lateness
    triggers another, even if the maximum is unchanged.
    """
    policy = Lateness(delay_ms, lateness_ms)
    window_end = F.col(WINDOW_END)
    readings = _load_readings_with_lateness(spark, source, size_ms, [policy])
    readings = readings.filter(
        all_not_null("temperature") & ~policy.has_closed(window_end)
    )
    # On-time readings can be reduced to their maximum, which arrived before any revision.
    revision_seq = F.when(policy.has_fired(window_end), F.col(SEQ)).alias("revision")
    trigger_readings = (
        readings.groupBy(*_WINDOW_KEYS, revision_seq)
        .agg(*partial_aggregates(_max_temperature_measures()))
        .selectExpr(*_WINDOW_KEYS, "revision IS NOT NULL AS is_revision", "hottest.*")
    )
    scan = OrderedScan(
        _WINDOW_KEYS, [SEQ], {"firing_no": row_count(), **_max_temperature_measures()}
    )
    firings = scan(
        trigger_readings,
        slices=SliceBoundaries.of(
            readings.filter(policy.has_fired(window_end)), _WINDOW_KEYS, [SEQ]
        ),
    )
    return firings.select(
        *_WINDOW_KEYS, "firing_no", "is_revision", "hottest.seq", "hottest.temperature"
    )


def watermark_bounded(
    spark: SparkSession,
    source: Source,
    *,
    delays_ms: tuple[int, ...] = (0, SECOND, 5 * SECOND),
    size_ms: int = WINDOW_SIZE_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Count on-time, revising and late readings per sensor and delay, for tuning the watermark."""
    policies = [Lateness(delay, lateness_ms) for delay in dict.fromkeys(delays_ms)]
    window_end = F.col(WINDOW_END)
    outcomes = []
    for policy in policies:
        fired_count = F.count_if(policy.has_fired(window_end))
        closed_count = F.count_if(policy.has_closed(window_end))
        outcome = F.struct(
            F.lit(policy.delay_ms).cast("bigint").alias("delay_ms"),
            (F.count("*") - fired_count).alias("on_time_cnt"),
            (fired_count - closed_count).alias("revision_cnt"),
            closed_count.alias("late_cnt"),
        )
        outcomes.append(outcome)
    return (
        _load_readings_with_lateness(spark, source, size_ms, policies)
        .groupBy(*SENSOR_KEYS)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*SENSOR_KEYS, F.inline("outcomes"))
    )


def _load_readings_with_lateness(
    spark: SparkSession, source: Source, size_ms: int, policies: Sequence[Lateness]
) -> DataFrame:
    """Load readings with an id and event time, adding the columns the lateness policies need."""
    clock = WindowClock(
        load_readings(spark, source),
        time_ms(),
        SlidingWindows.tumbling(size_ms),
        policies,
    )
    return with_window_end(
        clock.marked_rows().filter(all_not_null("id")), time_ms(), size_ms
    )


def _max_temperature_measures() -> Measures:
    return {"hottest": highest_row("temperature", SEQ, "ts")}


def _flatten_max_reading(windows: DataFrame) -> DataFrame:
    return windows.select(
        *_WINDOW_KEYS, "hottest.seq", "hottest.ts", "hottest.temperature"
    )


def _late(readings: DataFrame, policy: Lateness) -> DataFrame:
    return readings.filter(policy.has_closed(F.col(WINDOW_END))).select(
        *READINGS_SCHEMA.names, WINDOW_END
    )
