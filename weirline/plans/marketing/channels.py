"""Event counts and reach per promotion channel. ``ts`` is in epoch milliseconds.

Uninstalls are excluded. Null channels and null behaviours form their own groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import HOUR, SECOND, epoch_ms
from weirline.operators.lateness import Lateness
from weirline.operators.measures import hll_sketch, row_count
from weirline.operators.windows import (
    COUNT,
    FIRST_END,
    LAST_END,
    LAST_HOUR,
    SlidingWindows,
    merge_spans_by_window,
    count_by_window,
    aggregate_by_span,
)
from weirline.schemas import BIGINT, BINARY, MARKETING_EVENTS, STRING, make_schema
from weirline.sinks.files import save
from weirline.sinks.tables import AppendTable, UpsertTable
from weirline.sources.tables import Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

CHANNEL_COUNTS_SCHEMA = make_schema(
    channel=STRING, behavior=STRING, window_end_ms=BIGINT, cnt=BIGINT
)
REACH_SKETCHES_SCHEMA = make_schema(
    channel=STRING, first_end_ms=BIGINT, last_end_ms=BIGINT, cnt=BIGINT, users=BINARY
)

_KEYS = ("channel", "behavior")


def is_promotion() -> Column:
    """Return a predicate that excludes uninstalls and keeps events with a null behaviour."""
    return ~F.col("behavior").eqNullSafe("UNINSTALL")


def channel_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = HOUR,
    slide_ms: int = 5 * SECOND,
) -> DataFrame:
    """Write event counts per channel, behaviour and sliding window to ``counts``."""
    events = load(spark, source, MARKETING_EVENTS).filter(is_promotion())
    counts = count_by_window(
        events, _KEYS, epoch_ms("ts"), SlidingWindows(size_ms, slide_ms)
    )
    return save(counts, resolve_job_folder(spark, output, "channel_counts") / "counts")


def channel_counts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    size_ms: int = HOUR,
    slide_ms: int = 5 * SECOND,
    delay_ms: int = SECOND,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append event counts per channel and behaviour to ``counts`` as each window closes.

    A window closes once event time is ``delay_ms`` past its end. An event is counted only in the
    windows that are still open when it arrives.
    """
    job = StreamJob(spark, "channel_counts_stream", output, options)
    query = WindowQuery(
        keys=_KEYS,
        time_ms=epoch_ms("ts"),
        windows=SlidingWindows(size_ms, slide_ms),
        lateness=Lateness(delay_ms),
        counted=is_promotion(),
    )
    counts = AppendTable(job.folder / "counts", CHANNEL_COUNTS_SCHEMA)
    windows = WindowStream(query, job.state, counts)
    job.run(
        job.log(source, MARKETING_EVENTS).drop("user_id"), windows, at_end=windows.close
    )
    return counts.read()


def channel_reach_approx(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Estimate distinct users per channel in one-hour windows sliding every five minutes.

    ``sketches`` stores an event count and a fixed-size HLL sketch per channel and five-minute span.
    Late events are never dropped. Each window's result merges twelve spans.
    """
    job = StreamJob(spark, "channel_reach_approx", output, options)
    events = job.stream(source, MARKETING_EVENTS).filter(
        is_promotion() & F.isnotnull("user_id")
    )
    keys = ["channel"]
    measures = {COUNT: row_count(), "users": hll_sketch(F.col("user_id"))}
    sketches = UpsertTable(
        job.folder / "sketches", REACH_SKETCHES_SCHEMA, [*keys, FIRST_END, LAST_END]
    )
    spans = aggregate_by_span(events, keys, epoch_ms("ts"), LAST_HOUR, measures)
    job.run_updates(spans, sketches.write)
    reach = merge_spans_by_window(sketches.read(), keys, LAST_HOUR, measures)
    return reach.withColumn("approx_users", F.hll_sketch_estimate("users")).drop(
        "users"
    )
