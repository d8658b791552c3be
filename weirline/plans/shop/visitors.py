"""Unique visitor counts, either exact or approximated with hash slots or HyperLogLog sketches.

Hours and days are in UTC. A user's *slot* is a hash of the user id. Counting slots bounds the
state size, but undercounts when users collide on a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.functions.hashing import SLOT_BITS, SLOT_SEED, integer_slot
from weirline.functions.times import DAY, HOUR
from weirline.operators.columns import union_all, with_computed
from weirline.operators.distinct import (
    CUMULATIVE_COUNT,
    DISTINCT_COUNT,
    NEW_COUNT,
    ROW_COUNT,
    cumulative_distinct,
    running_distinct,
    with_duplicate_flag,
)
from weirline.operators.lateness import Lateness
from weirline.operators.measures import hll_sketch, partial_aggregates
from weirline.operators.windows import (
    COUNT,
    WINDOW_END,
    SlidingWindows,
    with_window_end,
)
from weirline.plans.shop.events import (
    hourly_views,
    is_page_view,
    load_parsed_lines,
    count_views_keeping_invalid,
    time_ms,
)
from weirline.plans.shop.traffic import HOURLY_COUNTS_SCHEMA
from weirline.schemas import SEQ, USER_BEHAVIOR
from weirline.session import cached
from weirline.sinks.console import with_label
from weirline.sinks.files import save, save_all
from weirline.sinks.tables import AppendTable
from weirline.sources.parsing import filter_valid, rejected
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

_LABEL = "uv"


def unique_visitors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Count unique visitors per hour from raw shop log lines.

    Writes the results to ``counts`` and malformed lines to ``quarantine``.
    """
    folder = resolve_job_folder(spark, output, "unique_visitors")
    with cached(
        count_views_keeping_invalid(
            load_parsed_lines(spark, source, input_format), HOUR, "user_id"
        )
    ) as views_per_user:
        counts = _count_users(filter_valid(views_per_user))
        return save_all(folder, counts=counts, quarantine=rejected(views_per_user))[
            "counts"
        ]


def unique_visitors_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    delay_ms: int = 0,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each hour's unique visitor count to ``counts`` once the watermark passes the window end.

    The hour's user ids are kept in state until then, and views that arrive later are dropped.
    """
    job = StreamJob(spark, "unique_visitors_stream", output, options)
    query = WindowQuery(
        keys=["user_id"],
        time_ms=time_ms(),
        windows=SlidingWindows.tumbling(HOUR),
        lateness=Lateness(delay_ms),
        counted=is_page_view("user_id"),
        finish=_count_users,
    )
    counts_table = AppendTable(job.folder / "counts", HOURLY_COUNTS_SCHEMA)
    window_stream = WindowStream(query, job.state, counts_table)
    events = job.log(source, USER_BEHAVIOR).select(SEQ, "user_id", "behavior", "ts")
    job.run(events, window_stream, at_end=window_stream.close)
    return counts_table.read()


def unique_visitors_cumulative(spark: SparkSession, source: Source) -> DataFrame:
    """Count unique, first-time and cumulative unique visitors for each hour."""
    views = hourly_views(load(spark, source, USER_BEHAVIOR), "user_id")
    return cumulative_distinct(views, "user_id").withColumnRenamed(
        DISTINCT_COUNT, "uv_cnt"
    )


def emit_per_event(spark: SparkSession, source: Source) -> DataFrame:
    """For each page view, return the running view and unique visitor counts within its hour."""
    views = hourly_views(load(spark, source, USER_BEHAVIOR)).select(
        SEQ, WINDOW_END, "user_id"
    )
    running_counts = running_distinct(views, [WINDOW_END], "user_id")
    return running_counts.withColumnsRenamed(
        {ROW_COUNT: "pv_cnt", DISTINCT_COUNT: "uv_cnt"}
    )


def hashed_distinct(
    spark: SparkSession, source: Source, *, seed: int = SLOT_SEED, bits: int = SLOT_BITS
) -> DataFrame:
    """Count distinct visitor hash slots, per hour and cumulatively."""
    views = _with_slot(
        hourly_views(load(spark, source, USER_BEHAVIOR), "user_id"), seed, bits
    )
    renames = {DISTINCT_COUNT: "slot_cnt", CUMULATIVE_COUNT: "cumulative_slot_cnt"}
    return (
        cumulative_distinct(views, "slot").drop(NEW_COUNT).withColumnsRenamed(renames)
    )


def unique_visitors_running_hashed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Compute a running count of distinct hash slots for each page view in raw shop log lines.

    Each row includes its hour's window end, but the count is never reset. Writes ``counts`` and
    ``quarantine``.
    """
    lines = load_parsed_lines(spark, source, input_format)
    folder = resolve_job_folder(spark, output, "unique_visitors_running_hashed")
    slots = _with_slot(hourly_views(filter_valid(lines)), seed, bits).select(
        SEQ, WINDOW_END, "slot"
    )
    with cached(slots):
        counts = running_distinct(slots, [], "slot").selectExpr(
            SEQ, f"'{_LABEL}' AS label", WINDOW_END, f"{DISTINCT_COUNT} AS {COUNT}"
        )
        return save_all(folder, counts=counts, quarantine=rejected(lines))["counts"]


def mark_seen(
    spark: SparkSession, source: Source, *, seed: int = SLOT_SEED, bits: int = SLOT_BITS
) -> DataFrame:
    """Add a ``seen`` flag to events with a user id, true if the user's hash slot appeared earlier.

    There are no false negatives: if the flag is false, the event is the user's first.
    """
    events = load(spark, source, USER_BEHAVIOR).select(SEQ, "user_id").dropna()
    return with_duplicate_flag(_with_slot(events, seed, bits), "slot")


def unique_visitors_approx(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate unique visitors per hour, per day and to date from hourly HyperLogLog sketches.

    The sketches are stored in ``sketches``. Any other period can later be estimated from them
    without reading the events again.
    """
    views = hourly_views(load(spark, source, USER_BEHAVIOR), "user_id")
    hourly = views.groupBy(WINDOW_END).agg(
        *partial_aggregates({"sketch": hll_sketch(F.col("user_id"))})
    )
    folder = resolve_job_folder(spark, output, "unique_visitors_approx")
    return estimates_from_sketches(save(hourly, folder / "sketches"))


def estimates_from_sketches(hourly: DataFrame) -> DataFrame:
    """Roll up hourly sketches into ``approx_cnt`` at the 'hour', 'day' and 'to_date' grains."""
    with_day_window = with_window_end(hourly, F.col(WINDOW_END) - HOUR, DAY)
    daily = with_day_window.groupBy(WINDOW_END).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of traffic.
    cumulative_window = Window.orderBy(WINDOW_END).rowsBetween(
        Window.unboundedPreceding, 0
    )
    to_date = daily.withColumn(
        "sketch", F.hll_union_agg("sketch").over(cumulative_window)
    )
    grains = {"hour": hourly, "day": daily, "to_date": to_date}
    sketches = union_all(
        *(df.withColumn("grain", F.lit(grain)) for grain, df in grains.items())
    )
    return sketches.select(
        "grain", WINDOW_END, F.hll_sketch_estimate("sketch").alias("approx_cnt")
    )


def _count_users(views_per_user: DataFrame) -> DataFrame:
    return with_label(
        views_per_user.groupBy(WINDOW_END).agg(F.count("*").alias(COUNT)), _LABEL
    )


def _with_slot(events: DataFrame, seed: int, bits: int) -> DataFrame:
    return with_computed(events, {"slot": integer_slot("user_id", seed, bits)})
