"""Jobs on the full shop event log: out-of-order detection, JSON export and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import DAY, MINUTE, floor_to
from weirline.operators.columns import union_all
from weirline.operators.lateness import HIGH_WATER_MARK, with_high_water_mark
from weirline.operators.measures import row_count
from weirline.operators.sessions import (
    SESSION_START,
    merge_sessions,
    build_partial_sessions,
)
from weirline.operators.windows import COUNT
from weirline.plans.shop.events import is_page_view, time_ms
from weirline.schemas import BIGINT, SEQ, USER_BEHAVIOR, make_schema
from weirline.sinks.files import write_json_lines
from weirline.sinks.tables import PartitionedTable
from weirline.sources.tables import Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob

VISITS_SCHEMA = make_schema(
    user_id=BIGINT,
    session_start_ms=BIGINT,
    session_end_ms=BIGINT,
    cnt=BIGINT,
    pv_cnt=BIGINT,
)


def watermark_ascending(spark: SparkSession, source: Source) -> DataFrame:
    """Return out-of-order events, whose timestamp is below the maximum seen before they arrived.

    A job with no watermark delay may drop these events.
    """
    events = load(spark, source, USER_BEHAVIOR).select(SEQ, "ts").dropna()
    out_of_order = with_high_water_mark(events, F.col("ts")).filter(
        f"ts < {HIGH_WATER_MARK}"
    )
    return out_of_order.selectExpr(
        SEQ,
        "ts",
        f"{HIGH_WATER_MARK} AS max_ts_before",
        f"try_subtract({HIGH_WATER_MARK}, ts) AS behind_seconds",
    )


def export_json(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the events to ``documents`` as JSON Lines, omitting null fields.

    Returns the lines as written, each with its ``seq``.
    """
    folder = resolve_job_folder(spark, output, "export_json") / "documents"
    write_json_lines(
        load(spark, source, USER_BEHAVIOR).select(*USER_BEHAVIOR.schema.names), folder
    )
    # Every document begins with its seq, so there is no need to parse the rest.
    seq_col = F.regexp_extract("value", r"\A\{\"seq\":(-?\d+)", 1).cast("bigint")
    lines = spark.read.text(folder.path, lineSep="\n")
    return lines.select(seq_col.alias(SEQ), F.col("value").alias("document"))


def user_sessions_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gap_ms: int = MINUTE,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Maintain the ``sessions`` table, with event and page view counts per user session.

    A session ends after more than ``gap_ms`` of inactivity. Late events are never dropped: they can
    extend a stored session, or merge two by bridging the gap between them.

    The table is partitioned by UTC day, and a batch rewrites only the partitions it has events for.
    A session that spans midnight is stored as two rows and merged on read.
    """
    job = StreamJob(spark, "user_sessions_stream", output, options)
    keys = ["user_id"]
    measures = {COUNT: row_count(), "pv_cnt": row_count(is_page_view())}
    day = floor_to(F.col(SESSION_START), DAY)
    sessions_table = PartitionedTable(job.folder / "sessions", VISITS_SCHEMA, day)

    def update_sessions(events: DataFrame, batch_id: int) -> None:
        partitions = sessions_table.touched_by(
            events.select(time_ms().alias(SESSION_START))
        )
        partial_sessions = build_partial_sessions(
            events, keys, time_ms(), gap_ms, measures
        )
        combined = union_all(partial_sessions, partitions.before(batch_id)).withColumn(
            "day", day
        )
        partitions.replace(merge_sessions(combined, [*keys, "day"], measures), batch_id)

    events = job.log(source, USER_BEHAVIOR).select(SEQ, "user_id", "behavior", "ts")
    job.run(events.filter("user_id IS NOT NULL"), update_sessions)
    return merge_sessions(sessions_table.read(), keys, measures)
