"""Site-wide page views per UTC hour. Events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import HOUR
from weirline.operators.lateness import Lateness
from weirline.operators.measures import (
    contributions,
    max_of,
    merge_aggregates,
    row_count,
)
from weirline.operators.windows import COUNT, WINDOW_END, SlidingWindows
from weirline.plans.shop.events import (
    hourly_views,
    is_page_view,
    load_parsed_lines,
    count_views_keeping_invalid,
    time_ms,
)
from weirline.schemas import BIGINT, SEQ, STRING, USER_BEHAVIOR, make_schema
from weirline.session import cached
from weirline.sinks.console import with_label
from weirline.sinks.files import save_all
from weirline.sinks.tables import AppendTable, MergedTable
from weirline.sources.parsing import filter_valid, rejected
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

HOURLY_COUNTS_SCHEMA = make_schema(label=STRING, window_end_ms=BIGINT, cnt=BIGINT)
MERGED_HOURLY_COUNTS_SCHEMA = make_schema(
    window_end_ms=BIGINT, cnt=BIGINT, last_seq=BIGINT
)

_LABEL = "pv"


def page_views(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Count page views per hour from raw shop log lines. Writes ``counts`` and ``quarantine``.

    Rows are pre-aggregated within each task, so a skewed hour needs no salting.
    """
    folder = resolve_job_folder(spark, output, "page_views")
    with cached(
        count_views_keeping_invalid(
            load_parsed_lines(spark, source, input_format), HOUR
        )
    ) as hourly_counts:
        counts = with_label(
            filter_valid(hourly_counts).select(WINDOW_END, COUNT), _LABEL
        )
        return save_all(folder, counts=counts, quarantine=rejected(hourly_counts))[
            "counts"
        ]


def page_views_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    delay_ms: int = 0,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each hour's page view count to ``counts`` once the watermark passes the window end.

    Views that arrive after that are written to ``late`` instead of being counted.
    """
    job = StreamJob(spark, "page_views_stream", output, options)
    query = WindowQuery(
        keys=[],
        time_ms=time_ms(),
        windows=SlidingWindows.tumbling(HOUR),
        lateness=Lateness(delay_ms),
        counted=is_page_view(),
        finish=lambda counts: with_label(counts, _LABEL),
    )
    events = job.log(source, USER_BEHAVIOR).select(SEQ, "behavior", "ts")
    counts_table = AppendTable(job.folder / "counts", HOURLY_COUNTS_SCHEMA)
    late_table = AppendTable(job.folder / "late", events.schema)
    window_stream = WindowStream(query, job.state, counts_table, late_table)
    job.run(events, window_stream, at_end=window_stream.close)
    return counts_table.read()


def page_views_late_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Merge each micro-batch's page view counts into the ``hours`` table, regardless of lateness.

    ``last_seq`` is the highest sequence number among an hour's views and indicates freshness.
    """
    job = StreamJob(spark, "page_views_late_merge", output, options)
    measures = {COUNT: row_count(), "last_seq": max_of(F.col(SEQ))}
    hourly_table = MergedTable(
        job.folder / "hours",
        MERGED_HOURLY_COUNTS_SCHEMA,
        lambda df: df.groupBy(WINDOW_END).agg(*merge_aggregates(measures)),
    )

    def merge_batch(views: DataFrame, batch_id: int) -> None:
        hourly_table.write(views.select(WINDOW_END, *contributions(measures)), batch_id)

    job.run(
        hourly_views(job.log(source, USER_BEHAVIOR)).select(SEQ, WINDOW_END),
        merge_batch,
    )
    return hourly_table.read()


def hourly_traffic_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the page view count, unique visitor count and most viewed item for each hour.

    Ties are broken by ascending item id; the item is null if no view in the hour has an item id.
    """
    views = hourly_views(load(spark, source, USER_BEHAVIOR))
    # Use grouping sets to count views per user and per item in a single scan.
    by_user = (WINDOW_END, "user_id")
    by_item = (WINDOW_END, "item_id")
    counts = views.groupingSets(
        [by_user, by_item], WINDOW_END, "user_id", "item_id"
    ).agg(F.count("*").alias(COUNT), F.expr("grouping(user_id) = 0 AS is_per_user"))
    return (
        counts.groupBy(WINDOW_END)
        .agg(
            F.expr("sum(cnt) FILTER (WHERE is_per_user) AS pv_cnt"),
            F.expr("count(user_id) AS uv_cnt"),
            F.expr(
                "min(struct(-cnt AS rank, item_id)) FILTER (WHERE item_id IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.item_id AS top_item_id", "-top.rank AS top_item_cnt"
        )
    )
