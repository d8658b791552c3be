"""Top-N most viewed items over a one-hour window that slides every five minutes.

A ranking has the columns ``window_end_ms``, ``row_num``, ``item_id`` and ``cnt``. Ranks start at 1
and ties are broken by ascending item id. Events are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import SECOND, event_time
from weirline.operators.ranking import ReportLabels, format_ranking_report
from weirline.operators.windows import (
    LAST_HOUR,
    WINDOW_END,
    rank_counts,
    count_by_window,
    aggregate_by_span,
    with_window_span,
)
from weirline.plans.shop.events import (
    is_page_view,
    load_parsed_lines,
    count_views_keeping_invalid,
    time_ms,
)
from weirline.schemas import SHOP_EVENT_SCHEMA, USER_BEHAVIOR, Table
from weirline.session import cached
from weirline.sinks.files import save, save_all, write_text_blocks
from weirline.sources.catalog import register_view_and_query
from weirline.sources.parsing import filter_valid, rejected
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder

DEFAULT_TOP_N = 5

HOT_ITEMS_QUERY = """
    WITH panes AS (
        SELECT item_id, unix_millis(window.end) AS pane_end_ms, count(*) AS cnt
        FROM IDENTIFIER(:table)
        WHERE behavior = 'pv' AND item_id IS NOT NULL
        GROUP BY item_id, window(event_time, '5 minutes')
    ),
    -- A pane's views enter the hourly count when the pane ends, and leave it an hour later.
    changes AS (
        SELECT item_id, stack(2, pane_end_ms, cnt, pane_end_ms + 3600000, -cnt) AS (from_ms, change)
        FROM panes
    ),
    steady_counts AS (
        SELECT
            item_id,
            from_ms,
            lead(from_ms) OVER in_time - 300000 AS to_ms,
            sum(change) OVER in_time AS cnt
        FROM changes
        WINDOW in_time AS (PARTITION BY item_id ORDER BY from_ms)
    ),
    -- Only the leaders of a stretch of windows can rank in any of them.
    contenders AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY from_ms, to_ms ORDER BY cnt DESC, item_id) AS place
        FROM steady_counts
        WHERE cnt > 0 AND from_ms <= to_ms
    ),
    counts AS (
        SELECT explode(sequence(from_ms, to_ms, 300000)) AS window_end_ms, item_id, cnt
        FROM contenders
        WHERE place <= :ranks
    ),
    ranked AS (
        SELECT
            window_end_ms,
            row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num,
            item_id,
            cnt
        FROM counts
    )
    SELECT * FROM ranked WHERE row_num <= :ranks
"""


def rank_items(
    events: DataFrame, ranks: int = DEFAULT_TOP_N, within: tuple[str, ...] = ()
) -> DataFrame:
    """Rank items by views in parsed shop events, partitioned by window and the ``within`` columns."""
    keys = [*within, "item_id"]
    spans = aggregate_by_span(
        events.filter(is_page_view(*keys)), keys, time_ms(), LAST_HOUR
    )
    return rank_counts(spans, "item_id", LAST_HOUR, ranks, within)


def hot_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Rank the most viewed items from raw shop log lines.

    Writes the results to ``rankings`` and malformed lines to ``quarantine``.
    """
    lines = load_parsed_lines(spark, source, input_format)
    folder = resolve_job_folder(spark, output, "hot_items")
    with cached(
        count_views_keeping_invalid(lines, LAST_HOUR.slide_ms, "item_id")
    ) as panes:
        spans = with_window_span(
            filter_valid(panes), F.col(WINDOW_END) - LAST_HOUR.slide_ms, LAST_HOUR
        )
        rankings = rank_counts(spans.drop(WINDOW_END), "item_id", LAST_HOUR, ranks)
        return save_all(folder, rankings=rankings, quarantine=rejected(panes))[
            "rankings"
        ]


def hot_items_sql(
    spark: SparkSession,
    source: Source,
    *,
    ranks: int = DEFAULT_TOP_N,
    table: str = "shop_events",
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Register the shop events as a view and rank the most viewed items with Spark SQL.

    The view has the computed column ``event_time`` and stays registered for further queries.
    """
    events = load(
        spark, source, Table(USER_BEHAVIOR.name, SHOP_EVENT_SCHEMA), input_format
    )
    events = events.withColumn("event_time", event_time("ts", SECOND))
    return register_view_and_query(
        table, events, HOT_ITEMS_QUERY, table=table, ranks=ranks
    )


def hot_items_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    # The default labels are Chinese for "window end time", "item id" and "popularity".
    heading: str = "窗口结束时间:",
    item_label: str = "商品ID",
    count_label: str = "热门度",
) -> DataFrame:
    """Render each window's item ranking as a human-readable text report.

    Writes the reports to the ``reports`` table, and as plain text in time order to ``text``.
    """
    ranking = rank_items(load(spark, source, USER_BEHAVIOR), ranks)
    labels = ReportLabels(heading, item_label, count_label)
    folder = resolve_job_folder(spark, output, "hot_items_report")
    reports = save(
        format_ranking_report(ranking, WINDOW_END, "item_id", labels),
        folder / "reports",
    )
    write_text_blocks(reports.orderBy(WINDOW_END), "report", folder / "text")
    return reports


def hot_items_by_category(
    spark: SparkSession, source: Source, *, ranks: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the most viewed items within each category.

    The category is taken from each event, so an item can rank in several categories.
    """
    return rank_items(
        load(spark, source, USER_BEHAVIOR), ranks, within=("category_id",)
    )


def sliding_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count views per item and sliding window, without ranking or top-N filtering."""
    views = load(spark, source, USER_BEHAVIOR).filter(is_page_view("item_id"))
    return count_by_window(views, ["item_id"], time_ms(), LAST_HOUR)
