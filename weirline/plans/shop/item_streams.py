"""Streaming item rankings, either emitted once per window or continuously updated.

Continuously updated rankings accept arbitrarily late data. Counts and ranks are partitioned by the
UTC day of their window, and each batch overwrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import DAY, floor_to
from weirline.operators.changelog import table_changes
from weirline.operators.columns import union_all
from weirline.operators.lateness import Lateness
from weirline.operators.ranking import latest_per_group, top_n
from weirline.operators.windows import (
    COUNT,
    FIRST_END,
    LAST_END,
    LAST_HOUR,
    WINDOW_END,
    rank_counts,
    aggregate_by_span,
)
from weirline.plans.shop.events import is_page_view, time_ms
from weirline.plans.shop.items import DEFAULT_TOP_N
from weirline.schemas import BIGINT, BOOLEAN, INT, SEQ, USER_BEHAVIOR, make_schema
from weirline.sinks.tables import AppendTable, PartitionedTable, TablePartitions
from weirline.sources.tables import Source
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

_RANKING_FIELDS = {WINDOW_END: BIGINT, "row_num": INT, "item_id": BIGINT, COUNT: BIGINT}
RANKINGS_SCHEMA = make_schema(**_RANKING_FIELDS)
RANK_CHANGELOG_SCHEMA = make_schema(batch_no=BIGINT, is_add=BOOLEAN, **_RANKING_FIELDS)
REVISED_RANKINGS_SCHEMA = make_schema(**_RANKING_FIELDS, last_seq=BIGINT)
COUNT_UPDATES_SCHEMA = make_schema(
    seq=BIGINT, window_end_ms=BIGINT, item_id=BIGINT, cnt=BIGINT
)
_VIEW_SPANS_SCHEMA = make_schema(
    item_id=BIGINT, first_end_ms=BIGINT, last_end_ms=BIGINT, cnt=BIGINT
)


def hot_items_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    delay_ms: int = 0,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each window's most viewed items to ``rankings`` once the watermark passes its end.

    A late page view still counts toward any of its windows that remain open.
    """
    job = StreamJob(spark, "hot_items_stream", output, options)
    query = WindowQuery(
        keys=["item_id"],
        time_ms=time_ms(),
        windows=LAST_HOUR,
        lateness=Lateness(delay_ms),
        counted=is_page_view("item_id"),
        ranks=ranks,
    )
    rankings = AppendTable(job.folder / "rankings", RANKINGS_SCHEMA)
    window_stream = WindowStream(query, job.state, rankings)
    events = job.log(source, USER_BEHAVIOR).select(SEQ, "item_id", "behavior", "ts")
    job.run(events, window_stream, at_end=window_stream.close)
    return rankings.read()


def hot_items_rank_changelog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream the item ranking as a changelog of additions and retractions.

    Each batch re-ranks the affected windows and appends the diff to ``changes``. Replaying the
    changes in ``batch_no`` order, retractions first, yields the same ranking as ``hot_items_sql``
    over all page views so far. That ranking is also materialized in ``rankings``.
    """
    job = StreamJob(spark, "hot_items_rank_changelog", output, options)
    spans = PartitionedTable(job.state, _VIEW_SPANS_SCHEMA, _truncate_to_day(FIRST_END))
    rankings = PartitionedTable(
        job.folder / "rankings", RANKINGS_SCHEMA, _truncate_to_day(WINDOW_END)
    )
    changes = AppendTable(job.folder / "changes", RANK_CHANGELOG_SCHEMA)

    def update_rankings(views: DataFrame, batch_id: int) -> None:
        windows, span_keys = _find_affected_windows(views)
        span_partitions = spans.touched_by(span_keys)
        rank_partitions = rankings.touched_by(windows)
        new_spans = aggregate_by_span(views, ["item_id"], time_ms(), LAST_HOUR)
        grouped = union_all(new_spans, span_partitions.before(batch_id)).groupBy(
            "item_id", FIRST_END, LAST_END
        )
        span_partitions.replace(grouped.agg(F.sum(COUNT).alias(COUNT)), batch_id)
        overlapping_spans = span_partitions.after(batch_id).join(
            span_keys, FIRST_END, "semi"
        )
        ranking = rank_counts(overlapping_spans, "item_id", LAST_HOUR, ranks).join(
            windows, WINDOW_END, "semi"
        )
        _replace_windows(rank_partitions, windows, ranking, batch_id)
        diff = table_changes(
            rank_partitions.before(batch_id), rank_partitions.after(batch_id)
        )
        changes.write(diff.selectExpr(f"{batch_id}L AS batch_no", "*"), batch_id)

    events = job.log(source, USER_BEHAVIOR)
    job.run(
        events.filter(is_page_view("item_id")).select(SEQ, "item_id", "ts"),
        update_rankings,
    )
    return changes.read()


def rank_count_updates(
    updates: DataFrame,
    output: str | None = None,
    *,
    ranks: int = 3,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Maintain the top items per window from a table or stream of ``COUNT_UPDATES_SCHEMA`` rows.

    Updates are upserted into ``counts``, keeping the latest count per window and item. Each batch
    re-ranks the affected windows in ``rankings``, where ``last_seq`` identifies the update that
    each count came from.
    """
    job = StreamJob(updates.sparkSession, "rank_count_updates", output, options)
    counts = PartitionedTable(
        job.folder / "counts", COUNT_UPDATES_SCHEMA, _truncate_to_day(WINDOW_END)
    )
    rankings = PartitionedTable(
        job.folder / "rankings", REVISED_RANKINGS_SCHEMA, _truncate_to_day(WINDOW_END)
    )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        partitions = counts.touched_by(batch)
        windows = batch.select(WINDOW_END).distinct()
        combined = union_all(batch, partitions.before(batch_id))
        partitions.replace(
            latest_per_group(combined, [WINDOW_END, "item_id"], [SEQ]), batch_id
        )
        affected_counts = partitions.after(batch_id).join(windows, WINDOW_END, "semi")
        ranking = top_n(
            affected_counts, [WINDOW_END], "item_id", ranks
        ).withColumnRenamed(SEQ, "last_seq")
        _replace_windows(
            TablePartitions(rankings, partitions.parts), windows, ranking, batch_id
        )

    job.run(updates.select(*COUNT_UPDATES_SCHEMA.names), update_rankings)
    return rankings.read()


def _truncate_to_day(time_ms_column: str) -> Column:
    return floor_to(F.col(time_ms_column), DAY)


def _replace_windows(
    partitions: TablePartitions, windows: DataFrame, ranking: DataFrame, batch_id: int
) -> None:
    unaffected_rows = partitions.before(batch_id).join(windows, WINDOW_END, "anti")
    partitions.replace(union_all(unaffected_rows, ranking), batch_id)


def _find_affected_windows(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the windows containing any of ``views`` and the ``FIRST_END`` of overlapping spans."""
    slide_ms = LAST_HOUR.slide_ms
    overlap_ms = LAST_HOUR.size_ms - LAST_HOUR.slide_ms
    first_ends = views.select(LAST_HOUR.first_end(time_ms()).alias("first")).distinct()

    def explode_window_ends(start_sql: str, alias: str) -> DataFrame:
        ends = F.expr(f"sequence({start_sql}, first + {overlap_ms}, {slide_ms})")
        return first_ends.select(F.explode(ends).alias(alias)).distinct()

    return explode_window_ends("first", WINDOW_END), explode_window_ends(
        f"first - {overlap_ms}", FIRST_END
    )
