"""Shared helpers for the shop jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import HOUR, SECOND, epoch_ms
from weirline.operators.windows import (
    COUNT,
    WINDOW_END,
    SlidingWindows,
    with_window_end,
)
from weirline.schemas import BEHAVIOR_LINES, SHOP_EVENT_SCHEMA
from weirline.sources.parsing import parse_delimited, count_keeping_invalid
from weirline.sources.tables import InputFormat, Source, load

PAGE_VIEW = "pv"


def load_parsed_lines(
    spark: SparkSession, source: Source, input_format: InputFormat
) -> DataFrame:
    """Load and parse raw ``user_id,item_id,category_id,behavior,ts`` lines, flagging invalid ones.

    A line is invalid if its ``ts`` cannot be assigned to a window, e.g. a value in milliseconds.
    """
    lines = load(spark, source, BEHAVIOR_LINES, input_format)
    return parse_delimited(lines, SHOP_EVENT_SCHEMA, seconds="ts")


def time_ms() -> Column:
    """Return the event time in epoch milliseconds."""
    return epoch_ms("ts", SECOND)


def is_page_view(*required_columns: str) -> Column:
    """Return a predicate matching page views with non-null ``ts`` and ``required_columns``."""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in ("ts", *required_columns))
    return F.expr(f"behavior = '{PAGE_VIEW}' AND {not_null}")


def hourly_views(events: DataFrame, *required_columns: str) -> DataFrame:
    """Filter events with :func:`is_page_view` and add the end of their hourly UTC window."""
    return with_window_end(
        events.filter(is_page_view(*required_columns)), time_ms(), HOUR
    )


def count_views_keeping_invalid(
    lines: DataFrame, size_ms: int, *group_columns: str
) -> DataFrame:
    """Count page views by tumbling window and ``group_columns`` via :func:`count_keeping_invalid`."""
    keys = {WINDOW_END: SlidingWindows.tumbling(size_ms).last_end(time_ms())}
    return count_keeping_invalid(
        lines,
        is_page_view(),
        keys | {name: F.col(name) for name in group_columns},
        COUNT,
    )
