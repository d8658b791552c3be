"""Group each key's events into sessions, splitting wherever inactivity exceeds a given gap.

Events in the same gap-sized time bucket always share a session, so each bucket is pre-aggregated.
The number of rows sorted per key is then bounded by the time span of the data, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.times import floor_to
from weirline.operators.measures import Measures, merge_aggregates, partial_aggregates

SESSION_START = "session_start_ms"
SESSION_END = "session_end_ms"


def sessionize(
    df: DataFrame, keys: Sequence[str], time_ms: Column, gap_ms: int, measures: Measures
) -> DataFrame:
    """Return one row per session, spanning its first event time to its last plus ``gap_ms``.

    An event exactly ``gap_ms`` after the previous one belongs to the same session.
    """
    return merge_sessions(
        build_partial_sessions(df, keys, time_ms, gap_ms, measures), keys, measures
    )


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], time_ms: Column, gap_ms: int, measures: Measures
) -> DataFrame:
    """Pre-aggregate events into partial sessions that may overlap, dropping null event times."""
    if gap_ms <= 0:
        raise ValueError("the gap must be positive")
    bounds = F.min(time_ms).alias(SESSION_START), (F.max(time_ms) + gap_ms).alias(
        SESSION_END
    )
    return (
        df.filter(time_ms.isNotNull())
        .groupBy(*keys, floor_to(time_ms, gap_ms).alias("_cell"))
        .agg(*bounds, *partial_aggregates(measures))
        .drop("_cell")
    )


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge overlapping or contiguous sessions for each key."""
    window = Window.partitionBy(*keys).orderBy(SESSION_START)
    previous_max_end = F.max(SESSION_END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.expr(f"if({SESSION_START} <= _reach, NULL, {SESSION_START})")
    return (
        sessions_df.withColumn("_reach", previous_max_end)
        .withColumn(SESSION_START, F.max(new_session_start).over(window))
        .groupBy(*keys, SESSION_START)
        .agg(F.max(SESSION_END).alias(SESSION_END), *merge_aggregates(measures))
    )
