"""Detect values that increase and then do not decrease for a given interval.

Each key's rows, sorted by ``(time, order)``, are split into non-decreasing *runs*. A strict
decrease, or *fall*, ends one run and starts the next. A run's *rise* is its first row with a value
strictly greater than the previous row's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.operators.ranking import latest_per_group
from weirline.operators.slices import IS_CONTEXT, SLICE, SliceBoundaries
from weirline.schemas import SEQ

INTERVAL = "interval_ms"
ALERT_TIME = "alert_ms"
RISE_SEQ = "rise_seq"

_RISE_TIME = "rise_ms"
_FALL_TIME = "fall_ms"
_RUN_NO = "run_no"
_IS_LAST = "_is_last"


@dataclass(frozen=True)
class RiseDetector:
    """Detects non-decreasing runs in a value column. Time, order and value must not be null."""

    keys: Sequence[str]
    time: str
    value: str
    order: str = SEQ

    def runs(
        self,
        df: DataFrame,
        state_df: DataFrame | None = None,
        interval_ms: int | None = None,
    ) -> DataFrame:
        """Return one row per run, with its rise, the fall that ended it and its last input row.

        ``state_df`` is the :meth:`open_runs` output for rows that all precede ``df``. If
        ``interval_ms`` is set, runs may be pruned unless :meth:`open_runs` or that interval's
        :meth:`alerts` need them.
        """
        slices = SliceBoundaries.of(df, self.keys, [self.time, self.order])
        null_cols = (
            F.expr(f"CAST(NULL AS BIGINT) AS {name}") for name in (_RISE_TIME, RISE_SEQ)
        )
        df = df.select(*self.keys, self.time, self.order, self.value, *null_cols)
        df = slices.with_context(slices.assign(union_all(df, state_df)), preceding=1)
        df = df.withColumn("_previous", F.lag(self.value).over(slices.window))
        is_increase = F.col(self.value) > F.col("_previous")
        is_decrease = F.col(self.value) < F.col("_previous")
        partial_runs_df = df.filter(f"NOT {IS_CONTEXT}").withColumns(
            {
                _RISE_TIME: F.when(is_increase, F.col(self.time)).otherwise(
                    F.col(_RISE_TIME)
                ),
                RISE_SEQ: F.when(is_increase, F.col(self.order)).otherwise(
                    F.col(RISE_SEQ)
                ),
                _FALL_TIME: F.when(is_decrease, F.col(self.time)),
            }
        )
        runs_df = self._join_up_to_each_fall(partial_runs_df)
        if interval_ms is not None:
            # Always keep a slice's first and last runs: the first may have its rise in the previous
            # slice, and the last holds the value that later rows are compared with.
            exceeds_interval = f"{_FALL_TIME} > {_RISE_TIME} + {int(interval_ms)}L"
            runs_df = runs_df.filter(
                f"{_RUN_NO} = 0 OR {_IS_LAST} OR {exceeds_interval}"
            )
        if not slices.cuts:
            return runs_df.drop(_IS_LAST)
        # Only a slice's first run and its open run can cross a slice boundary. Set their slice to
        # null so that a second pass merges them.
        inner_slice = F.expr(
            f"if({_RUN_NO} > 0 AND {_FALL_TIME} IS NOT NULL, {SLICE}, NULL)"
        )
        return self._join_up_to_each_fall(runs_df.withColumn(SLICE, inner_slice)).drop(
            _IS_LAST
        )

    def alerts(self, runs_df: DataFrame, intervals_ms: Sequence[int]) -> DataFrame:
        """For each interval, return an alert for every run still open that long after its rise."""
        if min(intervals_ms) < 0:
            raise ValueError("an interval must not be negative")
        intervals_sql = ", ".join(f"{int(interval)}L" for interval in intervals_ms)
        return (
            runs_df.filter(f"{_RISE_TIME} IS NOT NULL")
            .selectExpr("*", f"explode(array({intervals_sql})) AS {INTERVAL}")
            .withColumn(ALERT_TIME, F.expr(f"{_RISE_TIME} + {INTERVAL}"))
            .filter(f"{_FALL_TIME} IS NULL OR {_FALL_TIME} > {ALERT_TIME}")
            .select(INTERVAL, RISE_SEQ, *self.keys, ALERT_TIME)
        )

    def open_runs(self, runs_df: DataFrame) -> DataFrame:
        """Return the latest row per key, with the rise of its open run, if any."""
        open_rise_cols = (
            F.expr(f"if({_FALL_TIME} IS NULL, {name}, NULL) AS {name}")
            for name in (_RISE_TIME, RISE_SEQ)
        )
        latest_runs_df = latest_per_group(runs_df, self.keys, [self.time, self.order])
        return latest_runs_df.select(
            *self.keys, self.time, self.order, self.value, *open_rise_cols
        )

    def _join_up_to_each_fall(self, partial_runs_df: DataFrame) -> DataFrame:
        """Merge consecutive partial runs within each slice. A partial run may be a single row."""
        window = Window.partitionBy(*self.keys, SLICE).orderBy(self.time, self.order)
        run_index = F.count(_FALL_TIME).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered_df = partial_runs_df.withColumns(
            {
                _RUN_NO: run_index,
                "_place": F.row_number().over(window),
                _IS_LAST: F.lead(self.time).over(window).isNull(),
            }
        )
        first_rise_sql = (
            f"min_by({RISE_SEQ}, _place) FILTER (WHERE {RISE_SEQ} IS NOT NULL)"
        )
        return numbered_df.groupBy(*self.keys, SLICE, _RUN_NO).agg(
            F.min(_RISE_TIME).alias(_RISE_TIME),
            F.expr(first_rise_sql).alias(RISE_SEQ),
            F.max(_FALL_TIME).alias(_FALL_TIME),
            F.max(self.time).alias(self.time),
            *(
                F.max_by(name, "_place").alias(name)
                for name in (self.order, self.value)
            ),
            F.bool_or(_IS_LAST).alias(_IS_LAST),
        )
