"""Compute running aggregates and lookback columns over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.operators.measures import Measures, merge_aggregates
from weirline.operators.ranking import last_n_per_group
from weirline.operators.slices import IS_CONTEXT, SLICE, SliceBoundaries

_IS_HISTORY = "_is_earlier"


@dataclass(frozen=True)
class OrderedScan:
    """An ordered scan over each key's rows. Call it on a DataFrame or pass it to ``transform``.

    Each result depends only on running aggregates and a bounded number of preceding rows. This
    keeps the state small (see :meth:`summary`), so the same scan can be parallelized over the
    slices of a hot key or resumed across streaming micro-batches.

    Attributes:
        keys: The grouping columns. Leave empty for a global scan.
        order: Non-null numeric columns that uniquely order the rows of a key.
        totals: Running aggregates to add, including the current row.
        recent: Builds lookback columns from the key's ordered window. They may reference
            ``totals``. To count the rows in a frame, count an order column.
        preceding: The maximum number of preceding rows that the ``recent`` columns read.
        finish: A final row-wise transformation, such as filtering for rows that trigger an alert.
    """

    keys: Sequence[str]
    order: Sequence[str]
    totals: Measures = field(default_factory=dict)
    recent: Callable[[WindowSpec], Mapping[str, Column]] | None = None
    preceding: int = 0
    finish: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if any(measure.start for measure in self.totals.values()):
            raise ValueError(
                "a running total merges values as they are, so it cannot have a start"
            )

    def __call__(
        self,
        rows: DataFrame,
        state_df: DataFrame | None = None,
        slices: SliceBoundaries | None = None,
    ) -> DataFrame:
        """Scan ``rows``, resuming from ``state_df`` (the :meth:`summary` of earlier rows) if given.

        Pass ``slices`` if the boundaries can be computed from a cheaper source than ``rows``.
        """
        slices = slices or SliceBoundaries.of(rows, self.keys, self.order)
        rows = self.contributions(rows).withColumn(_IS_HISTORY, F.lit(False))
        if state_df is not None:
            rows = union_all(rows, state_df.withColumn(_IS_HISTORY, F.lit(True)))
        rows = slices.with_context(slices.assign(rows), self.preceding)
        if self.totals:
            rows = slices.running(rows, self.totals)
        if self.recent:
            rows = rows.withColumns(dict(self.recent(slices.window)))
        rows = rows.filter(f"NOT ({IS_CONTEXT} OR {_IS_HISTORY})")
        rows = rows.drop(SLICE, IS_CONTEXT, _IS_HISTORY)
        return self.finish(rows) if self.finish else rows

    def contributions(self, rows: DataFrame) -> DataFrame:
        """Add the per-row input column for each running aggregate."""
        if not self.totals:
            return rows
        return rows.withColumns(
            {name: measure.value for name, measure in self.totals.items()}
        )

    def summary(self, rows: DataFrame) -> DataFrame:
        """Compact :meth:`contributions` and earlier summaries into the state needed to resume.

        Per key, the state is one row of totals with null order columns, plus the last
        ``preceding`` rows. If ``preceding`` is 1, the totals are stored on the last row instead,
        so a single aggregation computes both.
        """
        if self.preceding == 1:
            sort_key = F.struct(*self.order) if len(self.order) > 1 else self.order[0]
            other_cols = [
                name for name in rows.columns if name not in (*self.keys, *self.totals)
            ]
            latest_aggs = (F.max_by(name, sort_key).alias(name) for name in other_cols)
            return rows.groupBy(*self.keys).agg(
                *latest_aggs, *merge_aggregates(self.totals)
            )
        state_dfs = []
        if self.preceding:
            events_df = rows.filter(F.col(self.order[0]).isNotNull()).drop(*self.totals)
            state_dfs.append(
                last_n_per_group(events_df, self.keys, self.order, self.preceding)
            )
        if self.totals:
            state_dfs.append(
                rows.groupBy(*self.keys).agg(*merge_aggregates(self.totals))
            )
        return union_all(*state_dfs)
