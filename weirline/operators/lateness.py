"""Deterministic detection of late-arriving rows.

A row's *high-water mark* is the maximum event time of all rows that arrived before it. Lateness is
measured against that value alone, so it is independent of timing, batching and cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weirline.functions.numbers import long_array_sql
from weirline.operators.columns import with_computed
from weirline.operators.measures import max_of
from weirline.operators.ranges import MAX_EXACT_DOUBLE_INT, MAX_CUTS, with_range_index
from weirline.operators.slices import SLICE, SliceBoundaries
from weirline.operators.windows import SlidingWindows
from weirline.schemas import SEQ

HIGH_WATER_MARK = "high_water"


@dataclass(frozen=True)
class Lateness:
    """How long a window accepts rows after its end, in event time.

    Attributes:
        delay_ms: The delay before the window emits its first result.
        allowed_ms: The allowed lateness after that delay, during which late rows update the result.
    """

    delay_ms: int = 0
    allowed_ms: int = 0

    def __post_init__(self) -> None:
        if self.delay_ms < 0 or self.allowed_ms < 0:
            raise ValueError("delay and allowed lateness must not be negative")

    @property
    def total_ms(self) -> int:
        """The delay plus the allowed lateness, after which the window is permanently closed."""
        return self.delay_ms + self.allowed_ms

    def has_fired(self, window_end: Column) -> Column:
        """Return whether the window had emitted its first result when the row arrived."""
        return _high_water_mark_reached(window_end + self.delay_ms)

    def has_closed(self, window_end: Column) -> Column:
        """Return whether the window was closed when the row arrived."""
        return _high_water_mark_reached(window_end + self.total_ms)


def with_high_water_mark(
    rows: DataFrame,
    time: Column,
    start: int | None = None,
    order: str = SEQ,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add ``HIGH_WATER_MARK``: the maximum ``time`` of all preceding rows, or ``start`` if greater.

    Without ``start``, it is null until a preceding row has an event time. Rows are sorted within
    slices of the arrival order; pass ``slices`` to reuse precomputed boundaries.
    """
    slices = slices or SliceBoundaries.of(rows, [], [order])
    rows = slices.assign(rows).withColumn(HIGH_WATER_MARK, time)
    rows = slices.running(rows, {HIGH_WATER_MARK: max_of(time)}, inclusive=False)
    return rows.withColumn(
        HIGH_WATER_MARK, F.greatest(HIGH_WATER_MARK, F.lit(start))
    ).drop(SLICE)


def final_high_water_mark(
    rows: DataFrame, time: Column, start: int | None = None, latest: int | None = None
) -> int | None:
    """Return the final high-water mark. Pass the ``latest`` event time to skip reading ``rows``."""
    if latest is None:
        latest = rows.agg(F.max(time)).first()[0]
    return max((mark for mark in (start, latest) if mark is not None), default=None)


class WindowClock:
    """A DataFrame's high-water mark, rounded down to trigger times (when windows fire or close).

    The rounded mark classifies late rows the same way as the exact one, but advances only a few
    times per window regardless of row count. One small aggregation finds these steps, and each row
    looks up its mark without a shuffle. Falls back to :func:`with_high_water_mark` if there are
    more than ``MAX_CUTS`` trigger times or the positions are too large to be exact as doubles.
    """

    def __init__(
        self,
        rows: DataFrame,
        time_ms: Column,
        windows: SlidingWindows,
        policies: Sequence[Lateness],
        start_ms: int | None = None,
        order: str = SEQ,
    ):
        offsets = {
            ms % windows.slide_ms
            for policy in policies
            for ms in (policy.delay_ms, policy.total_ms)
        }
        trigger_times = [
            windows.latest_end(time_ms - offset) + offset for offset in sorted(offsets)
        ]
        self._moment = (
            F.greatest(*trigger_times) if len(trigger_times) > 1 else trigger_times[0]
        )
        self._rows = rows
        self._start_ms = start_ms
        self._order = order
        self._reached = self._find_moments()
        self._steps = self._find_steps()

    def marked_rows(self) -> DataFrame:
        """Return the rows with a ``HIGH_WATER_MARK`` column."""
        if self._steps is None:
            return with_high_water_mark(
                self._rows, self._moment, self._start_ms, self._order
            )
        positions, marks = self._steps
        rows = with_range_index(self._rows, "_step", f"`{self._order}`", positions)
        mark = F.expr(f"get({long_array_sql(marks)}, _step)")
        return with_computed(rows, {HIGH_WATER_MARK: mark}).drop("_step")

    def final_ms(self) -> int | None:
        """Return the high-water mark after the last row."""
        if self._steps is None:
            return final_high_water_mark(self._rows, self._moment, self._start_ms)
        _, marks = self._steps
        return marks[-1]

    def bounds(self) -> tuple[int | None, int | None] | None:
        """The first and last position of all the rows, unless there were too many steps to tell."""
        if self._reached is None:
            return None
        positions = [
            pos for _, *min_max in self._reached for pos in min_max if pos is not None
        ]
        return min(positions, default=None), max(positions, default=None)

    def _find_moments(self) -> list[Row] | None:
        """Collect the min and max position per trigger time (null if the event time is null)."""
        min_max = F.min(self._order), F.max(self._order)
        triggers = (
            self._rows.groupBy(self._moment.alias("moment"))
            .agg(*min_max)
            .take(MAX_CUTS + 1)
        )
        return triggers if len(triggers) <= MAX_CUTS else None

    def _find_steps(self) -> tuple[list[int], list[int | None]] | None:
        """Return the positions where the mark advances, and its values before and after each."""
        if self._reached is None:
            return None
        first_seen = [
            (trigger_ms, pos)
            for trigger_ms, pos, _ in self._reached
            if trigger_ms is not None
        ]
        positions, marks = [], [self._start_ms]
        for trigger_ms, position in sorted(first_seen, key=lambda pair: pair[1]):
            if marks[-1] is None or trigger_ms > marks[-1]:
                positions.append(position)
                marks.append(trigger_ms)
        is_exact = all(abs(position) < MAX_EXACT_DOUBLE_INT for position in positions)
        return (positions, marks) if is_exact else None


def _high_water_mark_reached(time_ms: Column) -> Column:
    return F.coalesce(time_ms <= F.col(HIGH_WATER_MARK), F.lit(False))
