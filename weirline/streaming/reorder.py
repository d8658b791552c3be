"""Reorder a slightly out-of-order stream so that its batches are in event-time order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from weirline.functions.times import POS_INFINITY_MS, NEG_INFINITY_MS
from weirline.operators.columns import union_all
from weirline.operators.lateness import (
    HIGH_WATER_MARK,
    final_high_water_mark,
    with_high_water_mark,
)
from weirline.operators.slices import SliceBoundaries
from weirline.schemas import SEQ
from weirline.session import cached
from weirline.sinks.tables import SnapshotTable
from weirline.storage import Folder


class EventTimeReorderBuffer:
    """Buffers rows until no row with an earlier event time can still be accepted.

    A row is dropped as late if it is ``delay_ms`` or more behind its high-water mark.
    ``handle(rows, batch_id, settled_ms)`` receives the accepted rows not yet emitted, up to and
    including the watermark ``settled_ms``. Only rows matching ``wanted`` are emitted, but all rows
    advance the watermark.
    """

    def __init__(
        self,
        state_folder: Folder,
        time_ms: Column,
        delay_ms: int,
        wanted: Column,
        handle: Callable[[DataFrame, int, int], None],
    ):
        self._held = SnapshotTable(state_folder)
        self._time_ms, self._delay_ms = time_ms, delay_ms
        self._wanted = wanted
        self._handle = handle

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        time_ms = self._time_ms
        prev_high_water_ms = self._held.note_before(
            batch_id, "high_water_ms", NEG_INFINITY_MS
        )
        slices = SliceBoundaries.of(batch, [], [SEQ], peak_of=time_ms)
        marked = with_high_water_mark(batch, time_ms, prev_high_water_ms, slices=slices)
        high_water_ms = final_high_water_mark(
            batch, time_ms, prev_high_water_ms, latest=slices.peak
        )
        is_on_time = time_ms + self._delay_ms > marked[HIGH_WATER_MARK]
        accepted = marked.filter(self._wanted & is_on_time).drop(HIGH_WATER_MARK)
        watermark_ms = high_water_ms - self._delay_ms
        with cached(union_all(accepted, self._held.before(batch_id))) as pending:
            self._held.replace(
                pending.filter(time_ms > watermark_ms),
                batch_id,
                high_water_ms=high_water_ms,
            )
            self._handle(
                pending.filter(time_ms <= watermark_ms), batch_id, watermark_ms
            )

    def close(self) -> None:
        """Flush the buffered rows at end of input."""
        batch_id = self._held.next_batch_id()
        buffered = self._held.before(batch_id)
        if buffered is not None:
            self._handle(buffered, batch_id, POS_INFINITY_MS)
