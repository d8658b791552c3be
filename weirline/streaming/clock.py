"""Processing-time windows and timers."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.times import POS_INFINITY_MS, SECOND
from weirline.operators.columns import union_all
from weirline.session import run_concurrently
from weirline.sinks.base import Sink
from weirline.sinks.tables import SnapshotTable
from weirline.storage import Folder
from weirline.streaming.job import StreamJob

_TICKS_PER_SECOND = 1
_POLL_MS = 100


def with_processing_time(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp as ``clock_ms`` and union in heartbeat rows flagged ``is_tick``.

    Spark only triggers a batch when there is input, so without ticks timers would never fire on an
    idle stream. Batch timestamps are checkpointed, so a retried batch keeps its timestamp.
    """
    ticks = stream.sparkSession.readStream.load(
        format="rate", rowsPerSecond=_TICKS_PER_SECOND, numPartitions=1
    )
    events = stream.withColumn("is_tick", F.lit(False))
    combined = union_all(events, ticks.select(F.lit(True).alias("is_tick")))
    return combined.withColumn("clock_ms", F.unix_millis(F.current_timestamp()))


class ProcessingTimeTimers:
    """Counts rows per key in a :func:`with_processing_time` stream and emits the counts when due.

    Each row increments two counts for its key: ``'window'``, due at the end of the current tumbling
    window, and ``'timer'``, due ``timer_ms`` from now. Output rows contain the keys, ``kind``,
    ``due_ms``, ``cnt`` and ``fired_ms``, the timestamp of the first batch at or after the due time.

    Attributes:
        idle: Set once a tick-only batch completes with no pending timers.
    """

    def __init__(
        self,
        keys: Sequence[str],
        window_ms: int,
        timer_ms: int,
        state_folder: Folder,
        sink: Sink,
    ):
        self._keys = keys
        self._window_ms = window_ms
        self._timer_ms = timer_ms
        self._pending = SnapshotTable(state_folder)
        self._firings = sink
        self.idle = threading.Event()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now_ms, only_ticks = batch.agg(F.max("clock_ms"), F.bool_and("is_tick")).first()
        if now_ms is None:
            return
        due_times = self._pending.note_before(batch_id, "due_times", [])
        if not only_ticks or min(due_times, default=POS_INFINITY_MS) <= now_ms:
            due_times = self._advance(batch, batch_id, now_ms, due_times, only_ticks)
        if only_ticks and not due_times:
            self.idle.set()

    def _advance(
        self,
        batch: DataFrame,
        batch_id: int,
        now_ms: int,
        due_times: list[int],
        only_ticks: bool,
    ) -> list[int]:
        """Merge the batch's counts, fire expired timers and return the pending due times."""
        window_due = now_ms - now_ms % self._window_ms + self._window_ms
        timer_due = now_ms + self._timer_ms
        new_due_times = [] if only_ticks else [window_due, timer_due]
        pending_due_times = sorted(
            {time for time in [*due_times, *new_due_times] if time > now_ms}
        )

        stack_sql = f"stack(2, 'window', {window_due}L, 'timer', {timer_due}L) AS (kind, due_ms)"
        increments = batch.filter("NOT is_tick").select(
            *self._keys, F.expr(stack_sql), F.expr("1L AS cnt")
        )
        counts = (
            union_all(increments, self._pending.before(batch_id))
            .groupBy(*self._keys, "kind", "due_ms")
            .agg(F.sum("cnt").alias("cnt"))
        )
        fired = counts.filter(f"due_ms <= {now_ms}").withColumn(
            "fired_ms", F.lit(now_ms)
        )
        pending = counts.filter(f"due_ms > {now_ms}")
        run_concurrently(
            batch.sparkSession,
            lambda: self._firings.write(fired, batch_id),
            lambda: self._pending.replace(
                pending, batch_id, due_times=pending_due_times
            ),
        )
        return pending_due_times


def run_with_timers(
    job: StreamJob, stream: DataFrame, timers: ProcessingTimeTimers
) -> None:
    """Run timers on a stream until all have fired, or until stopped if ``until="stopped"``."""
    job.refuse_stop_after()
    query = job.start(
        with_processing_time(stream).writeStream.foreachBatch(timers), _POLL_MS
    )
    try:
        while not query.awaitTermination(_POLL_MS / SECOND):
            if job.options.until != "stopped" and timers.idle.is_set():
                break
    finally:
        query.stop()
