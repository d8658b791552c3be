"""Deduplicate redelivered topic messages and reorder them by broker timestamp."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.times import NEG_INFINITY_MS
from weirline.operators.columns import union_all
from weirline.schemas import BIGINT, make_schema
from weirline.session import run_concurrently
from weirline.sinks.base import Sink
from weirline.sinks.tables import PartitionedTable, SnapshotTable
from weirline.storage import Folder
from weirline.streaming.job import BatchHandler, StreamJob

# Seen offsets are tracked in a bitmap: each 64-bit word covers consecutive offsets of a partition.
_WORD_INDEX_SQL = "shiftright(msg_offset, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(msg_offset & 63))"
_SEEN_OFFSETS_SCHEMA = make_schema(
    seen_partition=BIGINT, seen_word=BIGINT, seen_bits=BIGINT
)
# Each state partition covers 2^24 offsets of one topic partition.
_STATE_PARTITION_SQL = "xxhash64(seen_partition, shiftright(seen_word, 18))"


class MessageDeduplicator:
    """Deduplicates messages within and across batches before passing them to the handler.

    Duplicates of a message are identical rows. Unlike streaming ``dropDuplicates``, this merges
    them before the shuffle and stores one bit per message rather than a row. Messages may arrive in
    any order. ``preprocess`` can decode or filter them row by row first to reduce shuffle volume.
    """

    def __init__(
        self,
        job: StreamJob,
        handle: BatchHandler,
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._seen = PartitionedTable(
            job.state / "messages", _SEEN_OFFSETS_SCHEMA, F.expr(_STATE_PARTITION_SQL)
        )
        self._handle = handle
        self._narrow = preprocess

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch_bits = batch.selectExpr(
            "partition_no", _WORD_INDEX_SQL, _BIT_MASK_SQL
        ).toDF(*_SEEN_OFFSETS_SCHEMA.names)
        state_partitions = self._seen.touched_by(batch_bits)
        seen_bits = state_partitions.before(batch_id)
        by_word = union_all(batch_bits, seen_bits).groupBy(
            "seen_partition", "seen_word"
        )
        messages = self._narrow(batch) if self._narrow else batch
        run_concurrently(
            batch.sparkSession,
            lambda: self._handle(
                _drop_seen_messages(messages.distinct(), seen_bits), batch_id
            ),
            lambda: state_partitions.replace(
                by_word.agg(F.bit_or("seen_bits").alias("seen_bits")), batch_id
            ),
        )


class BrokerTimeReorderBuffer:
    """Buffers messages until the watermark passes them, as partitions advance at different rates.

    The watermark tracks the slowest partition. A partition's progress is its latest timestamp in
    the batch. An idle partition is assumed to lag the newest message by at most ``max_idle_ms``.
    Messages that arrive behind the watermark go to ``late`` to avoid out-of-order processing.
    """

    def __init__(
        self, state_folder: Folder, max_idle_ms: int, handle: BatchHandler, late: Sink
    ):
        self._held = SnapshotTable(state_folder)
        self._max_silence_ms = max_idle_ms
        self._handle = handle
        self._late = late

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        time_ms = F.unix_millis("append_time")
        prev_watermark_ms = watermark_ms = self._held.note_before(
            batch_id, "passed_ms", NEG_INFINITY_MS
        )
        partition_progress = batch.groupBy("partition_no").agg(
            F.max(time_ms).alias("reached")
        )
        slowest_ms, newest_ms = partition_progress.agg(
            F.min("reached"), F.max("reached")
        ).first()
        if newest_ms is not None:
            watermark_ms = max(
                prev_watermark_ms, min(slowest_ms, newest_ms - self._max_silence_ms)
            )
        pending = union_all(
            batch.filter(time_ms >= prev_watermark_ms), self._held.before(batch_id)
        )
        buffered = pending.filter(time_ms >= watermark_ms)
        run_concurrently(
            batch.sparkSession,
            lambda: self._late.write(
                batch.filter(time_ms < prev_watermark_ms), batch_id
            ),
            lambda: self._handle(pending.filter(time_ms < watermark_ms), batch_id),
            lambda: self._held.replace(buffered, batch_id, passed_ms=watermark_ms),
        )

    def close(self) -> None:
        """Flush the buffered messages at end of input."""
        batch_id = self._held.next_batch_id()
        buffered = self._held.before(batch_id)
        if buffered is not None:
            self._handle(buffered, batch_id)


def _drop_seen_messages(messages: DataFrame, seen_bits: DataFrame) -> DataFrame:
    is_seen = f"partition_no = seen_partition AND {_WORD_INDEX_SQL} = seen_word AND seen_bits & {_BIT_MASK_SQL} != 0"
    return messages.join(seen_bits, F.expr(is_seen), "anti")
