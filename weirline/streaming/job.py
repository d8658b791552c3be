"""Run a streaming job over a stored table or a live source.

A job stores all its progress in its output folder. Rerunning with the same folder resumes the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirline.functions.times import SECOND
from weirline.schemas import SEQ, Table
from weirline.session import cached, default_settings, is_local, task_count
from weirline.sinks.tables import SnapshotTable
from weirline.sources.tables import InputFormat, Source, load, load_stream
from weirline.sources.text import (
    needs_sequence_numbers,
    numbered,
    compute_split_end_seqs,
)
from weirline.storage import Folder, resolve_job_folder
from weirline.streaming.replay import TableReplay

BatchHandler = Callable[[DataFrame, int], None]

_END_OF_INPUT_MARKER = "_input_ended"
# Spark's default state store keeps all streaming state on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class RunOptions:
    """Options for how a streaming job consumes its input. The defaults replay a stored table.

    Attributes:
        until: The termination mode. ``"ended"`` treats the available input as complete and flushes
            any remaining state after processing it. ``"caught_up"`` retains that state for a
            later run. ``"stopped"`` waits for more input until the query is stopped.
        batch_interval_ms: The trigger (and therefore checkpoint) interval in ``"stopped"`` mode.
        live: Stream the table's files as they are added, instead of replaying its rows in arrival
            order. The files must then be added in that order.
        batches: The minimum number of batches to split a replayed table into.
        max_batch_bytes: The approximate maximum file input per batch. The rest is deferred to
            later batches, so this bounds both the batch size and the work lost on failure.
        max_batch_messages: The equivalent limit for a topic, in messages.
        stop_after: Return after this many batches, leaving the rest to a later run.
        checkpoint: The checkpoint location. Defaults to a subfolder of the output folder.
    """

    until: Literal["ended", "caught_up", "stopped"] = "ended"
    batch_interval_ms: int = 10 * SECOND
    live: bool = False
    batches: int = 2
    max_batch_bytes: int = 64 * 2**30
    max_batch_messages: int = 200_000_000
    stop_after: int | None = None
    checkpoint: str | None = None

    def __post_init__(self) -> None:
        if self.until not in ("ended", "caught_up", "stopped"):
            raise ValueError(f"unknown way to end a run: {self.until}")
        if self.batches < 1 or (self.stop_after is not None and self.stop_after < 1):
            raise ValueError("a run has at least one batch")
        if min(self.max_batch_bytes, self.max_batch_messages) < 1:
            raise ValueError("a batch must have room for some input")


DEFAULT_RUN_OPTIONS = RunOptions()


class StreamJob:
    """Manages the output folder, input and query for one run of a streaming job."""

    def __init__(
        self, spark: SparkSession, name: str, output: str | None, options: RunOptions
    ):
        self.spark = spark
        self.options = options
        self.folder = resolve_job_folder(spark, output, name)
        self.state = self.folder / "state"
        self._checkpoint = Folder(
            spark, options.checkpoint or (self.folder / "checkpoint").path
        )

    def stream(
        self, source: Source, table: Table, input_format: InputFormat = "parquet"
    ) -> DataFrame:
        """Stream the input in file or message delivery order, which may differ from row order."""
        limits = self.options.max_batch_bytes, self.options.max_batch_messages
        return load_stream(self.spark, source, table, input_format, *limits)

    def log(
        self, source: Source, table: Table, input_format: InputFormat = "parquet"
    ) -> DataFrame:
        """Load input for a job that needs arrival order, as a live stream or a table to replay.

        Drop unneeded rows and columns before :meth:`run` to avoid copying them during replay.
        """
        if not self.options.live:
            return load(self.spark, source, table, input_format)
        return self.stream(source, table, input_format)

    def run(
        self,
        df: DataFrame,
        handler: BatchHandler,
        at_end: Callable[[], None] | None = None,
        order: str = SEQ,
    ) -> None:
        """Call ``handler`` on each batch, then ``at_end`` once the input has ended.

        A static DataFrame is replayed by ``order``, a numeric SQL expression. Rows streamed from
        text or CSV files are assigned their ``seq`` here, with numbering continuing across batches.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            if at_end and (self.folder / _END_OF_INPUT_MARKER).exists():
                raise RuntimeError(
                    "more input came after the job had closed its windows"
                )
            handler(batch, batch_id)

        if not df.isStreaming:
            is_done = self._replay(df, order, handle_batch)
        elif needs_sequence_numbers(df):
            is_done = self._follow(df.writeStream, self._numbering(handle_batch))
        else:
            is_done = self._follow(df.writeStream, handle_batch)
        if is_done and at_end and self.options.until == "ended":
            (self.folder / _END_OF_INPUT_MARKER).make()
            at_end()

    def run_updates(self, aggregated: DataFrame, handler: BatchHandler) -> None:
        """Run a streaming aggregation in update mode, passing the updated rows to ``handler``."""

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            # Evaluating the batch updates Spark's state, so it must be evaluated exactly once.
            # Coalescing drops the batch's output ordering, which Spark's cache may fail to resolve.
            with cached(batch.coalesce(task_count(self.spark))) as updates:
                handler(updates, batch_id)

        self._follow(aggregated.writeStream.outputMode("update"), handle_batch)

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Write an append-only stream to a subfolder exactly once, and return its contents."""
        self.refuse_stop_after()
        path = (self.folder / name).path
        self._await(
            stream.writeStream.outputMode("append")
            .format("parquet")
            .option("path", path)
        )
        return self.spark.read.schema(stream.schema).parquet(path)

    def refuse_stop_after(self) -> None:
        """Raise if ``stop_after`` is set. Used by jobs that cannot count their batches."""
        if self.options.stop_after is not None:
            raise ValueError("this job cannot stop after a number of batches")

    def start(
        self, writer: DataStreamWriter, interval_ms: int | None
    ) -> StreamingQuery:
        """Start a query from the job's checkpoint, using ``availableNow`` if no interval is set."""
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            settings |= _LOCAL_SETTINGS
            # Each shuffle partition has its own state store, and they are never coalesced.
            settings["spark.sql.shuffle.partitions"] = str(task_count(self.spark))
        if interval_ms is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        with default_settings(self.spark, settings):
            return writer.option("checkpointLocation", self._checkpoint.path).start()

    def _follow(self, writer: DataStreamWriter, handler: BatchHandler) -> bool:
        """Call ``handler`` on each batch. Return false if ``stop_after`` ended the run early."""
        batches_started, max_batches = 0, self.options.stop_after or math.inf

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal batches_started
            batches_started += 1
            if batches_started > max_batches:
                # Raising is the only way to prevent Spark from committing the batch.
                raise RuntimeError(
                    "the run has had its batches; this one is left to the next"
                )
            handler(batch, batch_id)

        try:
            self._await(writer.foreachBatch(handle_batch))
        except StreamingQueryException:
            if batches_started <= max_batches:
                raise
        return batches_started <= max_batches

    def _numbering(self, handler: BatchHandler) -> BatchHandler:
        progress = SnapshotTable(self.folder / "splits")

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            seq_offset = progress.note_before(batch_id, "last_seq", 0)
            with cached(compute_split_end_seqs(batch, seq_offset)) as split_ends:
                last_seq = split_ends.agg(F.max("last_seq")).first()[0] or seq_offset
                progress.replace(split_ends, batch_id, last_seq=last_seq)
                handler(numbered(batch, split_ends), batch_id)

        return handle_batch

    def _replay(self, df: DataFrame, order: str, handler: BatchHandler) -> bool:
        """Replay a table, one range partition per batch. Return whether all were processed."""
        limits = self.options.batches, self.options.max_batch_bytes
        replay = TableReplay(df, order, *limits, self.folder / "replay")
        writer = replay.stream.writeStream.foreachBatch(handler)

        def is_caught_up() -> bool:
            return self._committed_batches() >= replay.delivered_count()

        batches_processed = 0
        while not (is_caught_up() and replay.is_exhausted()):
            if batches_processed == self.options.stop_after:
                return False
            if is_caught_up():
                replay.deliver_next()
            self._await(writer, may_wait=False)
            if not is_caught_up():
                # The query was stopped externally.
                return False
            batches_processed += 1
        replay.discard()
        return True

    def _committed_batches(self) -> int:
        names = (self._checkpoint / "commits").names()
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)

    def _await(self, writer: DataStreamWriter, may_wait: bool = True) -> None:
        wait_for_input = may_wait and self.options.until == "stopped"
        query = self.start(
            writer, self.options.batch_interval_ms if wait_for_input else None
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
