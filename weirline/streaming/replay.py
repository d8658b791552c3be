"""Replay a stored log to a streaming job in arrival order."""

from __future__ import annotations

import hashlib
import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.ranges import with_range_index
from weirline.storage import Folder, publish_temporary, reclaim_temporary

_PART = "part"
_SOURCE_FILES = "_source_files"
_QUANTILE_ACCURACY = 100
_MAX_SAMPLED_FILES = 32
# A partition may be written by only a few tasks. Small row groups still allow parallel reads.
_ROW_GROUP_BYTES = 4 * 2**20


class TableReplay:
    """Range-partitions a table by ``order`` and delivers one partition at a time as a file stream.

    A table's files are unordered, so the table is copied once, without a shuffle. A later run on
    the same folder resumes with the remaining partitions. There are ``min_partitions`` partitions,
    or more if needed to limit each to roughly ``max_bytes`` of the source files.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: str,
        min_partitions: int,
        max_bytes: int,
        folder: Folder,
    ):
        self._rows, self._folder = rows, folder
        self._waiting = folder / "waiting"
        self._delivered = folder / "delivered"
        files = sorted(rows.inputFiles())
        digest = hashlib.sha256("\n".join(files).encode()).hexdigest()

        def stage_partitions(staging: Folder) -> None:
            sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
            sizes = [
                Folder(folder.spark, unquote(file)).size() for file in sampled_files
            ]
            required_partitions = math.ceil(
                len(files) * fmean(sizes or [0]) / max_bytes
            )
            _write_parts(
                rows,
                order,
                max(min_partitions, required_partitions),
                staging / "waiting",
            )
            staging.write_text(_SOURCE_FILES, digest)

        if (
            not publish_temporary(folder, stage_partitions)
            and folder.read_text(_SOURCE_FILES) != digest
        ):
            raise ValueError(
                "the table has changed since its replay began; follow it live instead"
            )
        self._delivered.make()

    @property
    def stream(self) -> DataFrame:
        """A streaming DataFrame over the partitions delivered so far."""
        reader = self._delivered.spark.readStream.schema(self._rows.schema)
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)

    def delivered_count(self) -> int:
        """Return the number of partitions delivered to the stream."""
        return len(self._delivered.numbers(_PART))

    def is_exhausted(self) -> bool:
        """Return whether all partitions have been delivered."""
        return not self._waiting.numbers(_PART)

    def deliver_next(self) -> None:
        """Atomically move the next partition into the stream's source folder."""
        name = f"{_PART}={self._waiting.numbers(_PART)[0]}"
        (self._waiting / name).move_to(self._delivered / name)

    def discard(self) -> None:
        """Delete the delivered partitions if this process created them."""
        if owned_folder := reclaim_temporary(self._folder):
            (owned_folder / "delivered").remove()


def _write_parts(
    rows: DataFrame, order: str, num_partitions: int, folder: Folder
) -> None:
    boundaries = []
    if num_partitions > 1:
        probabilities = [i / num_partitions for i in range(1, num_partitions)]
        quantiles = F.percentile_approx(
            F.expr(order), probabilities, _QUANTILE_ACCURACY * num_partitions
        )
        boundaries = sorted(set(rows.agg(quantiles).first()[0] or ()))
    writer = with_range_index(rows, _PART, order, boundaries).write.partitionBy(_PART)
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder.path)
