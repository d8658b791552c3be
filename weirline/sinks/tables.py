"""Parquet table sinks for streaming micro-batches.

Each batch is committed atomically to a folder named after its id. A replayed batch is a no-op
because its folder already exists, which makes the output exactly-once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.operators.columns import empty, union_all
from weirline.operators.ranking import first_n_per_group
from weirline.schemas import BIGINT, make_schema
from weirline.session import cached
from weirline.storage import Folder, publish, publish_temporary, reclaim_temporary

_METADATA_FILE = "_notes.json"
_PARTITION_MANIFEST_FILE = "_parts.json"


class AppendTable:
    """An append-only table with one folder per batch."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows, keeping only the columns in the table schema."""
        writer = rows.select(*self.schema.names).write
        publish(
            self.folder / f"batch={batch_id}",
            lambda staging: writer.parquet(staging.path),
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )


class RevisionTable:
    """A merge-on-read table: each batch appends its changed rows, tagged with ``batch_no``."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        self._revisions = AppendTable(
            folder, StructType([*schema, *make_schema(batch_no=BIGINT)])
        )
        self._keys = keys

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, which must have at most one row per key."""
        self._revisions.write(
            rows.selectExpr("*", f"{batch_id}L AS batch_no"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest_df = first_n_per_group(
            self._revisions.read(), self._keys, [F.desc("batch_no")], 1, "_age"
        )
        return latest_df.drop("batch_no", "_age")


class SnapshotTable:
    """A table that every batch overwrites: ``version=N`` holds the snapshot after batch N.

    Intended for data of bounded size. The two latest versions are retained, since a replayed batch
    reads the previous one. Versions written by another process are also retained. If ``schema`` is
    omitted, it is inferred from the first write, and the table cannot be read until it has data.
    """

    def __init__(self, folder: Folder, schema: StructType | None = None):
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with the given rows."""
        self.replace(rows, batch_id)

    def replace(self, rows: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Commit a new snapshot, with optional metadata for the next batch to read."""
        if self.schema is None:
            self.schema = rows.schema
        if batch_id < self.next_batch_id():
            return

        def write_snapshot(staging: Folder) -> None:
            rows.select(*self.schema.names).write.parquet(staging.path)
            if metadata:
                staging.write_text(_METADATA_FILE, json.dumps(metadata))

        publish_temporary(self.folder / f"version={batch_id}", write_snapshot)
        _remove_owned_folders(
            self.folder, "version", keep=self.folder.numbers("version")[-2:]
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        latest_df = self.before(self.next_batch_id())
        return empty(self.folder.spark, self.schema) if latest_df is None else latest_df

    def touched_by(self, rows: DataFrame) -> SnapshotTable:
        """Return the whole table, since every batch rewrites the full snapshot."""
        return self

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest snapshot before ``batch_id``, or ``None`` if there is none."""
        version = _latest_folder_before(self.folder, "version", batch_id)
        if version is None:
            return None
        reader = self.folder.spark.read
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(
            version.path
        )

    def note_before(self, batch_id: int, name: str, default: Any) -> Any:
        """Return a metadata value from the latest snapshot before ``batch_id``, or ``default``."""
        version = _latest_folder_before(self.folder, "version", batch_id)
        if version is None or not (version / _METADATA_FILE).exists():
            return default
        return json.loads(version.read_text(_METADATA_FILE)).get(name, default)

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self.folder.numbers("version"), default=-1) + 1


class PartitionedTable:
    """A table for data that grows over time. Each batch rewrites only the affected partitions.

    ``partition_col`` is an integer partition key, such as the day. ``batch=N/part=P`` holds
    partition P as written by batch N. The manifest ``batch=N/_parts.json`` maps each partition to
    the batch that holds its data as of batch N.
    """

    def __init__(self, folder: Folder, schema: StructType, partition_col: Column):
        self.folder = folder
        self.schema = schema
        self._part = F.coalesce(partition_col.cast("string"), F.lit("none")).alias(
            "part"
        )

    def touched_by(self, rows: DataFrame) -> TablePartitions:
        """Return the partitions that the rows belong to."""
        return TablePartitions(
            self, {row.part for row in rows.select(self._part).distinct().collect()}
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self.content_before(self._next_batch_id())

    def content_before(
        self, batch_id: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) as of the start of a batch."""
        paths = [
            (self.folder / f"batch={version}" / f"part={partition}").path
            for partition, version in self._holders_before(batch_id).items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace_parts(
        self, rows: DataFrame, batch_id: int, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with the rows."""
        if batch_id < self._next_batch_id():
            return
        previous_manifest = self._holders_before(batch_id)

        def write_partitions(staging: Folder) -> None:
            output_df = rows.select(*self.schema.names, self._part)
            output_df.write.partitionBy("part").parquet(staging.path)
            written = [
                name[len("part=") :]
                for name in staging.names()
                if name.startswith("part=")
            ]
            unchanged = {
                key: version
                for key, version in previous_manifest.items()
                if key not in partitions
            }
            staging.write_text(
                _PARTITION_MANIFEST_FILE,
                json.dumps(unchanged | dict.fromkeys(written, batch_id)),
            )

        publish_temporary(self.folder / f"batch={batch_id}", write_partitions)
        _remove_owned_folders(
            self.folder,
            "batch",
            {*previous_manifest.values(), *self.folder.numbers("batch")[-2:]},
        )

    def _next_batch_id(self) -> int:
        return max(self.folder.numbers("batch"), default=-1) + 1

    def _holders_before(self, batch_id: int) -> dict[str, int]:
        batch_folder = _latest_folder_before(self.folder, "batch", batch_id)
        return (
            {}
            if batch_folder is None
            else json.loads(batch_folder.read_text(_PARTITION_MANIFEST_FILE))
        )


@dataclass(frozen=True)
class TablePartitions:
    """A set of partitions of a :class:`PartitionedTable`, read and overwritten as a unit."""

    table: PartitionedTable
    parts: Collection[str]

    def before(self, batch_id: int) -> DataFrame:
        """Read these partitions as of the start of a batch."""
        return self.table.content_before(batch_id, self.parts)

    def after(self, batch_id: int) -> DataFrame:
        """Read these partitions as of the end of a batch."""
        return self.before(batch_id + 1)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite these partitions. Every row must belong to one of them."""
        self.table.replace_parts(rows, batch_id, self.parts)


class MergedTable(SnapshotTable):
    """A snapshot table that applies ``merge`` to the union of its existing rows and each batch."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder, schema)
        self._merge = merge

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows into the table."""
        self.replace(self._merge(union_all(self.before(batch_id), rows)), batch_id)


class UpsertTable(SnapshotTable):
    """A snapshot table in which incoming rows replace existing rows with the same keys."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        super().__init__(folder, schema)
        self._keys = keys

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows, using null-safe key comparison."""
        existing_df = self.before(batch_id)
        if existing_df is None:
            self.replace(rows, batch_id)
            return
        join_key = F.struct(*self._keys)
        with cached(rows):
            unchanged_df = existing_df.join(
                rows.select(join_key.alias("_key")), join_key == F.col("_key"), "anti"
            )
            self.replace(union_all(unchanged_df, rows), batch_id)


def _latest_folder_before(folder: Folder, prefix: str, batch_id: int) -> Folder | None:
    earlier_ids = [
        folder_id for folder_id in folder.numbers(prefix) if folder_id < batch_id
    ]
    return folder / f"{prefix}={earlier_ids[-1]}" if earlier_ids else None


def _remove_owned_folders(folder: Folder, prefix: str, keep: Collection[int]) -> None:
    for folder_id in folder.numbers(prefix):
        if folder_id not in keep and (
            owned_folder := reclaim_temporary(folder / f"{prefix}={folder_id}")
        ):
            owned_folder.remove()
