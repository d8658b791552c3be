"""Folder operations and atomic publishing on shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import SparkSession

from weirline.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Temporary folders published by this process and not yet reclaimed, keyed by path.
_TEMPORARY_FOLDERS: dict[str, OwnedFolder] = {}


class Folder:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        parent_path, separator, _ = self.path.rpartition("/")
        return Folder(self.spark, parent_path if separator else ".")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def numbers(self, label: str) -> list[int]:
        """Return the numbers from entries named ``<label>=<number>``, in ascending order."""
        matches = (re.fullmatch(rf"{label}=(\d+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def size(self) -> int:
        """Return the total size of this path in bytes."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make(self) -> None:
        """Create the folder and its parents, if they are missing."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this folder."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file in this folder."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_over(self, target: Folder) -> None:
        """Rename this file to ``target``, overwriting it atomically."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        file_context = hadoop_fs.FileContext.getFileContext(
            self._file_system.getUri(), hadoop_conf
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, options)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by this run. Only owned folders can be deleted."""

    def __truediv__(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. The folder must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path)


def new_run_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique folder path under the cluster's shared storage root."""
    return OwnedFolder(
        spark, f"{_shared_root(spark)}/weirline/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_job_folder(spark: SparkSession, output: str | None, prefix: str) -> Folder:
    """Return the job's output folder: ``output`` if given, otherwise a new shared folder."""
    return Folder(spark, output or new_run_folder(spark, prefix).path)


def new_staging_folder(target: Folder) -> OwnedFolder:
    """Return a unique staging path next to ``target``, hidden from readers of the parent folder."""
    return OwnedFolder(
        target.spark, f"{target.parent.path}/.pending-{uuid.uuid4().hex}"
    )


def publish(target: Folder, write: Callable[[Folder], None]) -> OwnedFolder | None:
    """Call ``write`` on a hidden staging folder, then rename that folder to ``target``.

    Publishing is atomic, so readers never see partial output, even after a failed attempt.
    If ``target`` already exists, skip the write and return ``None``.
    """
    if target.exists():
        return None
    staging = new_staging_folder(target)
    write(staging)
    staging.move_to(target)
    return OwnedFolder(target.spark, target.path)


def publish_temporary(target: Folder, write: Callable[[Folder], None]) -> bool:
    """:func:`publish` a folder and track it for later cleanup. Return whether it was written."""
    published = publish(target, write)
    if published:
        _TEMPORARY_FOLDERS[target.path] = published
    return published is not None


def reclaim_temporary(folder: Folder) -> OwnedFolder | None:
    """Untrack and return a temporary folder for deletion, if this process published it."""
    return _TEMPORARY_FOLDERS.pop(folder.path, None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_root(spark)


@cache
def _local_root(spark: SparkSession) -> str:
    """Create a temporary root, deleted on exit, for a local session with none configured."""
    folder = OwnedFolder(spark, f"file:{tempfile.mkdtemp(prefix='weirline-')}")
    folder.remove_at_exit()
    return folder.path
