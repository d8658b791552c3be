"""Catalog helpers that expose a job's inputs and outputs to SQL.

Tables are always external, each with its own location, so dropping one never deletes data.
"""

from __future__ import annotations

import threading
import uuid
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weirline.sources.text import CSV_OPTIONS
from weirline.storage import Folder

_TEMP_VIEW_LOCK = threading.Lock()


def register_view_and_query(
    name: str, df: DataFrame, query: str, **parameters: Any
) -> DataFrame:
    """Register a batch or streaming DataFrame as a session-scoped temp view and query it.

    The query stays bound to ``df``, even if another thread replaces the view.
    """
    with _TEMP_VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.sql(query, parameters)


def create_table(
    name: str,
    schema: StructType,
    folder: Folder,
    stored_as: Literal["parquet", "csv"] = "parquet",
) -> None:
    """Create an external table in the catalog. Fails if the table already exists."""
    folder.make()
    options = CSV_OPTIONS if stored_as == "csv" else {}
    folder.spark.catalog.createTable(
        name, folder.full_path, stored_as, schema, **options
    )


def create_table_like(name: str, source_table: str, folder: Folder) -> None:
    """Create an empty Parquet table with the schema of ``source_table`` but none of its options."""
    if folder.names():
        raise FileExistsError(f"{folder.path} already exists and is not empty")
    create_table(name, folder.spark.table(source_table).schema, folder)


def unique_table_name(prefix: str) -> str:
    """Generate a unique table name for runs that do not specify one."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
