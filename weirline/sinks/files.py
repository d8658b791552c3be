"""Writers for batch job output. Writing to an existing folder fails instead of overwriting it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from weirline.operators.columns import empty
from weirline.session import run_concurrently
from weirline.sources.text import CSV_OPTIONS
from weirline.storage import Folder, new_staging_folder


def save(rows: DataFrame, folder: Folder, by: str | None = None) -> DataFrame:
    """Write rows as Parquet and read them back to avoid recomputing them downstream.

    If ``by`` is given, the output is partitioned by that column.
    """
    rows.write.parquet(folder.path, partitionBy=by)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def save_all(folder: Folder, **outputs: DataFrame) -> dict[str, DataFrame]:
    """:func:`save` several outputs concurrently, each to a subfolder named after it."""
    write_tasks = (partial(save, df, folder / name) for name, df in outputs.items())
    return dict(zip(outputs, run_concurrently(folder.spark, *write_tasks), strict=True))


def save_partitioned(
    rows: DataFrame, folder: Folder, partition_col: Column, names: Sequence[str]
) -> None:
    """Split rows into subfolders by ``partition_col`` in one pass. Values must be in ``names``."""
    existing = sorted(set(names) & set(folder.names()))
    if existing:
        raise FileExistsError(f"{(folder / existing[0]).path} already exists")
    staging = new_staging_folder(folder / names[0])
    try:
        rows.withColumn("_name", partition_col).write.partitionBy("_name").parquet(
            staging.path
        )
        for name in names:
            partition_folder = staging / f"_name={name}"
            if not partition_folder.exists():
                save(empty(rows.sparkSession, rows.schema), partition_folder)
            partition_folder.move_to(folder / name)
    finally:
        staging.remove()


def write_json_lines(rows: DataFrame, folder: Folder) -> None:
    """Write one compact UTF-8 JSON object per line, omitting null fields."""
    rows.write.json(folder.path, encoding="UTF-8", lineSep="\n", ignoreNullFields=True)


def write_text_blocks(rows: DataFrame, column: str, folder: Folder) -> None:
    """Write newline-terminated strings verbatim, with no extra separator between them."""
    rows.selectExpr(f"left(`{column}`, length(`{column}`) - 1)").write.text(folder.path)


def write_single_csv(rows: DataFrame, file: Folder) -> None:
    """Write a small result as a single headerless CSV file, overwriting any existing file.

    Only the write runs in one task; upstream stages stay parallel. Every field is quoted so that
    no value can be mistaken for a comment or a byte order mark. Nulls are written as ``""``.
    """
    staging = new_staging_folder(file)
    try:
        options = {**CSV_OPTIONS, "lineSep": "\n", "quoteAll": "true"}
        rows.repartition(1).write.options(**options).csv(staging.path)
        (part_file,) = (name for name in staging.names() if name.startswith("part-"))
        (staging / part_file).move_over(file)
    finally:
        staging.remove()
