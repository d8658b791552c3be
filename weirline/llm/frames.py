"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.storage import new_run_folder

KEY = "key"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a document's join and sort key. Unlike ``doc_id``, it is never null or ambiguous."""
    doc_id = F.col("doc_id")
    fields = {
        "unnamed": doc_id.isNull(),
        "doc_id": doc_id,
        "text_hash": F.xxhash64("text"),
    }
    # Make the fields nullable to match materialized keys. Joining on mismatched types would need a
    # cast, which stops Spark from reusing the existing partitioning.
    return named_struct(
        {name: F.nullif(value, F.lit(None)) for name, value in fields.items()}
    ).alias(KEY)


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(start: Column | int, stop: Column | int) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    start, stop = F.lit(start), F.lit(stop)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so downstream filters and projections reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = _unique_name()
    df = df.withColumn(temp_col, prevent_inlining(struct_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the fields of ``build_output(result)`` as columns.

    ``results`` must have at most one row per document key. ``build_output`` receives that row as a
    struct, or null for unmatched documents.
    """
    key_col = _unique_name()
    result_col = _unique_name()
    result_structs = results.select(
        F.col(KEY).alias(key_col), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        result_structs, key_col, "left"
    )
    return with_struct_fields(joined, build_output(F.col(result_col))).drop(
        key_col, result_col
    )


def with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document's ``text`` to ``df``, which must have one row per document key."""
    return df.join(docs.select(document_key(), "text"), KEY).dropDuplicates([KEY])


def select_by_document_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document key in ``selected``."""
    key_col = _unique_name()
    keys = selected.select(F.col(KEY).alias(key_col))
    matched = docs.withColumn(key_col, document_key()).join(keys, key_col, "left_semi")
    return matched.dropDuplicates([key_col]).drop(key_col)


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct whose field names, unlike aliases, are preserved alongside a generator."""
    return F.named_struct(
        *chain.from_iterable((F.lit(name), fields[name]) for name in fields)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    This truncates the lineage, gives Spark accurate size statistics and frees upstream shuffle
    files. The Parquet files are deleted when the process exits.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "corpus")
    with _shuffle_cleanup(spark):
        df.write.parquet(folder.path)
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def filter_non_unique(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose ``key_col`` value occurs more than once."""
    duplicate_keys = (
        df.groupBy(key_col).count().filter(F.col("count") > 1).select(key_col)
    )
    return df.join(materialize(duplicate_keys), key_col, "left_semi")


def find_later_duplicates(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the rows that duplicate an earlier row's ``key_cols``, ordered by ``order_cols``.

    The added ``first`` column holds the ``order_cols`` values of the first occurrence.
    """
    sort_key = F.struct(*order_cols)
    bounds = df.groupBy(*key_cols).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    first_occurrences = materialize(
        bounds.filter(F.col("first") != F.col("last")).drop("last")
    )
    return df.join(first_occurrences, key_cols).filter(sort_key != F.col("first"))


def _unique_name() -> str:
    return f"_{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    set_by_user = spark.conf.get(_SHUFFLE_CLEANUP, None) is not None
    if not set_by_user:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not set_by_user:
            spark.conf.unset(_SHUFFLE_CLEANUP)
