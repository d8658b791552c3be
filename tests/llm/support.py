"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Null, empty, blank, oddly spaced, non-ASCII, control characters, one huge word, and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\none\n\n",
    "  Straße ÉÉ 😀 é\x00 \x1f\x85 İ\r\n",
    "x" * 70_000,
    " ".join(f"w{i}" for i in range(120_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "first",
    "size",
    "set",
    "names",
    "places",
    "rest",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from a DDL schema and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).repartition(3)


def make_corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a corpus with extra columns whose names collide with the operators' internal ones."""
    docs = table(spark, "doc_id long, text string", documents)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_columns(result: DataFrame) -> list:
    """Collect rows sorted by ID (nulls last) and assert that the extra columns are unchanged."""
    rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def numbered(texts: Iterable[str | None], first: int = 0) -> list[Document]:
    """Assign consecutive IDs to the texts, starting at ``first``."""
    return list(enumerate(texts, first))


def read_rows(data_set: str, name: str) -> list[dict]:
    """Read one table of a data set as a list of dicts."""
    return pq.read_table(Path(data_set) / f"{name}.parquet").to_pylist()


def write_data_set(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet and return the data set path."""
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def write_extended_sample(
    sample: str, folder: Path, texts: Iterable[str | None]
) -> tuple[str, list[dict]]:
    """Write the sample documents, edge-case texts and ``texts``; return the path and the rows."""
    rows = read_rows(sample, "documents")
    null_row = dict.fromkeys(rows[0])
    extra_docs = numbered([*EDGE_CASE_TEXTS, *texts], first=1_000_000)
    rows += [null_row | {"doc_id": doc_id, "text": text} for doc_id, text in extra_docs]
    return write_data_set(folder, documents=rows), rows


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at ``n_edits`` random positions."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return words
