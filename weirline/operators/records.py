"""Convert between typed columns and ``map<string, string>`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.numbers import parse_as
from weirline.operators.columns import with_computed

BAD_ENTRIES = "bad_entries"


def to_maps(df: DataFrame, columns: Sequence[str], map_col: str) -> DataFrame:
    """Replace ``columns`` with a map from column name to string value, omitting nulls."""
    entries_sql = ", ".join(
        f"'{column}', CAST(`{column}` AS STRING)" for column in columns
    )
    non_null_entries = F.expr(
        f"map_filter(map({entries_sql}), (name, value) -> value IS NOT NULL)"
    )
    return df.withColumn(map_col, non_null_entries).drop(*columns)


def from_maps(df: DataFrame, map_col: str, schema: StructType) -> DataFrame:
    """Replace a string map column with the typed columns defined by ``schema``.

    Entries are parsed independently. Missing or malformed entries become null, and ``BAD_ENTRIES``
    counts the malformed ones. Keys that are not in the schema are ignored.
    """
    raw_cols = {
        field.name: F.try_element_at(map_col, F.lit(field.name)) for field in schema
    }
    parsed_cols = {
        field.name: parse_as(raw_cols[field.name], field.dataType) for field in schema
    }
    error_flags = [
        (raw.isNotNull() & F.isnull(name)).cast("int") for name, raw in raw_cols.items()
    ]
    return (
        with_computed(df, parsed_cols)
        .withColumn(BAD_ENTRIES, sum(error_flags))
        .drop(map_col)
    )
