"""Helpers for writing small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from weirline import schemas
from weirline.plans.expected import expand_query_references

TABLES = [value for value in vars(schemas).values() if isinstance(value, schemas.Table)]


def write_table(
    data_set: Path | str, table: schemas.Table, rows: Iterable[Sequence]
) -> None:
    """Append rows to a table in the dataset as a single Parquet file."""
    table_dir = Path(data_set) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    temp_file = table_dir / ".writing"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), temp_file
    )
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def query_duckdb(data_set: Path | str, query: str) -> pa.Table:
    """Query the dataset's tables in DuckDB. Use ``$name`` to reference an expected result."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_set) / f"{table.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return pa.table(connection.sql(expand_query_references(query)))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamp columns as epoch microseconds."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        columns = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
            for column in table.columns
        )
        table = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        map(tuple, table), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}, expected {expected_row}")
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def apply_changes(changelog: DataFrame, order_col: str) -> list[tuple]:
    """Replay a changelog and return the final rows. Retracting a missing row is an error."""
    columns = [name for name in changelog.columns if name not in (order_col, "is_add")]
    current_rows = set()
    for change in changelog.orderBy(order_col, "is_add").collect():
        row = tuple(change[name] for name in columns)
        assert (row in current_rows) != change.is_add, change
        current_rows ^= {row}
    return to_sorted_rows(current_rows)


def _sort_key(value: object) -> tuple:
    return (False,) if value is None else (True, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
