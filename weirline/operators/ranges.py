"""Assign rows to range buckets without a join or a shuffle."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of range boundaries to collect to the driver and embed in a query plan.
MAX_CUTS = 32_768
# Integers below this magnitude are exactly representable as doubles.
MAX_EXACT_DOUBLE_INT = 2**53


def with_range_index(
    df: DataFrame, output_col: str, position_sql: str, boundaries: Iterable
) -> DataFrame:
    """Add a range index: the number of distinct ``boundaries`` strictly below the row's position.

    The SQL expression ``position_sql`` is compared as a double, so beyond ``MAX_EXACT_DOUBLE_INT``
    a row near a boundary may fall on the wrong side. The index is always non-decreasing in position.
    """
    splits = sorted({_next_double(boundary) for boundary in boundaries})
    df = _bucketize(
        df.selectExpr("*", f"{position_sql} AS _position"), {"_position": splits}
    )
    df = df.withColumn(output_col, F.expr(_bucket_index_sql("_position")))
    return df.drop("_position", "_position_bucket")


def with_composite_range_index(
    df: DataFrame, output_col: str, columns: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    """Apply :func:`with_range_index` to a composite numeric key in lexicographic order.

    Each column is mapped to its rank among the boundary values, and the ranks are encoded as one
    mixed-radix number. Nulls sort first.
    """
    splits: dict[str, list[float]] = {}
    key_sql, boundary_keys, key_limit = "0D", [0.0] * len(boundaries), 1
    for column, values in zip(
        columns, zip(*map(_boundary_as_doubles, boundaries), strict=True), strict=True
    ):
        if key_limit > MAX_EXACT_DOUBLE_INT:
            break
        # Give each boundary value its own bucket so that the next column can break ties.
        finite_values = {value for value in values if math.isfinite(value)}
        splits[column] = sorted(
            finite_values | {_next_double(value) for value in finite_values}
        )
        radix = 2 ** len(splits[column]).bit_length()
        key_sql = f"({key_sql}) * {radix} + {_bucket_index_sql(column)}"
        ranks = (bisect_right(splits[column], value) for value in values)
        boundary_keys = [
            prefix * radix + rank
            for prefix, rank in zip(boundary_keys, ranks, strict=True)
        ]
        key_limit *= radix
    indexed_df = with_range_index(
        _bucketize(df, splits), output_col, key_sql, boundary_keys
    )
    return indexed_df.drop(*(f"{column}_bucket" for column in splits))


def _boundary_as_doubles(cut: tuple) -> tuple[float, ...]:
    """Convert a composite boundary to doubles.

    Values after one that may have lost precision become infinity, so they cannot break ties.
    """
    for index, value in enumerate(cut):
        if abs(value) >= MAX_EXACT_DOUBLE_INT:
            return (*map(float, cut[: index + 1]), *[math.inf] * (len(cut) - index - 1))
    return tuple(map(float, cut))


def _bucketize(df: DataFrame, splits: Mapping[str, list[float]]) -> DataFrame:
    """Add ``<column>_bucket``: the number of split points at or below the column's value."""
    # Bucketizer needs at least one inner split. The largest double is above every position.
    max_double = math.nextafter(math.inf, 0)
    return Bucketizer(
        splitsArray=[
            [-math.inf, *(values or [max_double]), math.inf]
            for values in splits.values()
        ],
        inputCols=[*splits],
        outputCols=[f"{column}_bucket" for column in splits],
    ).transform(df)


def _bucket_index_sql(column: str) -> str:
    return f"coalesce(int(`{column}_bucket`), 0)"


def _next_double(value: float) -> float:
    return math.nextafter(value, math.inf)
