"""Mergeable aggregates.

A measure can be partially aggregated over any partitioning of the rows and then merged. The same
definition therefore works for overlapping windows, slices of a hot key and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Measure:
    """An aggregate defined by a per-row input and the functions that merge partial results.

    Attributes:
        value: The per-row input expression.
        merge: The aggregate function over partial results. It must ignore nulls.
        add: The pairwise form of ``merge`` for two partial results, either of which may be null.
            Required only for running aggregates.
        start: The initial aggregate function over ``value``, if different from ``merge``.
    """

    value: Column
    merge: Callable[[Column], Column]
    add: Callable[[Column, Column], Column] | None = None
    start: Callable[[Column], Column] | None = None


Measures = Mapping[str, Measure]


def sum_of(value: Column) -> Measure:
    """Return a measure that sums the non-null values."""
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def row_count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return sum_of(increment.cast("bigint"))


def max_of(value: Column) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(value, F.max, F.greatest)


def max_by_row(value: Column) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(value, F.min, F.least)


def highest_row(value_col: str, order: str, *other_cols: str) -> Measure:
    """Return a measure for the row with the maximum ``value_col``, as a struct of the given columns.

    Ties are broken by the smallest ``order``, which must be an integer column.
    """
    return max_of(
        F.struct(value_col, F.bitwise_not(order).alias("earliness"), order, *other_cols)
    )


def hll_sketch(value: Column, bits: int = SKETCH_BITS) -> Measure:
    """Return a HyperLogLog measure of the distinct non-null values, with up to 2^bits registers."""
    return Measure(
        value, F.hll_union_agg, start=lambda column: F.hll_sketch_agg(column, bits)
    )


def mean_measures(column: str) -> dict[str, Measure]:
    """Return the sum and non-null count measures required by :func:`finalize_mean`."""
    value = F.col(column)
    return {
        f"{column}_sum": sum_of(value),
        f"{column}_cnt": row_count(value.isNotNull()),
    }


def finalize_mean(column: str) -> Column:
    """Compute the mean of non-null values from :func:`mean_measures`, or null if there are none."""
    return F.try_divide(f"{column}_sum", f"{column}_cnt")


def contributions(measures: Measures) -> list[Column]:
    """Return each measure's per-row input expression, aliased to the measure name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def partial_aggregates(measures: Measures) -> list[Column]:
    """Return the expressions that aggregate input rows into partial results."""
    return [(m.start or m.merge)(m.value).alias(name) for name, m in measures.items()]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return the expressions that merge the partial results stored in the measure columns."""
    return [
        measure.merge(F.col(name)).alias(name) for name, measure in measures.items()
    ]
