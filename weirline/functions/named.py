"""Register named functions for use from both SQL and the DataFrame API.

Scalar and table functions are defined in SQL. Spark inlines their bodies, so calls add no
overhead. All registrations are session-scoped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from weirline.operators.accumulators import Accumulator

_VALUES_PER_STEP = 10_000


def register_scalar(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> Callable[..., Column]:
    """Register the SQL expression ``body`` as a function, and return it for use on columns."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`({parameters}) "
        f"RETURNS {return_type} RETURN {body}"
    )
    return lambda *args: F.call_function(name, *args)


def register_table_function(
    spark: SparkSession, name: str, parameters: str, columns: str, rows: str
) -> Callable[..., DataFrame]:
    """Register a table-valued function; ``rows`` is a SQL expression for an array of output rows.

    In SQL, join it with ``LATERAL name(...)``. The returned function takes a DataFrame and the
    argument columns and performs the equivalent inner lateral join.
    """
    row_type = DataType.fromDDL(columns).simpleString()
    array_func = register_scalar(
        spark, f"{name}_rows", parameters, f"ARRAY<{row_type}>", rows
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`({parameters}) RETURNS TABLE ({columns}) "
        f"RETURN SELECT * FROM inline({rows})"
    )

    def join_lateral(df: DataFrame, *args: Column | str) -> DataFrame:
        nested_df = df.withColumn("_rows", array_func(*args))
        return nested_df.select(*df.columns, F.inline("_rows"))

    return join_lateral


def register_aggregate(
    spark: SparkSession, name: str, accumulator: Accumulator
) -> Callable[..., Column]:
    """Register an aggregate function over one scalar column, and return it for use in ``agg``.

    A table aggregate returns an array of rows; explode it with ``inline(name(column))``.

    Spark collects all of a group's values in one task before it calls a Python aggregate. For
    potentially large groups, :func:`~weirline.operators.accumulators.accumulate` returns the same
    result without doing so.
    """

    def aggregate_group(values: pa.Array) -> object:
        state = accumulator.of_each(pa.nulls(1))
        for start in range(0, len(values), _VALUES_PER_STEP):
            states = np.hstack(
                [state, accumulator.of_each(values[start : start + _VALUES_PER_STEP])]
            )
            state = accumulator.running(states, [0])[:, -1:]
        return accumulator.results(state)[0].as_py()

    spark.udf.register(name, F.arrow_udf(aggregate_group, accumulator.result_type))
    return lambda *args: F.call_function(name, *args)
