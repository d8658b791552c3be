"""Tests for accumulator-based aggregates in SQL, on DataFrames and in per-row changelogs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.functions.named import register_aggregate
from weirline.operators.accumulators import Aggregate, TableAggregate, accumulate
from weirline.plans.sensors.aggregates import TOP_TWO
from weirline.schemas import DOUBLE, SENSOR_READINGS, STRING, make_schema
from weirline.sources.tables import load


def merge_bounds(one, other):
    return np.fmin(one[0], other[0]), np.fmax(one[1], other[1])


BOUNDS_ACCUMULATOR_ARGS = {
    "empty": (np.nan, np.nan),
    "add": lambda acc, x: merge_bounds(acc, (x, x)),
    "merge": merge_bounds,
}


@pytest.fixture
def small_batches(spark):
    """Return a session with Arrow batches small enough that most keys span several batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("sql", [False, True])
def test_custom_aggregate_works_on_scalar_values(small_batches, awkward, sql):
    aggregates = {
        "spread": Aggregate(
            **BOUNDS_ACCUMULATOR_ARGS, finish=lambda state: state[1] - state[0]
        )
    }
    expected_sql = """
        SELECT id, max(temperature) - min(temperature) AS spread FROM sensor_readings GROUP BY id
    """
    actual = plans.accumulators_in_sql(
        small_batches, awkward, aggregates=aggregates, sql=sql
    )
    assert_rows_equal(actual, query_duckdb(awkward, expected_sql))


@pytest.mark.parametrize("sql", [False, True])
def test_stddev_of_constant_values_is_exactly_zero(spark, sql):
    readings = spark.range(25_000).selectExpr("'a' AS id", "1e9 + 0.1 AS temperature")
    assert plans.accumulators_in_sql(spark, readings, sql=sql).first().stddev_temp == 0


def test_table_aggregate_returns_top_two_in_dataframe_api_and_sql(spark, awkward):
    readings = load(spark, awkward, SENSOR_READINGS)
    expected = query_duckdb(
        awkward, "SELECT id, row_num, top_temperature FROM $top_two_per_key"
    )
    per_sensor = accumulate(readings, ["id"], "temperature", {"top": TOP_TWO})
    assert_rows_equal(per_sensor.select("id", F.inline("top")), expected)
    register_aggregate(spark, "top_two", TOP_TWO)
    query = """
        WITH sensors AS (SELECT id, top_two(temperature) AS top FROM {rows} GROUP BY id)
        SELECT id, inline(top) FROM sensors
    """
    assert_rows_equal(spark.sql(query, rows=readings), expected)


def test_custom_table_aggregate_retracts_previous_result_on_each_reading(
    small_batches, awkward
):
    bounds = TableAggregate(
        **BOUNDS_ACCUMULATOR_ARGS,
        columns=make_schema(side=STRING, degrees=DOUBLE),
        emit=lambda state: [("low", state[0]), ("high", state[1])],
    )
    expected_sql = """
        WITH results AS (
            SELECT seq, id, unnest(['low', 'high']) AS side, unnest(ends) AS degrees
            FROM (
                SELECT *, [min(temperature) OVER so_far, max(temperature) OVER so_far] AS ends
                FROM sensor_readings WINDOW so_far AS (PARTITION BY id ORDER BY seq)
            )
        )
        SELECT seq, true AS is_add, side, id, degrees FROM results
        UNION ALL
        SELECT seq, false, side, id, lag(degrees) OVER in_order FROM results
        WINDOW in_order AS (PARTITION BY id, side ORDER BY seq)
        QUALIFY row_number() OVER in_order > 1
    """
    actual = plans.table_aggregate_changelog(
        small_batches, awkward, name="bounds", aggregate=bounds
    )
    assert_rows_equal(actual, query_duckdb(awkward, expected_sql))
