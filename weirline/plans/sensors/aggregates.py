"""Per-sensor temperature aggregations using accumulator-based user-defined aggregates (UDAFs).

Each job accepts a custom aggregate in place of its default and leaves it registered by name in the
session. Null ids form one group.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.named import register_aggregate
from weirline.operators.accumulators import (
    AFTER,
    BEFORE,
    Aggregate,
    States,
    TableAggregate,
    accumulate,
    aggregate_states,
    with_running_results,
)
from weirline.operators.changelog import IS_ADD
from weirline.plans.sensors.readings import SENSOR_KEYS, load_readings
from weirline.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    SENSOR_READINGS,
    SEQ,
    STRING,
    make_schema,
)
from weirline.session import run_concurrently
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.tables import Source
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import advance_position


def _merge_variance_states(earlier: States, later: States) -> tuple:
    """Merge counts, means and sums of squared deviations (M2) in a numerically stable way."""
    (count, mean, m2), (later_count, later_mean, later_m2) = earlier, later
    weight = later_count / np.maximum(count + later_count, 1)
    delta = later_mean - mean
    return (
        count + later_count,
        mean + weight * delta,
        m2 + later_m2 + count * weight * delta * delta,
    )


def _merge_top_two(earlier: States, later: States) -> tuple:
    second_highest = np.maximum(
        np.minimum(earlier[0], later[0]), np.maximum(earlier[1], later[1])
    )
    return np.maximum(earlier[0], later[0]), second_highest


MEAN = Aggregate(
    empty=(0, 0),
    add=lambda state, value: (state[0] + value, state[1] + 1),
    merge=np.add,
    finish=lambda state: state[0] / state[1],
)
STANDARD_DEVIATION = Aggregate(
    empty=(0, 0, 0),
    add=lambda state, value: _merge_variance_states(state, (1, value, 0)),
    merge=_merge_variance_states,
    finish=lambda state: np.sqrt(state[2] / state[0]),
)
# Both values are initialized to zero, so neither is ever null or negative.
TOP_TWO = TableAggregate(
    empty=(0, 0),
    add=lambda state, value: _merge_top_two(state, (value, -np.inf)),
    merge=_merge_top_two,
    columns=make_schema(row_num=INT, top_temperature=DOUBLE),
    emit=lambda state: [(1, state[0]), (2, state[1])],
)


def avg_udaf(
    spark: SparkSession,
    source: Source,
    *,
    aggregate: Aggregate = MEAN,
    sql: bool = False,
) -> DataFrame:
    """Register the ``avg_temp`` UDAF and return the mean temperature per sensor.

    See :func:`accumulators_in_sql` for the ``sql`` flag.
    """
    return accumulators_in_sql(
        spark, source, aggregates={"avg_temp": aggregate}, sql=sql
    )


def accumulators_in_sql(
    spark: SparkSession,
    source: Source,
    *,
    aggregates: Mapping[str, Aggregate] | None = None,
    sql: bool = False,
) -> DataFrame:
    """Register aggregates, by default ``avg_temp`` and ``stddev_temp``, and apply them per sensor.

    If ``sql`` is true, one query calls them all on the raw column, which shuffles all of a sensor's
    rows to one task. Otherwise each task does a partial aggregation first. The result is the same.
    """
    aggregates = aggregates or {"avg_temp": MEAN, "stddev_temp": STANDARD_DEVIATION}
    for name, aggregate in aggregates.items():
        register_aggregate(spark, name, aggregate)
    readings = load_readings(spark, source)
    if not sql:
        return accumulate(readings, SENSOR_KEYS, "temperature", aggregates)
    agg_exprs = ", ".join(f"`{name}`(temperature) AS `{name}`" for name in aggregates)
    return spark.sql(
        f"SELECT id, {agg_exprs} FROM {{readings}} GROUP BY id", readings=readings
    )


def table_aggregate_changelog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    name: str = "top_two",
    aggregate: TableAggregate = TOP_TWO,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Write the changelog of a per-sensor table aggregate, by default the top two temperatures.

    Each reading retracts its sensor's previous result rows and adds the new ones. Replaying
    ``changes`` in ``seq`` order, retractions first, yields each sensor's final result.
    """
    register_aggregate(spark, name, aggregate)
    job = StreamJob(spark, "table_aggregate_changelog", output, options)
    (rank_col, rank_type), *other_fields = (
        (field.name, field.dataType) for field in aggregate.columns
    )
    schema = make_schema(
        seq=BIGINT,
        is_add=BOOLEAN,
        **{rank_col: rank_type},
        id=STRING,
        **dict(other_fields),
    )
    changes_table = AppendTable(job.folder / "changes", schema)
    state_table = SnapshotTable(job.state)
    retract_and_add = F.stack(F.lit(2), F.lit(False), BEFORE, F.lit(True), AFTER).alias(
        IS_ADD, "rows"
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        last_seq = advance_position(
            readings, state_table.note_before(batch_id, "last_seq", None)
        )
        previous_state = state_table.before(batch_id)
        results = with_running_results(
            readings, SENSOR_KEYS, SEQ, "temperature", aggregate, previous_state
        )
        changelog = results.select(SEQ, *SENSOR_KEYS, retract_and_add).select(
            "*", F.inline("rows")
        )
        new_state = aggregate_states(
            readings, SENSOR_KEYS, "temperature", aggregate, previous_state
        )
        run_concurrently(
            readings.sparkSession,
            lambda: changes_table.write(changelog, batch_id),
            lambda: state_table.replace(new_state, batch_id, last_seq=last_seq),
        )

    job.run(
        job.log(source, SENSOR_READINGS).select(SEQ, *SENSOR_KEYS, "temperature"),
        process_batch,
    )
    return changes_table.read()
