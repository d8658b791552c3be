"""Tests for time windows, sessionization, rankings and user-defined callbacks."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.operators.callbacks import apply_to_windows, map_in_tasks
from weirline.operators.measures import Measure, max_of, row_count
from weirline.operators.ranking import (
    ReportLabels,
    format_ranking_report,
    top_n,
    top_values,
)
from weirline.operators.records import from_maps, to_maps
from weirline.operators.sessions import sessionize
from weirline.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    rank_counts,
    count_by_window,
    aggregate_by_window,
    aggregate_by_span,
)
from weirline.schemas import (
    BIGINT,
    DOUBLE,
    MARKETING_EVENTS,
    SENSOR_READING_SCHEMA,
    STRING,
    make_schema,
)
from weirline.session import default_settings
from weirline.sources.literals import from_records
from weirline.sources.tables import load

EVENT_SCHEMA = make_schema(key=STRING, ts=BIGINT)


@pytest.mark.parametrize(
    ("size", "slide"), [(10, 10), (12, 3), (10, 4), (3, 10), (60, 1)]
)
def test_window_aggregates_match_brute_force(spark, size, slide):
    rng = Random(size)
    events = [(rng.choice(["a", None]), rng.randrange(-300, 300)) for _ in range(200)]
    times_by_window = defaultdict(list)
    for start in range(-400 // slide * slide, 400, slide):
        for key, ts in events:
            if start <= ts < start + size:
                times_by_window[key, start + size].append(ts)
    df = from_records(spark, [*events, ("a", None)], EVENT_SCHEMA)
    args = df, ["key"], F.col("ts"), SlidingWindows(size, slide)

    assert_rows_equal(
        count_by_window(*args),
        [(*w, len(times)) for w, times in times_by_window.items()],
    )
    measures = {"last": max_of(F.col("ts")), "first": Measure(F.col("ts"), F.min)}
    assert_rows_equal(
        aggregate_by_window(*args, measures, {"span": F.col("last") - F.col("first")}),
        [
            (*window, max(times) - min(times))
            for window, times in times_by_window.items()
        ],
    )


def test_early_pruning_preserves_ranking(spark):
    rng = Random(1)
    events = [
        (str(int(rng.paretovariate(0.7))), rng.randrange(200)) for _ in range(3000)
    ]
    args = (
        from_records(spark, events, EVENT_SCHEMA),
        ["key"],
        F.col("ts"),
        SlidingWindows(12, 3),
    )
    expected = top_n(count_by_window(*args), [WINDOW_END], "key", 9)
    assert_rows_equal(
        rank_counts(aggregate_by_span(*args), "key", SlidingWindows(12, 3), 9), expected
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (12, 3), (10, 4), (3, 10)])
def test_grouped_rankings_handle_block_boundaries_nulls_and_duplicates(
    spark, size, slide
):
    rng = Random(size)
    windows = SlidingWindows(size, slide)
    groups = ["hot"] * 6 + ["a", "", None]
    items = [None, *range(12)]
    events = [
        (rng.choice(groups), rng.choice(items), rng.randrange(-200, 200))
        for _ in range(1500)
    ]
    schema = make_schema(group=STRING, item=BIGINT, ts=BIGINT)
    events_df = from_records(spark, [*events, *events[:200], ("a", 1, None)], schema)
    for df in (events_df, events_df.filter("ts IS NULL")):
        args = df, ["group", "item"], F.col("ts"), windows
        expected = top_n(count_by_window(*args), [WINDOW_END, "group"], "item", 3)
        assert_rows_equal(
            rank_counts(aggregate_by_span(*args), "item", windows, 3, ["group"]),
            expected,
        )


def test_event_at_exact_gap_extends_session(spark):
    df = from_records(
        spark, [("a", ts) for ts in (-10, 0, 0, 10, 21, None)], EVENT_SCHEMA
    )
    actual = sessionize(df, ["key"], F.col("ts"), 10, {"cnt": row_count()})
    assert_rows_equal(actual, [("a", -10, 20, 4), ("a", 21, 31, 1)])


def test_report_orders_by_rank_and_breaks_ties_by_smallest_item(spark):
    counts = from_records(
        spark,
        [(0, 9, 2), (0, 3, 2), (0, 5, 7)],
        make_schema(end=BIGINT, item=BIGINT, cnt=BIGINT),
    )
    labels = ReportLabels("End:", "Item", "Views")
    (row,) = format_ranking_report(
        top_n(counts, ["end"], "item", 2), "end", "item", labels
    ).collect()
    assert row.report.split("\n") == [
        "End:1970-01-01 00:00:00.0",
        "NO 1: Item = 5 Views = 7",
        "NO 2: Item = 3 Views = 2",
        "=" * 36,
        "",
        "",
    ]


def test_top_values_keeps_duplicates_and_pads_with_nulls(spark):
    df = from_records(
        spark, [("a", 5), ("a", 5), ("a", 1), ("b", -1), (None, None)], EVENT_SCHEMA
    )
    assert_rows_equal(
        top_values(df, ["key"], "ts", 2),
        [
            ("a", 1, 5),
            ("a", 2, 5),
            ("b", 1, -1),
            ("b", 2, None),
            (None, 1, None),
            (None, 2, None),
        ],
    )


def test_window_callback_receives_complete_windows_across_arrow_batches(spark):
    df = from_records(
        spark, [(key, ts) for key in ("a", "", None) for ts in range(25)], EVENT_SCHEMA
    )

    def describe_window(key, window, rows):
        times = [ts for chunk in rows.chunks for ts in chunk["ts"].tolist()]
        assert rows.count == rows.known["ts"] == len(times)
        return [f"{key} {window} {times}"]

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = apply_to_windows(
            df, ["key"], F.col("ts"), 10, ["ts"], describe_window, make_schema(x=STRING)
        )
        expected = [
            (key, end, f"{(key,)} {(end - 10, end)} {[*range(end - 10, min(end, 25))]}")
            for key in ("a", "", None)
            for end in (10, 20, 30)
        ]
        assert_rows_equal(actual, expected)


def test_window_callback_receives_large_window_in_batches(spark):
    readings = spark.range(1_200_001).selectExpr(
        "'a' AS id", "0L AS arrival_ms", "double(id * 7 % 1200001) AS temperature"
    )

    def compute_max_gap(key, window, rows):
        last_value, max_gap, max_chunk_size = 0.0, 0.0, 0
        for chunk in rows.chunks:
            values = chunk["temperature"]
            max_gap = max(max_gap, np.diff(values, prepend=last_value).max())
            last_value = values[-1]
            max_chunk_size = max(max_chunk_size, len(values))
        return rows.count, last_value, max_gap, max_chunk_size

    result_schema = make_schema(cnt=BIGINT, last=DOUBLE, gap=DOUBLE, held=BIGINT)
    actual = plans.window_apply(
        spark, readings, function=compute_max_gap, results=result_schema
    )
    assert_rows_equal(actual, [("a", 10_000, 1_200_001, 1_200_000.0, 1.0, 10_000)])


@pytest.mark.parametrize("job", [plans.window_apply, plans.window_medians])
def test_medians_of_large_values_do_not_overflow(spark, job):
    rows = [("one", 0, 1e308), ("two", 0, 1e308), ("two", 0, 1.5e308), ("two", 0, None)]
    readings = from_records(
        spark, rows, make_schema(id=STRING, arrival_ms=BIGINT, temperature=DOUBLE)
    )
    assert_rows_equal(
        job(spark, readings, size_ms=5), [("one", 5, 1, 1e308), ("two", 5, 3, 1.25e308)]
    )


def test_setup_and_teardown_run_once_per_task(spark, awkward):
    setup_calls, teardown_calls = (spark.sparkContext.accumulator(0) for _ in range(2))
    tagged_df = plans.map_with_context(
        spark,
        awkward,
        setup=lambda task: setup_calls.add(1),
        teardown=lambda _: teardown_calls.add(1),
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = tagged_df.toArrow()
    assert_rows_equal(
        actual.select(["seq", "id"]),
        query_duckdb(awkward, "SELECT seq, id FROM sensor_readings"),
    )
    assert set(actual["task_index"].to_pylist()) == set(range(setup_calls.value))
    assert setup_calls.value == teardown_calls.value > 1


def test_teardown_runs_after_a_failure(spark, tmp_path):
    def fail(batch, resource, task_index):
        raise ValueError("bad row")

    df = spark.range(1, numPartitions=1)
    mapped_df = map_in_tasks(
        df, fail, df.schema, lambda _: tmp_path / "closed", Path.touch
    )
    with pytest.raises(PythonException, match="bad row"):
        mapped_df.collect()
    assert (tmp_path / "closed").exists()


def test_records_round_trip_through_maps(spark, awkward):
    events = load(spark, awkward, MARKETING_EVENTS)
    record_schema = MARKETING_EVENTS.schema[1:]
    actual = from_maps(
        to_maps(events, record_schema.names, "entries"), "entries", record_schema
    )
    assert_rows_equal(actual, events.withColumn("bad_entries", F.lit(0)))


def test_bad_entries_counts_unparseable_values_but_not_missing_keys(spark):
    maps_df = spark.sql(
        "VALUES (map('id', '', 'ts', '', 'other', 'x')) AS maps(entries)"
    )
    assert_rows_equal(
        from_maps(maps_df, "entries", SENSOR_READING_SCHEMA), [("", None, None, 1)]
    )
