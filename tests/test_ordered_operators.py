"""Tests for order-dependent operators: skewed keys must be split without changing results."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import apply_changes, assert_rows_equal
from weirline.operators import lateness
from weirline.operators.changelog import row_changes
from weirline.operators.distinct import with_duplicate_flag
from weirline.operators.lateness import (
    HIGH_WATER_MARK,
    Lateness,
    WindowClock,
    with_high_water_mark,
)
from weirline.operators.measures import finalize_mean, mean_measures, row_count
from weirline.operators.ranges import with_range_index, with_composite_range_index
from weirline.operators.rises import RiseDetector
from weirline.operators.sequences import jump_filter_scan, sliding_count_window_scan
from weirline.operators.slices import SLICE, SliceBoundaries
from weirline.operators.windows import SlidingWindows
from weirline.schemas import BIGINT, DOUBLE, STRING, make_schema
from weirline.sources.literals import from_records

ROWS = make_schema(seq=BIGINT, key=STRING, ts=BIGINT, value=DOUBLE)


def make_skewed_df(spark, first_seq=0, num_rows=600):
    rng = Random(first_seq)
    keys = ["hot"] * 10 + [None] * 10 + [*"abcdefghij"]
    rows = [
        (first_seq + n, rng.choice(keys), n * 7 - rng.randrange(60), rng.uniform(-9, 9))
        for n in range(num_rows)
    ]
    return from_records(spark, rows, ROWS).repartition(3)


def make_time_series(spark, *readings):
    return from_records(
        spark, [(n, "k", *reading) for n, reading in enumerate(readings)], ROWS
    )


def test_range_upper_bounds_are_inclusive(spark):
    df = from_records(
        spark, [(None,), (-5,), (3,), (4,), (9,), (10,)], make_schema(x=BIGINT)
    )
    expected = [(None, 0), (-5, 0), (3, 0), (4, 1), (9, 1), (10, 2)]
    assert_rows_equal(with_range_index(df, "n", "x", [9, 3]), expected)
    assert_rows_equal(with_range_index(df, "n", "x", []), [(x, 0) for x, _ in expected])


def test_composite_range_index_uses_lexicographic_order(spark):
    grid = [(a, b, c) for a in range(4) for b in range(4) for c in range(4)]
    bounds = sorted(Random(1).sample(grid, 9))
    df = from_records(spark, grid, make_schema(a=BIGINT, b=BIGINT, c=BIGINT))
    expected = [(*point, sum(bound < point for bound in bounds)) for point in grid]
    assert_rows_equal(
        with_composite_range_index(df, "n", ["a", "b", "c"], bounds), expected
    )


def test_range_index_is_monotonic_despite_double_precision_loss(spark):
    grid = [(2**62 + 100 * a, b) for a in range(60) for b in range(3)]
    df = from_records(spark, grid, make_schema(a=BIGINT, b=BIGINT))
    indexed_df = with_composite_range_index(df, "n", ["a", "b"], grid[1::17])
    indices = [row.n for row in sorted(indexed_df.collect())]
    assert indices == sorted(indices) and indices[-1] > 2


def test_slices_stay_small_for_skewed_key_with_tied_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id) AS key", "0L AS ts"
    )
    sliced_df = SliceBoundaries.of(df, ["key"], ["ts", "seq"]).assign(df)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 5_000
    )
    assert sliced_df.filter(f"key != -1 AND {SLICE} >= 0").isEmpty()


def test_unkeyed_slices_are_balanced_despite_gaps_and_skewed_partitions(spark):
    df = spark.range(80_000, numPartitions=1).union(
        spark.range(80_000, 90_000, numPartitions=3)
    )
    df = df.selectExpr("id * id * id AS seq")
    sizes = (
        SliceBoundaries.of(df, [], ["seq"]).assign(df).groupBy(SLICE).count().collect()
    )
    assert len(sizes) == 32 and max(size for _, size in sizes) < 2 * 90_000 / 32


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_slice_boundaries_compute_exact_maximum(spark, keys):
    def get_max_ts(df):
        return SliceBoundaries.of(df, keys, ["seq"], peak_of=F.col("ts")).peak

    df = spark.range(50_000).selectExpr(
        "id AS seq", "id % 3 AS key", "id * 7 % 50000 AS ts"
    )
    assert (
        get_max_ts(df)
        == get_max_ts(df.withColumn("seq", F.lit(None).cast(BIGINT)))
        == 49_999
    )
    assert get_max_ts(df.filter("seq = 2")) == 14
    assert get_max_ts(df.filter("seq < 0")) is None
    assert get_max_ts(make_time_series(spark, (None, 1.0))) is None


def test_unsupported_order_column_type_raises_even_for_small_input(spark):
    with pytest.raises(TypeError, match="order column key"):
        SliceBoundaries.of(make_time_series(spark, (0, 1.0)), [], ["key"])


@pytest.mark.parametrize("first_seq", [-300, 2**62 - 300])
@pytest.mark.parametrize("size", [1, 3, 70])
def test_window_frames_span_multiple_slices(spark, first_seq, size):
    df = make_skewed_df(spark, first_seq)
    key_window = Window.partitionBy("key").orderBy("seq")
    frame = key_window.rowsBetween(1 - size, 0)
    expected = df.withColumns(
        {
            "ordinal": F.row_number().over(key_window),
            "cnt": F.count("*").over(frame),
            "mean": F.avg("value").over(frame),
        }
    )
    scan = sliding_count_window_scan(["key"], ["seq"], "value", size, 3, "mean")
    assert_rows_equal(scan(df), expected.filter("ordinal % 3 = 0"))


def test_retractions_exactly_match_previously_added_rows(spark):
    df = make_skewed_df(spark)
    measures = {"cnt": row_count(), **mean_measures("value")}
    scan = row_changes(
        ["key"],
        ["seq"],
        measures,
        {"cnt": F.col("cnt"), "mean": finalize_mean("value")},
    )
    totals_df = df.groupBy("key").agg(F.count("*"), F.avg("value"))
    assert_rows_equal(totals_df, apply_changes(scan(df), "seq"))


def test_jump_filter_ignores_change_equal_to_threshold(spark):
    df = make_time_series(spark, (0, 30.0), (0, 32.0), (0, 29.5), (0, 29.5))
    alerts_df = jump_filter_scan(["key"], ["seq"], "value", 2.0)(df)
    assert_rows_equal(alerts_df.select("previous_value", "value"), [(32.0, 29.5)])


def test_rise_alert_is_cancelled_by_decrease_at_deadline_but_not_by_equal_value(spark):
    df = make_time_series(
        spark,
        (0, 1.0),
        (5, 2.0),
        (15, 1.0),
        (20, 1.0),
        (30, 3.0),
        (35, 3.0),
        (41, 0.0),
        (50, 1.0),
    )
    detector = RiseDetector(["key"], "ts", "value")
    assert_rows_equal(
        detector.alerts(detector.runs(df), [10]), [(10, 4, "k", 40), (10, 7, "k", 60)]
    )


@pytest.mark.parametrize("interval_ms", [0, 60])
def test_pruning_short_runs_preserves_alerts_and_open_runs(spark, interval_ms):
    df = make_skewed_df(spark)
    detector = RiseDetector(["key"], "ts", "value")
    runs_df = detector.runs(df)
    pruned_df = detector.runs(df, interval_ms=interval_ms)
    assert pruned_df.count() < runs_df.count()
    assert_rows_equal(
        detector.alerts(pruned_df, [interval_ms]),
        detector.alerts(runs_df, [interval_ms]),
    )
    assert_rows_equal(detector.open_runs(pruned_df), detector.open_runs(runs_df))


def test_duplicate_flag_marks_all_but_first_occurrence(spark):
    values = ["abc", "abc", "abce", "abc", None, None]
    df = from_records(spark, enumerate(values), make_schema(seq=BIGINT, value=STRING))
    flags = [
        row.seen for row in with_duplicate_flag(df, "value").orderBy("seq").collect()
    ]
    assert flags == [False, True, False, True, False, True]


def test_high_water_mark_is_max_timestamp_of_preceding_rows(spark):
    df = make_skewed_df(spark)
    sorted_rows = sorted(df.select("seq", "ts").collect())
    running_max = accumulate((ts for _, ts in sorted_rows), max, initial=500)
    expected = zip((seq for seq, _ in sorted_rows), running_max, strict=False)
    assert_rows_equal(
        with_high_water_mark(df, F.col("ts"), 500).select("seq", HIGH_WATER_MARK),
        expected,
    )


@pytest.mark.parametrize(
    ("first_seq", "max_steps"),
    [(0, 10_000), (0, 3), (2**62, 10_000)],
    ids=["lookup", "too many steps", "huge positions"],
)
def test_window_clock_lateness_matches_exact_high_water_mark(
    spark, monkeypatch, first_seq, max_steps
):
    monkeypatch.setattr(lateness, "MAX_CUTS", max_steps)
    df = make_skewed_df(spark, first_seq)
    windows = SlidingWindows(25, 10)
    policy = Lateness(3, 14)
    end = windows.first_end(F.col("ts"))
    columns = (
        "seq",
        policy.has_fired(end).alias("fired"),
        policy.has_closed(end).alias("closed"),
    )
    clock = WindowClock(df, F.col("ts"), windows, [policy])
    expected = with_high_water_mark(df, F.col("ts")).select(*columns)
    assert_rows_equal(clock.marked_rows().select(*columns), expected)
    assert expected.select("fired", "closed").distinct().count() == 3
    assert 0 <= df.agg(F.max("ts")).first()[0] - clock.final_ms() < windows.slide_ms
