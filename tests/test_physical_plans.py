"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from weirline import plans
from weirline.plans.shop.events import load_parsed_lines
from weirline.plans.text.words import words
from weirline.sources.parsing import filter_valid
from weirline.sources.text import read_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", ["hot_items_sql", "sliding_count"])
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of, job):
    plan = plan_of(getattr(plans, job)(spark, sample))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


@pytest.mark.parametrize(
    "job", ["hot_items_sql", "hot_items_by_category", "top_two_per_key"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample, plan_of, job):
    assert ", Partial" in plan_of(getattr(plans, job)(spark, sample))


def test_category_counts_are_not_shuffled_once_per_window(spark, awkward, plan_of):
    plan = plan_of(plans.hot_items_by_category(spark, awkward))
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert shuffle_keys and not any("window_end_ms" in keys for keys in shuffle_keys)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "hash_code",
        "split_id",
        "merge_streams",
        "rows_to_maps",
        "sensor_line_transforms",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample, plan_of, job):
    plan = plan_of(getattr(plans, job)(spark, sample))
    assert "Exchange" not in plan and "Python" not in plan


def test_lateral_call_is_planned_without_join(spark, sample, plan_of):
    assert "Join" not in plan_of(plans.split_id(spark, sample, sql=True))


def test_filters_on_parsed_fields_do_not_reparse_lines(spark, sample, plan_of):
    events_df = filter_valid(load_parsed_lines(spark, sample, "parquet"))
    views_df = events_df.filter("behavior = 'pv' AND ts > 0")
    assert plan_of(views_df).count("split(") == plan_of(events_df).count("split(")
    assert not re.search(r"Condition :.*split\(", plan_of(views_df))


@pytest.mark.parametrize("job", ["hot_items", "page_views", "unique_visitors"])
def test_counts_and_quarantine_share_single_input_scan(spark, output, job):
    # Synthetic input; the last two lines are malformed.
    lines = [
        *enumerate(
            ["1,2,3,pv,1709251200"] * 3 + ["1,2,3,buy,1709251200", "broken", None]
        )
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.createDataFrame(lines, "seq long, line string").coalesce(1)
    assert not getattr(plans, job)(
        spark, df.mapInArrow(count_rows, df.schema), output
    ).isEmpty()
    assert (
        sorted(map(tuple, spark.read.parquet(f"{output}/quarantine").collect()))
        == lines[-2:]
    )
    assert rows_read.value == len(lines)


def test_line_numbering_is_pruned_for_order_independent_job(spark, tmp_path, plan_of):
    (tmp_path / "words.txt").write_text("a b\n")
    assert "Exchange" not in plan_of(
        words(read_lines(spark, str(tmp_path))).select("word")
    )
