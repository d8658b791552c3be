"""Tests for jobs that stream new text or CSV files from a directory across restarts."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.streaming.job import RunOptions


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def deliver(spark, inbox, output):
    """Return a helper that adds files to the input directory and processes them in a new job run."""

    def run(job, *file_contents, until="caught_up", **job_kwargs):
        for text in file_contents:
            (inbox / f"{len(list(inbox.iterdir())):03}.txt").write_bytes(text.encode())
        options = RunOptions(live=True, until=until)
        return job(spark, str(inbox), output, options=options, **job_kwargs)

    return run


@pytest.mark.parametrize(
    ("job", "table"),
    [(plans.hot_pages, "access_log"), (plans.running_word_count, "text_lines")],
)
def test_incremental_runs_over_text_files_match_full_run(
    spark, awkward, inbox, deliver, job, table
):
    lines = query_duckdb(awkward, f"FROM {table} WHERE line IS NOT NULL ORDER BY seq")[
        "line"
    ].to_pylist()
    chunk_size = len(lines) // 3
    first, second, last = map(
        "\n".join,
        (lines[:chunk_size], lines[chunk_size:-chunk_size], lines[-chunk_size:]),
    )
    deliver(job, first, second, input_format="text")
    actual = deliver(job, last, until="ended", input_format="text")
    assert not actual.isEmpty()
    assert_rows_equal(actual, job(spark, str(inbox), input_format="text"))


def test_running_max_temperature_persists_across_files(spark, deliver, output):
    deliver(plans.follow_text_folder, "a,9,-3\nbad\n", "", "a,8,-5\n")
    readings = deliver(plans.follow_text_folder, "\n,1,2\na,7,-1")
    expected = [
        ("a", 1, 9, -3.0, -3.0),
        ("a", 2, 8, -5.0, -3.0),
        ("a", 3, 7, -1.0, -1.0),
    ]
    assert_rows_equal(readings, [*expected, ("", 1, 1, 2.0, 2.0)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").drop("batch"), [(2, "bad"), (4, "")]
    )


def test_csv_source_table_emits_inserts_and_changelog(spark, deliver, output):
    deliver(plans.follow_csv_table, '1009,1,2.0\n,1,5\n"",,\n')
    changes = deliver(plans.follow_csv_table, '1009,,4.0\n" a,""\nb",1,1\n')
    sensor_1009_changes = [
        ("1009", 1, True, 2.0),
        ("1009", 1, False, 2.0),
        ("1009", 2, True, 3.0),
    ]
    assert_rows_equal(
        changes, [*sensor_1009_changes, ("", 1, True, None), (' a,"\nb', 1, True, 1.0)]
    )
    inserts = spark.read.parquet(f"{output}/temperatures").drop("batch")
    assert_rows_equal(inserts, [("1009", 2.0), ("1009", 4.0)])
    assert spark.table("sensor_files").isStreaming


def test_group_stats_processes_csv_files_incrementally(deliver):
    deliver(plans.group_stats, "1,a,0,1.0,0\n", input_format="csv")
    stats = deliver(plans.group_stats, "2,a,0,2.0,0\n3,b,,,0\n", input_format="csv")
    assert_rows_equal(stats, [("a", 2, 1.5), ("b", 1, None)])
