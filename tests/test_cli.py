"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, query_duckdb
from weirline.cli import build_parser, main


def test_job_accepts_input_output_and_parameters(spark, awkward, output):
    main(["hot_items", awkward, output, "--ranks", "2"])
    expected = query_duckdb(awkward, "FROM $hot_items WHERE row_num <= 2")
    assert_rows_equal(spark.read.parquet(f"{output}/rankings"), expected)


def test_saves_result_when_job_has_no_sink(spark, awkward, output):
    main(["rising_alerts", awkward, output, "--intervals-ms", "1"])
    expected = query_duckdb(awkward, "FROM $rising_alerts WHERE interval_ms = 1")
    assert_rows_equal(spark.read.parquet(f"{output}/result"), expected)


def test_passes_run_options_to_streaming_job(awkward, folder):
    main(["running_count", awkward, folder.path, "--batches", "5", "--stop-after", "2"])
    assert (folder / "counts").numbers("batch") == [0, 1]


@pytest.mark.usefixtures("spark")
def test_prints_result_when_output_is_omitted(tmp_path, capsys):
    (tmp_path / "words.txt").write_text("to be or not to be\n")
    main(["word_count", str(tmp_path), "--input-format", "text"])
    assert "|word_count|be  |2  |" in capsys.readouterr().out


def test_parser_converts_and_validates_options():
    argv = ["upsert_search_index", "kafka://a:1/t", "--search", "http://s", "--live"]
    args = build_parser().parse_args([*argv, "--batch-interval-ms", "5"])
    assert (args.search, args.live, args.batch_interval_ms) == ("http://s", True, 5)
    with pytest.raises(SystemExit):
        build_parser().parse_args([*argv, "--until", "never"])
