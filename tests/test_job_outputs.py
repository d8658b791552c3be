"""Tests for job sources, sinks and side outputs, and for approximate or nondeterministic jobs."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query_duckdb, to_sorted_rows
from weirline import plans
from weirline.operators.measures import SKETCH_BITS
from weirline.plans.sensors.routing import add_literal_readings
from weirline.plans.shop.visitors import estimates_from_sketches
from weirline.schemas import DOUBLE, SENSOR_READINGS, STRING, USER_BEHAVIOR, make_schema
from weirline.session import default_settings
from weirline.sources.literals import from_records
from weirline.sources.tables import load
from weirline.sources.text import read_lines

BAD_SHOP_LINES = "FROM behavior_lines ANTI JOIN $parsed_shop_lines USING (seq)"
BAD_SENSOR_LINES = "FROM sensor_lines ANTI JOIN $parsed_sensor_lines USING (seq)"
BAD_LOG_LINES = "FROM access_log ANTI JOIN $parsed_requests USING (seq)"
BAD_MESSAGES = """
    FROM $archive_topic_text
    SEMI JOIN (FROM $decoded_messages WHERE NOT is_valid) USING (partition_no, msg_offset)
"""
SIDE_OUTPUTS = {
    "hot_items": {"quarantine": BAD_SHOP_LINES, "rankings": "FROM $hot_items"},
    "page_views": {"quarantine": BAD_SHOP_LINES},
    "unique_visitors": {"quarantine": BAD_SHOP_LINES},
    "unique_visitors_running_hashed": {"quarantine": BAD_SHOP_LINES},
    "ingest_access_log": {
        "quarantine": BAD_LOG_LINES,
        "table": "FROM $parsed_requests",
    },
    "hot_pages": {"quarantine": BAD_LOG_LINES, "late": "FROM $hot_pages_late_requests"},
    "stream_sensor_lines": {"quarantine": BAD_SENSOR_LINES},
    "route_high_low": {
        "quarantine": BAD_SENSOR_LINES,
        "readings/route=high": "FROM $parsed_sensor_lines WHERE temperature > 37",
        "readings/route=low": "FROM $parsed_sensor_lines WHERE temperature <= 37",
    },
    "relay_topic_json": {"quarantine": BAD_MESSAGES},
    "validate_json_strict": {"quarantine": """
            FROM $archive_topic_text JOIN $validate_json_strict USING (partition_no, msg_offset)
            WHERE verdict != 'ok'
        """},
    "tumbling_max_by": {"late": "FROM $late_readings"},
    "tumbling_max_by_stream": {
        "late": "SELECT * EXCLUDE (window_end_ms) FROM $late_readings"
    },
    "order_payment_timeouts": {
        "timeouts": "FROM $order_payment_timeouts WHERE outcome IN ('unpaid', 'paid_late')"
    },
    "ad_click_cap_alerts": {
        "alerts": "SELECT * EXCLUDE (excess_cnt) FROM $ad_click_cap_alerts",
        "clean": """
            FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) <= 100
        """,
    },
}


def assert_estimates_close(estimated, exact):
    """Assert that the last column is within 5% or 2, whichever is larger, and the others are equal."""
    pairs = zip(to_sorted_rows(estimated), to_sorted_rows(exact), strict=True)
    for (*key, estimate), (*exact_key, exact_value) in pairs:
        assert key == exact_key and abs(estimate - exact_value) <= max(
            2, 0.05 * exact_value
        )


@pytest.mark.parametrize("job", SIDE_OUTPUTS)
def test_side_outputs(spark, awkward, output, job):
    getattr(plans, job)(spark, awkward, output)
    for name, query in SIDE_OUTPUTS[job].items():
        expected = query_duckdb(awkward, query)
        assert len(expected) > 0
        assert_rows_equal(
            spark.read.parquet(f"{output}/{name}").select(*expected.schema.names),
            expected,
        )


def test_rows_to_maps_writes_one_map_per_event(spark, awkward, output):
    plans.rows_to_maps(spark, awkward, output)
    expected = {
        event.pop("seq"): {
            name: str(value) for name, value in event.items() if value is not None
        }
        for event in query_duckdb(awkward, "FROM marketing_events").to_pylist()
    }
    assert dict(spark.read.parquet(f"{output}/maps").collect()) == expected


def test_existing_output_is_not_overwritten(spark, awkward, output):
    counts = to_sorted_rows(plans.word_count(spark, awkward, output))
    with pytest.raises(AnalysisException, match="already exists"):
        plans.word_count(spark, awkward, output)
    assert_rows_equal(spark.read.parquet(f"{output}/counts"), counts)


def test_insert_requires_empty_directory_and_ingest_requires_unused_table_name(
    spark, awkward, output
):
    relative_path = os.path.relpath(output)
    plans.insert_into(spark, awkward, relative_path, target_table="taken")
    assert_rows_equal(
        spark.read.parquet(f"{output}/table"),
        query_duckdb(awkward, "FROM sensor_readings"),
    )
    with pytest.raises(FileExistsError):
        plans.insert_into(spark, awkward, output)
    with pytest.raises(ValueError, match="already exists"):
        plans.ingest_sensor_csv(spark, awkward, table="taken")


@pytest.mark.parametrize(
    "job", ["ingest_sensor_csv", "ingest_access_log", "ingest_sensor_topic"]
)
def test_strict_mode_fails_on_invalid_input(spark, awkward, job):
    with pytest.raises(Exception, match="invalid input: "):
        getattr(plans, job)(spark, awkward, strict=True)


def test_strict_mode_loads_valid_text_files_into_named_table(spark, tmp_path):
    file = tmp_path / "events.csv"
    file.write_text("1,2,3,pv,4\n5,6,7,,8,extra\n")
    plans.ingest_behavior_csv(
        spark, str(file), table="clean", strict=True, input_format="text"
    )
    loaded = spark.sql("SELECT * EXCEPT (event_time) FROM clean")
    assert_rows_equal(loaded, [(1, 1, 2, 3, "pv", 4), (2, 5, 6, 7, "", 8)])


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = ["" if i % 7 == 0 else f"line {i}" for i in range(600)]
    for name, chunk in (("a", lines[:50]), ("b", lines[50:500]), ("c", lines[500:])):
        (tmp_path / name).write_text("\n".join(chunk) + "\n")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(read_lines(spark, str(tmp_path)), enumerate(lines, 1))


def test_hot_pages_ranking_matches_for_text_and_table_input(spark, awkward, tmp_path):
    lines = query_duckdb(
        awkward, "SELECT line FROM access_log WHERE line IS NOT NULL ORDER BY seq"
    )
    (tmp_path / "access.log").write_text(
        "\n".join(lines["line"].to_pylist()), encoding="utf-8"
    )
    ranking = plans.hot_pages(spark, str(tmp_path), input_format="text")
    assert_rows_equal(ranking, query_duckdb(awkward, "FROM $hot_pages"))


def test_source_tables_can_be_read_from_csv(spark, tmp_path):
    events_path = tmp_path / "events.csv"
    readings_path = tmp_path / "readings.csv"
    events_path.write_text("1,5,1,pv,0\n2,5,,pv,1\n3,4,1,pv,2\n4,4,1,buy,3\n")
    ranking = plans.hot_items_sql(spark, str(events_path), ranks=1, input_format="csv")
    assert_rows_equal(ranking, [(300_000 * step, 1, 5, 2) for step in range(1, 13)])

    readings_path.write_text('1,"",,36.5,9\n2,,5,,9\n3," a,""b""",5,-1.0,9\n')
    target_df = plans.insert_into(
        spark, str(readings_path), target_table="copy", input_format="csv"
    )
    expected = [
        (1, "", None, 36.5, 9),
        (2, None, 5, None, 9),
        (3, ' a,"b"', 5, -1.0, 9),
    ]
    assert_rows_equal(target_df, expected)
    assert spark.table("copy").schema == SENSOR_READINGS.schema
    assert all(file.endswith(".parquet") for file in target_df.inputFiles())


@pytest.mark.parametrize("sensor", ["1009 ", "", 'a,"b"', "#x\\"])
def test_sensor_export_appends_to_csv_table(spark, awkward, output, sensor):
    table = f"extract_{sensor.encode().hex()}"
    for _ in range(2):
        exported_df = plans.export_sensor_csv(
            spark, awkward, output, sensor_id=sensor, table=table
        )
    source_df = load(spark, awkward, SENSOR_READINGS).where(F.col("id") == sensor)
    assert_rows_equal(
        exported_df, to_sorted_rows(source_df.select("id", "temperature")) * 2
    )


def test_single_file_export_overwrites_previous_run(spark, awkward, output):
    plans.export_stats_single_file(spark, awkward, output)
    edge_case_ids = ["\ufeffa", "#", "\r", "\\", "\0", '"', " ", "null", "\\N"]
    for sensor_ids in (edge_case_ids, edge_case_ids[:1]):
        rows = [(1, sensor, 1, None, 1) for sensor in sensor_ids]
        readings = from_records(spark, rows, SENSOR_READINGS.schema)
        stats = plans.export_stats_single_file(spark, readings, output)
        assert_rows_equal(stats, [(sensor, 1, None) for sensor in sensor_ids])
    assert [file.name for file in Path(output).glob("[!.]*")] == ["sensor_stats.csv"]


def test_json_export_round_trips(spark, awkward):
    documents = [
        json.loads(row.document) for row in plans.export_json(spark, awkward).collect()
    ]
    rows = [map(document.get, USER_BEHAVIOR.schema.names) for document in documents]
    assert_rows_equal(load(spark, awkward, USER_BEHAVIOR), rows)


def test_word_counts_are_sorted_within_each_file(spark, sample, output):
    plans.word_count(spark, sample, output)
    counts_by_file = [
        pq.read_table(file)["cnt"].to_pylist()
        for file in Path(output).rglob("*.parquet")
    ]
    assert counts_by_file and all(
        counts == sorted(counts, reverse=True) for counts in counts_by_file
    )


def test_reports_are_written_as_text_in_time_order(spark, awkward, output):
    reports = plans.hot_items_report(
        spark, awkward, output, heading="Until ", item_label="Item"
    )
    files = sorted(Path(output, "text").glob("part-*"))
    text = "".join(file.read_text(encoding="utf-8") for file in files)
    assert text == "".join(report for _, report in to_sorted_rows(reports))
    assert text.startswith("Until 1970-01-01 00:05:00.0\nNO 1: Item = ")


def test_sql_on_view_requires_append_only_query(spark, awkward):
    result = plans.sql_on_view(
        spark, awkward, query="SELECT seq FROM sensor WHERE temperature < 0"
    )
    assert_rows_equal(
        result,
        query_duckdb(awkward, "SELECT seq FROM sensor_readings WHERE temperature < 0"),
    )
    with pytest.raises(AnalysisException, match="(?i)append"):
        plans.sql_on_view(spark, awkward, query="SELECT count(*) AS cnt FROM sensor")


def test_literal_readings_are_labelled_and_can_be_previewed(spark, capsys):
    stored_df = from_records(spark, [(1, "kept", 1, 1.0, 1)], SENSOR_READINGS.schema)
    schema = make_schema(id=STRING, temperature=DOUBLE)
    actual = add_literal_readings(stored_df, [("typed", None)], schema, preview=True)
    assert_rows_equal(actual, [("stored", "kept", 1.0), ("literal", "typed", None)])
    assert "|literal|typed|" in capsys.readouterr().out


def test_repartitioning_balances_rows_or_colocates_keys(spark, awkward):
    partitioned = plans.redistribute_readings(spark, awkward).toArrow().to_pandas()
    n_readings = len(query_duckdb(awkward, "FROM sensor_readings"))
    balanced, by_key = (
        partitioned[partitioned.layout == name] for name in ("spread", "by_key")
    )
    assert len(partitioned) == 2 * n_readings
    assert balanced.seq.nunique() == by_key.seq.nunique() == n_readings
    assert set(partitioned.partition_no) == set(range(8))
    assert balanced.partition_no.value_counts().max() < n_readings / 5
    assert by_key.groupby("id", dropna=False).partition_no.nunique().max() == 1
    assert by_key.partition_no.nunique() > 1


def test_fewer_hash_bits_cause_user_id_collisions(spark, awkward):
    assert (
        max(
            row[2]
            for row in to_sorted_rows(plans.hashed_distinct(spark, awkward, bits=2))
        )
        == 4
    )


def test_estimates_are_within_tolerance_on_edge_case_data(spark, awkward):
    visitors = plans.unique_visitors_approx(spark, awkward)
    assert_estimates_close(
        visitors, query_duckdb(awkward, "FROM $exact_visitors_by_grain")
    )
    reach = plans.channel_reach_approx(spark, awkward)
    assert_estimates_close(reach, query_duckdb(awkward, "FROM $exact_channel_reach"))


def test_stored_sketches_stay_small_and_accurate_at_high_cardinality(
    spark, tmp_path, output
):
    spark.range(600_000).selectExpr(
        "id AS seq",
        "id * id % 400009 AS user_id",
        "'pv' AS behavior",
        "id div 100000 * 36000 AS ts",
    ).write.parquet(str(tmp_path / "user_behavior.parquet"))
    plans.unique_visitors_approx(spark, str(tmp_path), output)
    sketches = spark.read.parquet(f"{output}/sketches")
    register_bytes, header_bytes = 2**SKETCH_BITS, 40
    assert (
        sketches.agg(F.max(F.length("sketch"))).first()[0]
        == register_bytes + header_bytes
    )
    exact = query_duckdb(tmp_path, "FROM $exact_visitors_by_grain")
    assert_estimates_close(estimates_from_sketches(sketches), exact)
