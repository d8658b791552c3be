"""Tests for streaming jobs: batch sizes, restarts, crash recovery, redelivery and live input."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    apply_changes,
    assert_rows_equal,
    query_duckdb,
    to_sorted_rows,
    write_table,
)
from weirline import plans
from weirline.operators import lateness
from weirline.operators.lateness import Lateness
from weirline.operators.measures import Measure, hll_sketch
from weirline.operators.windows import SlidingWindows
from weirline.plans.orders.payments import TRANSACTIONS_SCHEMA
from weirline.plans.shop.item_streams import COUNT_UPDATES_SCHEMA, rank_count_updates
from weirline.schemas import (
    ACCESS_LOG,
    AD_CLICK_LOG,
    BIGINT,
    ORDER_LOG,
    RECEIPT_LOG,
    SENSOR_LINES,
    SENSOR_MESSAGES,
    SENSOR_READINGS,
    USER_BEHAVIOR,
    make_schema,
)
from weirline.sinks.tables import AppendTable, RevisionTable
from weirline.sources.literals import from_records
from weirline.storage import Folder
from weirline.streaming.job import RunOptions
from weirline.streaming.windows import WindowQuery, WindowStream

LIVE_UNTIL_CAUGHT_UP = RunOptions(live=True, until="caught_up")
LIVE_UNTIL_ENDED = replace(LIVE_UNTIL_CAUGHT_UP, until="ended")


def read_file_stream(spark, dataset_path, table):
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
    return reader.parquet(f"{dataset_path}/{table.name}.parquet")


def read_latest_version(folder):
    return folder.spark.read.parquet(
        (folder / f"version={folder.numbers('version')[-1]}").path
    )


def make_message(offset, payload, epoch_seconds=0, partition=0):
    return offset, partition, datetime.fromtimestamp(epoch_seconds, UTC), payload


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that appends a file to a source table and runs a job incrementally."""

    def append_and_run(job, table, rows, options=LIVE_UNTIL_CAUGHT_UP, **job_kwargs):
        write_table(tmp_path, table, rows)
        return job(spark, str(tmp_path), output, options=options, **job_kwargs)

    return append_and_run


@pytest.fixture
def reads_per_row(spark, awkward, output):
    """Return a helper that runs a streaming job, checks its result and measures reads per row."""

    def measure_reads(job, table):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        df = spark.readStream.schema(table.schema).parquet(
            f"{awkward}/{table.name}.parquet"
        )
        df = df.mapInArrow(count_rows, df.schema)
        result = getattr(plans, job)(spark, df, output, options=LIVE_UNTIL_ENDED)
        assert_rows_equal(result, query_duckdb(awkward, f"FROM ${job}"))
        return rows_read.value / len(query_duckdb(awkward, f"FROM {table.name}"))

    return measure_reads


@pytest.mark.parametrize(
    "job",
    [
        "hot_pages",
        "hot_items_stream",
        "unique_visitors_stream",
        "sliding_count_window",
        "partition_running_count",
        "sensor_alert_feed",
        "rising_alerts_stream",
        "upsert_relational_table",
        "visitors_per_event_stream",
        "table_aggregate_changelog",
    ],
)
def test_job_resumes_after_stop(spark, awkward, output, job):
    run_job = getattr(plans, job)
    options = RunOptions(batches=3)
    expected = query_duckdb(awkward, f"FROM ${job}")
    partial_df = run_job(spark, awkward, output, options=replace(options, stop_after=1))
    assert to_sorted_rows(partial_df) not in ([], to_sorted_rows(expected))
    assert_rows_equal(run_job(spark, awkward, output, options=options), expected)


@pytest.mark.parametrize(
    ("job", "step", "is_stored"),
    [
        ("jump_alerts", "alerts/batch=1", False),
        ("jump_alerts", "state/version=1", False),
        ("tumbling_stats", "state/version=1", True),
        ("tumbling_stats", "stats/batch=2", False),
        ("page_views_late_merge", "hours/version=0", True),
        ("group_stats", "stats/version=0", True),
        ("payment_reconciliation", "unmatched/batch=0", False),
        ("archive_topic_text", "archive/batch=0", False),
        ("user_sessions_stream", "sessions/batch=1", True),
        ("visitors_per_event_stream", "counts/batch=1", False),
    ],
)
def test_job_recovers_from_mid_batch_crash(
    spark, awkward, output, monkeypatch, job, step, is_stored
):
    original_move_to = Folder.move_to

    def crash_at_step(folder, target):
        if is_stored or not target.path.endswith(step):
            original_move_to(folder, target)
        if target.path.endswith(step):
            raise OSError("staged crash")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", crash_at_step)
        with pytest.raises((StreamingQueryException, OSError), match="staged crash"):
            getattr(plans, job)(spark, awkward, output)
    assert_rows_equal(
        getattr(plans, job)(spark, awkward, output),
        query_duckdb(awkward, f"FROM ${job}"),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("group_stats", SENSOR_READINGS),
        ("sql_on_view", SENSOR_READINGS),
        ("archive_topic_text", SENSOR_MESSAGES),
        ("ingest_sensor_topic", SENSOR_MESSAGES),
        ("upsert_search_index", SENSOR_MESSAGES),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_result_is_independent_of_batch_order(spark, awkward, job, table):
    result = getattr(plans, job)(spark, read_file_stream(spark, awkward, table))
    assert_rows_equal(result, query_duckdb(awkward, f"FROM ${job}"))


def test_payment_reconciliation_handles_different_input_rates(spark, awkward, folder):
    orders_df = spark.readStream.schema(ORDER_LOG.schema).parquet(
        f"{awkward}/order_log.parquet"
    )
    receipts_df = read_file_stream(spark, awkward, RECEIPT_LOG)
    result = plans.payment_reconciliation(
        spark, orders_df, folder.path, receipts=receipts_df
    )
    assert_rows_equal(result, query_duckdb(awkward, "FROM $payment_reconciliation"))
    table_names = ("matched", "unmatched")
    tables = (
        RevisionTable(folder / name, TRANSACTIONS_SCHEMA, ["tx_id"])
        for name in table_names
    )
    matched, unmatched = (
        {row.outcome for row in table.read().collect()} for table in tables
    )
    assert matched - {None} == {"matched"}
    assert unmatched - {None} == {"no_receipt", "no_payment", "out_of_time"}


def test_far_future_timestamp_does_not_break_payment_matching(feed, tmp_path):
    write_table(tmp_path, RECEIPT_LOG, [])
    payments = [(1, 1, "pay", "far", 10**11), (2, 2, "pay", "t", 5)]
    feed(plans.payment_reconciliation, ORDER_LOG, payments)
    result = feed(plans.payment_reconciliation, RECEIPT_LOG, [(1, "t", "card", 6)])
    assert_rows_equal(
        result.select("tx_id", "outcome"), [("far", "no_receipt"), ("t", "matched")]
    )


@pytest.mark.parametrize(
    "job",
    ["ingest_sensor_topic", "relay_topic_json", "upsert_search_index", "group_stats"],
)
def test_backlog_processing_uses_bounded_batches_and_is_resumable(
    spark, awkward, folder, job
):
    run_job = getattr(plans, job)
    options = RunOptions(max_batch_bytes=1)
    run_job(spark, awkward, folder.path, options=replace(options, stop_after=1))
    assert (folder / "checkpoint" / "commits").names() == ["0"]
    assert_rows_equal(
        run_job(spark, awkward, folder.path, options=options),
        query_duckdb(awkward, f"FROM ${job}"),
    )
    assert len((folder / "checkpoint" / "commits").names()) > 1


def test_approximate_reach_is_independent_of_batch_size(spark, awkward):
    multi_batch_df = plans.channel_reach_approx(
        spark, awkward, options=RunOptions(max_batch_bytes=1)
    )
    assert_rows_equal(multi_batch_df, plans.channel_reach_approx(spark, awkward))


def test_replay_splits_large_table_by_size_and_removes_staged_files(
    spark, awkward, folder
):
    total_bytes = sum(
        file.stat().st_size for file in Path(awkward, "sensor_lines.parquet").iterdir()
    )
    options = RunOptions(max_batch_bytes=total_bytes // 3 + 1)
    result = plans.run_checkpointed(spark, awkward, folder.path, options=options)
    assert_rows_equal(result, query_duckdb(awkward, "FROM $run_checkpointed"))
    assert (folder / "readings").numbers("batch") == [0, 1, 2]
    assert not list(Path(folder.path, "replay").rglob("*.parquet"))


def test_rerun_without_new_input_writes_nothing(spark, awkward, tmp_path, output):
    options = RunOptions(checkpoint=str(tmp_path / "elsewhere"))
    expected = to_sorted_rows(
        plans.run_checkpointed(spark, awkward, output, options=options)
    )
    files = {path for path in tmp_path.rglob("*") if path.is_file()}
    assert (
        to_sorted_rows(
            plans.stream_sensor_lines(spark, awkward, output, options=options)
        )
        == expected
    )
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == files
    assert tmp_path / "elsewhere" / "commits" / "1" in files


def test_external_stop_during_last_batch_causes_no_data_loss(
    spark, awkward, output, monkeypatch
):
    plans.page_views_stream(spark, awkward, output, options=RunOptions(stop_after=1))
    with monkeypatch.context() as patch:
        patch.setattr(StreamingQuery, "awaitTermination", StreamingQuery.stop)
        plans.page_views_stream(spark, awkward, output)
    counts_df = plans.page_views_stream(spark, awkward, output)
    assert_rows_equal(counts_df, query_duckdb(awkward, "FROM $page_views_stream"))


def test_replay_rejects_modified_source_table(feed):
    feed(plans.stream_sensor_lines, SENSOR_LINES, [(1, "a,1,1")], RunOptions())
    with pytest.raises(ValueError, match="has changed"):
        feed(plans.stream_sensor_lines, SENSOR_LINES, [(2, "a,2,2")], RunOptions())


def test_closed_windows_are_emitted_and_evicted_from_state(feed, folder):
    def feed_events(*events, options=LIVE_UNTIL_CAUGHT_UP):
        rows = [(seq, user, 1, 1, behavior, ts) for seq, user, behavior, ts in events]
        return feed(plans.unique_visitors_stream, USER_BEHAVIOR, rows, options)

    assert_rows_equal(feed_events((1, 7, "pv", 10), (2, 8, "pv", 3599)), [])
    assert_rows_equal(
        feed_events((3, 7, "pv", 20), (4, 9, "buy", 3600)), [("uv", 3_600_000, 2)]
    )
    assert read_latest_version(folder / "state").isEmpty()
    closed_df = feed_events(
        (5, 1, "pv", 30), (6, 7, "pv", 3601), options=LIVE_UNTIL_ENDED
    )
    assert_rows_equal(closed_df, [("uv", 3_600_000, 2), ("uv", 7_200_000, 1)])
    with pytest.raises(StreamingQueryException, match="had closed its windows"):
        feed_events((7, 2, "pv", 3602))


def test_visitor_counts_scan_batch_once_each_for_watermark_and_views(reads_per_row):
    assert reads_per_row("visitors_per_event_stream", USER_BEHAVIOR) == 2


def test_visitor_counts_persist_across_hours_without_new_users_and_batches_without_views(
    feed,
):
    def feed_events(*events):
        rows = [(seq, user, 1, 1, behavior, ts) for seq, user, behavior, ts in events]
        # With bits=2, users 1 and 5 collide in the same slot.
        result = feed(plans.visitors_per_event_stream, USER_BEHAVIOR, rows, bits=2)
        return result.drop("window_end_ms")

    expected = [(1, 1, 0, 0), (2, 2, 1, 1), (3, 3, 1, 1), (4, 4, 2, 1)]
    assert_rows_equal(
        feed_events(
            (1, None, "pv", 0), (2, 1, "pv", 1), (3, 1, "pv", 1), (4, 5, "pv", 2)
        ),
        expected,
    )
    assert_rows_equal(feed_events(), expected)
    assert_rows_equal(feed_events((5, 2, "pv", None), (6, 2, None, 3)), expected)
    expected += [
        (7, 5, 2, 1),
        (8, 1, 0, 1),
        (10, 1, 1, 1),
        (11, 2, 2, 2),
        (12, 1, 1, 2),
    ]
    views = [
        (7, 1, 4),
        (8, None, 3600),
        (9, 3, 5),
        (10, 5, 7200),
        (11, 3, 7200),
        (12, 3, 10_800),
    ]
    assert_rows_equal(
        feed_events(*((seq, user, "pv", ts) for seq, user, ts in views)), expected
    )


@pytest.mark.parametrize("max_steps", [10, 1], ids=["lookup", "too many steps"])
def test_visitor_counts_reject_out_of_order_rows_with_null_timestamps(
    feed, output, monkeypatch, max_steps
):
    def feed_views(*events):
        rows = [(seq, 1, 1, 1, "pv", ts) for seq, ts in events]
        return feed(plans.visitors_per_event_stream, USER_BEHAVIOR, rows)

    monkeypatch.setattr(lateness, "MAX_CUTS", max_steps)
    assert_rows_equal(feed_views((1, 0), (5, None)), [(1, 3_600_000, 1, 1, 1)])
    with pytest.raises(StreamingQueryException, match="belong before"):
        feed_views((4, None), (6, 0))
    assert not list(Path(output).rglob("*=1"))


def test_request_within_allowed_lateness_updates_provisional_ranking(
    spark, feed, folder
):
    def feed_requests(*entries):
        # Synthetic access log lines.
        lines = [
            (seq, f"192.0.2.1 - - 01/01/1970:{ts} +0000 GET {url}")
            for seq, ts, url in entries
        ]
        final_df = feed(plans.hot_pages, ACCESS_LOG, lines)
        return [
            to_sorted_rows(
                ranking_df.filter("window_end_ms = 60000").drop("window_end_ms")
            )
            for ranking_df in (read_latest_version(folder / "provisional"), final_df)
        ]

    after_firing = feed_requests(
        (1, "00:00:10", "/a"), (2, "00:00:20", "/b"), (3, "00:01:01", "/x.css")
    )
    assert after_firing == [[(1, "/a", 1), (2, "/b", 1)], []]
    assert feed_requests((4, "00:00:30", "/b")) == [[(1, "/b", 2), (2, "/a", 1)], []]
    after_closing = feed_requests((5, "00:31:01", "/c"), (6, "00:00:40", "/a"))
    assert after_closing == [[], [(1, "/b", 2), (2, "/a", 1)]]
    assert_rows_equal(spark.read.parquet((folder / "late").path).select("seq"), [(6,)])


def test_rise_alert_fires_only_after_watermark_passes_deadline(feed):
    def feed_readings(*rows):
        return feed(
            plans.rising_alerts_stream, SENSOR_READINGS, [(*row, 0) for row in rows]
        )

    assert_rows_equal(
        feed_readings((1, "a", 500, 2.0), (2, "a", 0, 1.0), (3, "b", 11_499, 1.0)), []
    )
    assert_rows_equal(feed_readings((4, None, 11_500, None)), [(1, "a", 10_500)])


@pytest.mark.parametrize("job", ["rising_alerts_stream", "moving_stats_stream"])
def test_reordering_scans_batch_once_each_for_boundaries_totals_and_rows(
    reads_per_row, job
):
    assert reads_per_row(job, SENSOR_READINGS) == 3


def test_rise_state_survives_duplicates_empty_batches_and_invalid_timestamps(feed):
    def feed_readings(*rows):
        return feed(
            plans.rising_alerts_stream, SENSOR_READINGS, [(*row, 0) for row in rows]
        )

    assert_rows_equal(
        feed_readings((1, "a", 0, 1.0), (2, "a", 500, 2.0), (3, "a", 500, 2.0)), []
    )
    assert_rows_equal(feed_readings(), [])
    assert_rows_equal(feed_readings((4, "a", None, 0.0), (5, "a", 2**62, 0.0)), [])
    assert_rows_equal(
        feed_readings((6, None, 11_500, 1.0), (7, "a", 10_500, 0.0)), [(2, "a", 10_500)]
    )


def test_streaming_sql_emits_window_once_watermark_passes_it(feed):
    query = """
        SELECT id, unix_millis(window.end) AS window_end_ms, avg(temperature) AS avg_temp
        FROM sensor GROUP BY id, window(event_time, '5 seconds')
    """
    readings = [(1, "a", 0, 1.0, 0), (2, "a", 4999, 2.0, 0), (3, "a", 9999, 9.0, 0)]
    assert_rows_equal(
        feed(plans.sql_on_view, SENSOR_READINGS, readings, query=query), []
    )
    result = feed(
        plans.sql_on_view, SENSOR_READINGS, [(4, "b", 10_000, 0.0, 0)], query=query
    )
    assert_rows_equal(result, [("a", 5000, 1.5)])


def test_late_event_merges_two_stored_sessions(feed):
    def feed_events(*rows):
        return feed(plans.user_sessions_stream, USER_BEHAVIOR, rows)

    sessions_df = feed_events((1, 7, 1, 1, "pv", 0), (2, 7, 1, 1, "pv", 120))
    assert_rows_equal(sessions_df, [(7, 0, 60_000, 1, 1), (7, 120_000, 180_000, 1, 1)])
    assert_rows_equal(feed_events((3, 7, 1, 1, "buy", 60)), [(7, 0, 180_000, 3, 2)])


def test_archive_deduplicates_messages_redelivered_after_restart(feed):
    feed(
        plans.archive_topic_text,
        SENSOR_MESSAGES,
        [make_message(5, "a"), make_message(5, "a")],
    )
    next_batch = [
        make_message(5, "a"),
        make_message(4, "a"),
        make_message(69, None),
        make_message(5, "", partition=1),
    ]
    archive_df = feed(plans.archive_topic_text, SENSOR_MESSAGES, next_batch).drop(
        "append_time"
    )
    assert_rows_equal(archive_df, [(0, 4, "a"), (0, 5, "a"), (0, 69, None), (1, 5, "")])


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        ("user_sessions_stream", USER_BEHAVIOR, lambda n, ts: (n, n, n, 1, "pv", ts)),
        (
            "hot_items_rank_changelog",
            USER_BEHAVIOR,
            lambda n, ts: (n, n, n, 1, "pv", ts),
        ),
        ("ad_click_cap_alerts", AD_CLICK_LOG, lambda n, ts: (n, n, 1, "p", "c", ts)),
        ("payment_reconciliation", ORDER_LOG, lambda n, ts: (n, n, "pay", str(n), ts)),
        (
            "archive_topic_text",
            SENSOR_MESSAGES,
            lambda n, ts: make_message(ts * 100 + n * 64, "a"),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_single_row_batch_does_not_rewrite_history(
    feed, tmp_path, output, job, table, row
):
    write_table(tmp_path, RECEIPT_LOG, [])
    feed(getattr(plans, job), table, [row(n, 100 * n) for n in range(1000)])
    existing_files = set(Path(output).rglob("*.parquet"))
    feed(getattr(plans, job), table, [row(1000, 900_000)])
    new_files = set(Path(output).rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 25


def test_upsert_ignores_stale_reading_in_later_batch(feed, folder):
    for seq in (1, 5, 2):
        result = feed(
            plans.upsert_hash_store, SENSOR_READINGS, [(seq, "a", 0, float(seq), 0)]
        )
    assert_rows_equal(result, [("sensor_temperature", "a", "5.0")])
    assert (folder / "hash").numbers("version") == [1, 2]


@pytest.mark.parametrize(
    "job", ["running_count", "jump_alerts", "table_aggregate_changelog"]
)
def test_scan_rejects_out_of_order_batch(feed, output, job):
    feed(getattr(plans, job), SENSOR_READINGS, [(5, "a", 0, 1.0, 0)])
    with pytest.raises(StreamingQueryException, match="belong before"):
        feed(getattr(plans, job), SENSOR_READINGS, [(2, "a", 0, 9.0, 0)])
    assert not list(Path(output).rglob("*=1"))


def test_alerts_wait_for_lagging_partition(spark, feed, output):
    def feed_readings(*entries, options=LIVE_UNTIL_CAUGHT_UP):
        rows = [
            make_message(ts, f'{{"id":"a","temperature":{temperature}}}', ts, partition)
            for ts, partition, temperature in entries
        ]
        alerts_df = feed(plans.sensor_alert_feed, SENSOR_MESSAGES, rows, options)
        return alerts_df.select("msg_offset", "alert", "previous_temperature")

    assert_rows_equal(feed_readings((1, 0, 30.0), (3, 0, 33.0), (4, 0, 36.0)), [])
    caught_up_df = feed_readings((2, 1, 31.5), (100, 1, 36.5), (101, 0, 30.0))
    assert_rows_equal(caught_up_df, [(4, "jump", 33.0)])
    final_df = feed_readings((5, 2, 0.0), options=LIVE_UNTIL_ENDED)
    assert_rows_equal(final_df, [(4, "jump", 33.0), (101, "jump", 36.5)])
    assert_rows_equal(spark.read.parquet(f"{output}/late").select("msg_offset"), [(5,)])


def test_window_stream_computes_partial_aggregates_before_merging(spark, folder):
    value = F.col("value")
    query = WindowQuery(
        keys=[],
        time_ms=F.col("seq"),
        windows=SlidingWindows.tumbling(10),
        lateness=Lateness(),
        counted=F.lit(True),
        measures={
            "cnt": Measure(value, F.sum, start=F.count),
            "sketch": hll_sketch(value),
        },
        finish=lambda df: df.withColumn("different", F.hll_sketch_estimate("sketch")),
    )
    sink = AppendTable(folder / "results", make_schema(cnt=BIGINT, different=BIGINT))
    stream = WindowStream(query, folder / "state", sink)
    for batch_id, rows in enumerate([[(1, 10), (2, 20)], [(3, 10)]]):
        stream(
            from_records(spark, rows, make_schema(seq=BIGINT, value=BIGINT)), batch_id
        )
    stream.close()
    assert_rows_equal(sink.read(), [(3, 2)])


def test_ranking_uses_latest_count_even_if_lower(spark, folder):
    rows = [
        (1, 0, 1, 9),
        (2, 0, 2, 5),
        (3, 60, 1, 4),
        (4, 0, 3, 3),
        (5, 0, 2, 6),
        (6, 0, 1, 1),
    ]
    updates_df = from_records(spark, rows, COUNT_UPDATES_SCHEMA)
    ranking_df = rank_count_updates(
        updates_df, folder.path, ranks=2, options=RunOptions(batches=3)
    )
    assert_rows_equal(ranking_df, [(0, 1, 2, 6, 5), (0, 2, 3, 3, 4), (60, 1, 1, 4, 3)])
    assert (folder / "counts").numbers("batch") == [1, 2]


@pytest.mark.parametrize(
    ("job", "final"),
    [
        ("hot_items_rank_changelog", "hot_items_sql"),
        ("group_stats_changelog", "export_stats_single_file"),
    ],
)
def test_applying_changelog_produces_final_result(spark, awkward, job, final):
    changelog_df = getattr(plans, job)(spark, awkward, options=RunOptions(batches=3))
    assert not changelog_df.filter("NOT is_add").isEmpty()
    assert_rows_equal(
        query_duckdb(awkward, f"FROM ${final}"), apply_changes(changelog_df, "batch_no")
    )


def test_processing_time_triggers_cover_all_readings_and_never_fire_early(
    spark, awkward
):
    started_ms = time.time() * 1000
    readings_df = read_file_stream(spark, awkward, SENSOR_READINGS)
    firings_df = plans.wall_clock_monitor(spark, readings_df, window_ms=2000)
    expected_counts = query_duckdb(
        awkward, "SELECT id, cnt FROM $export_stats_single_file"
    )
    for kind in ("window", "timer"):
        fired_df = firings_df.filter(F.col("kind") == kind)
        assert_rows_equal(
            fired_df.groupBy("id").agg(F.sum("cnt").alias("cnt")), expected_counts
        )
    for firing in firings_df.collect():
        assert started_ms < firing.due_ms <= firing.fired_ms <= time.time() * 1000
        assert firing.kind == "timer" or firing.due_ms % 2000 == 0


def test_live_job_processes_new_files_until_stopped(spark, tmp_path, output):
    session = spark.newSession()
    options = RunOptions(live=True, until="stopped", batch_interval_ms=100)
    write_table(tmp_path, SENSOR_READINGS, [(1, "a", None, None, 0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            plans.running_count, session, str(tmp_path), output, options=options
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            write_table(tmp_path, SENSOR_READINGS, [(2, "a", None, None, 0)])
            # The first call can return early if a file listing started just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [(1, "a", 1), (2, "a", 2)])
