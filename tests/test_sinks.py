"""Tests for sinks, using file-backed fakes for remote services and an embedded Derby database."""

from __future__ import annotations

import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.plans.sensors.delivery import (
    CURRENT_TEMPERATURES_SCHEMA,
    TEXT_MESSAGES_SCHEMA,
)
from weirline.schemas import SENSOR_MESSAGES
from weirline.sinks.jdbc import JdbcSink
from weirline.sinks.kafka import KafkaSink
from weirline.sinks.redis import RedisHashSink
from weirline.sinks.search import DOCUMENTS_SCHEMA, SearchIndexSink
from weirline.sinks.tables import AppendTable, UpsertTable
from weirline.sources.kafka import as_messages, topic_options
from weirline.sources.literals import from_records


def fake_hash_server(data_dir: Path):
    """Return a connection factory for a fake Redis server that stores each hash field in a file."""

    def hset(name, mapping):
        for field, value in mapping.items():
            file = data_dir / f"{name}-{uuid.uuid5(uuid.NAMESPACE_OID, field)}"
            file.write_text(json.dumps([field, value]))

    def hscan_iter(name, count):
        return (json.loads(file.read_text()) for file in data_dir.glob(f"{name}-*"))

    return lambda url: SimpleNamespace(
        hset=hset, hscan_iter=hscan_iter, close=lambda: None
    )


def fake_search_server(data_dir: Path):
    """Return a request handler for a fake index with one file per document and a page size of 5."""

    def handle_request(url, body, content_type=None):
        if url.endswith("/_bulk"):
            lines = map(json.loads, body.split("\n")[:-1])
            for action, document in zip(lines, lines, strict=True):
                hit = {"_id": action["index"]["_id"], "_source": document}
                file = data_dir / uuid.uuid5(uuid.NAMESPACE_OID, hit["_id"]).hex
                file.write_text(json.dumps(hit))
        if "_search" not in url:
            return {"errors": False}
        query = json.loads(body)
        start, step = query.get("scroll_id") or query["slice"].values()
        hits = [
            json.loads(file.read_text())
            for file in sorted(data_dir.iterdir())[start::step][:5]
        ]
        return {"_scroll_id": [start + 5 * step, step], "hits": {"hits": hits}}

    return handle_request


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    sink = JdbcSink(spark, url, "sensor_temperature", "sensor_id")
    sink.execute(
        "CREATE TABLE sensor_temperature (sensor_id VARCHAR(400) PRIMARY KEY, temperature DOUBLE)"
    )
    return SimpleNamespace(url=url, table=sink)


def test_redis_sink_stores_latest_temperatures(spark, awkward, tmp_path):
    sink = RedisHashSink(
        spark, "redis://unused", "sensor_temperature", fake_hash_server(tmp_path)
    )
    result = plans.upsert_hash_store(spark, awkward, store=sink)
    assert_rows_equal(result, query_duckdb(awkward, "FROM $upsert_hash_store"))


@pytest.mark.parametrize("job", ["append_search_index", "upsert_search_index"])
def test_search_index_writes_are_idempotent(spark, awkward, tmp_path, job):
    sink = SearchIndexSink(
        spark, "http://search.invalid", "sensor", fake_search_server(tmp_path)
    )
    getattr(plans, job)(spark, awkward, search=sink)
    assert_rows_equal(
        getattr(plans, job)(spark, awkward, search=sink),
        query_duckdb(awkward, f"FROM ${job}"),
    )


def test_rejected_document_fails_batch(spark):
    response = {"errors": True, "items": [{"index": {"error": "full"}}]}
    sink = SearchIndexSink(
        spark, "http://search.invalid", "sensor", lambda *request: response
    )
    with pytest.raises(PythonException, match="refused a document"):
        sink.write(from_records(spark, [("sensor", "1", "{}")], DOCUMENTS_SCHEMA), 0)


def test_jdbc_sink_stores_latest_temperatures(spark, awkward, database):
    # Derby ignores trailing spaces when comparing keys.
    readings_df = spark.read.parquet(f"{awkward}/sensor_readings.parquet").filter(
        "id != '1009 '"
    )
    result = plans.upsert_relational_table(spark, readings_df, database=database.url)
    assert_rows_equal(
        result,
        query_duckdb(
            awkward, "FROM $upsert_relational_table WHERE sensor_id != '1009 '"
        ),
    )


def test_jdbc_upsert_deduplicates_staged_rows(spark, database):
    for batch_id, rows in enumerate(
        [[("a", 1.0), ("b", 2.0)], [("b", None), ("c", 3.0)] * 2]
    ):
        database.table.write(
            from_records(spark, rows, CURRENT_TEMPERATURES_SCHEMA), batch_id
        )
    assert_rows_equal(database.table.read(), [("a", 1.0), ("b", None), ("c", 3.0)])


def test_tables_skip_already_committed_batches(spark, folder):
    append_table = AppendTable(folder / "appended", CURRENT_TEMPERATURES_SCHEMA)
    upsert_table = UpsertTable(
        folder / "upserted", CURRENT_TEMPERATURES_SCHEMA, ["sensor_id"]
    )
    batches = [[("a", 1.0), (None, 2.0)], [(None, 3.0)]]
    for batch_id in (0, 1, 1, 0):
        for table in (append_table, upsert_table):
            table.write(
                from_records(spark, batches[batch_id], CURRENT_TEMPERATURES_SCHEMA),
                batch_id,
            )
    assert_rows_equal(append_table.read(), [("a", 1.0), (None, 2.0), (None, 3.0)])
    assert_rows_equal(upsert_table.read(), [("a", 1.0), (None, 3.0)])


def test_kafka_records_have_seq_header_and_no_key(spark):
    sink = KafkaSink(spark, "broker.invalid:9092", "sensor", TEXT_MESSAGES_SCHEMA)
    messages_df = from_records(spark, [(7, "sensor", "冷")], TEXT_MESSAGES_SCHEMA)
    records_df = sink.to_records(messages_df)
    assert [tuple(row) for row in records_df.collect()] == [
        ("sensor", "冷".encode(), [("seq", b"7")])
    ]
    assert_rows_equal(sink.from_records(records_df), messages_df)


def test_kafka_source_uses_earliest_offsets_and_message_schema(spark):
    assert topic_options("kafka://a:1,b:2/readings") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    records_df = spark.sql(
        "SELECT binary('{}') value, 1 partition, 2L offset, now() timestamp"
    )
    assert (
        as_messages(records_df).schema.simpleString()
        == SENSOR_MESSAGES.schema.simpleString()
    )


def test_relay_rejects_same_source_and_target_topic(spark):
    with pytest.raises(ValueError, match="never end"):
        plans.relay_topic_json(
            spark, "kafka://a:1/sensor", brokers="a:1", topic="sensor"
        )
