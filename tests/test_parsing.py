"""Fuzz tests comparing the Spark parsers with Python reference parsers on mutated input."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime
from functools import partial
from random import Random

from tests.support import assert_rows_equal, write_table
from weirline import plans
from weirline.schemas import (
    BEHAVIOR_LINES,
    BIGINT,
    SENSOR_LINES,
    SENSOR_MESSAGES,
    SENSOR_READING_SCHEMA,
    STRING,
    make_schema,
)
from weirline.session import run_concurrently
from weirline.sources.literals import from_records
from weirline.sources.messages import decode, validate_messages
from weirline.sources.parsing import (
    filter_valid,
    parse_access_log,
    parse_delimited,
    rejected,
)


def generate_corrupted_texts(
    originals: list[str], insertions: list[str]
) -> list[tuple[int, str]]:
    rng, texts = Random(1), set()
    for _ in range(20_000):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(insertions) + text[pos + rng.randint(0, 2) :]
        texts.add(text)
    return list(enumerate(sorted(texts)))


def parse_valid_texts(parser, texts):
    """Return an ``(index, *values)`` tuple for each text that ``parser`` accepts."""
    rows = []
    for index, text in texts:
        try:
            rows.append((index, *parser(text)))
        except ValueError:
            continue
    assert 100 < len(rows) < len(texts) - 100
    return rows


def require(condition: bool) -> None:
    if not condition:
        raise ValueError


def parse_sensor_line(line: str) -> tuple:
    sensor_id, ts, temperature, *_ = line.split(",")
    require(
        set(ts) <= set("+-0123456789") and set(temperature) <= set("+-0123456789.eE ")
    )
    require(-(2**63) <= int(ts) < 2**63 and math.isfinite(float(temperature)))
    return sensor_id, int(ts), float(temperature)


def parse_log_line(line: str) -> tuple:
    ip, user, _, raw_time, _, method, url, *_ = line.split(" ")
    event_time = datetime.strptime(raw_time, "%d/%m/%Y:%H:%M:%S").replace(tzinfo=UTC)
    require(len(raw_time) == 19 and raw_time.isascii() and url != "")
    return ip, user, int(event_time.timestamp()) * 1000, method, url


def parse_json_members(payload: str) -> dict:
    members = json.loads(payload, parse_constant=lambda _: require(False))
    require(isinstance(members, dict))
    return members


def parse_json_reading(payload: str) -> tuple:
    sensor_id, ts, temperature = map(
        parse_json_members(payload).get, SENSOR_READING_SCHEMA.names
    )
    require(sensor_id is None or type(sensor_id) is str)
    require(ts is None or type(ts) is int and -(2**63) <= ts < 2**63)
    require(
        temperature is None
        or type(temperature) in (int, float)
        and math.isfinite(temperature)
    )
    return sensor_id, ts, temperature


def classify_json_payload(payload: str) -> str:
    error_type = "malformed"
    try:
        if parse_json_members(payload).keys() - SENSOR_READING_SCHEMA.names:
            return "unknown_member"
        error_type = "wrong_type"
        parse_json_reading(payload)
    except ValueError:
        return error_type
    return "ok"


def test_sensor_line_parser_matches_reference(spark):
    originals = ["1001,1709251200000,36.5", "é,-922337203685477580,-1.5e30,more"]
    lines = generate_corrupted_texts(originals, [*',,+-.eE089 \t\n"x٧', "", "NaN"])
    parsed_df = parse_delimited(
        from_records(spark, lines, SENSOR_LINES.schema), SENSOR_READING_SCHEMA
    )
    valid_rows = parse_valid_texts(parse_sensor_line, lines)
    assert_rows_equal(filter_valid(parsed_df), valid_rows)
    assert_rows_equal(
        rejected(parsed_df), set(lines) - {lines[index] for index, *_ in valid_rows}
    )


def test_access_log_parser_matches_reference(spark):
    originals = ["192.0.2.1 - - 29/02/2124:23:50:09 +0000 GET /"]
    lines = generate_corrupted_texts(
        originals, [*"0123469/:  +٧", "", "00", "24", "31", "60"]
    )
    parsed_df = parse_access_log(from_records(spark, lines, SENSOR_LINES.schema))
    assert_rows_equal(filter_valid(parsed_df), parse_valid_texts(parse_log_line, lines))


def test_json_decoding_and_validation_match_reference(spark):
    originals = [
        '{"id":"a","ts":12,"temperature":-3.5}',
        ' {"ts": null, "id": "\\u00e9\\n", "x": [1,{"y":true}], "temperature": 1e2} ',
        '{"id":{"a":1,"a":[{}]},"id":"b","ts":1}',
        '{"id":"a","id":"b","ts":922337203685477580}',
    ]
    payloads = generate_corrupted_texts(
        originals, [*'{}[]",:\\ \t\n019-+.eE/\0\f', "", "null", "true", '"ts":']
    )
    messages_df = from_records(
        spark, payloads, make_schema(number=BIGINT, payload=STRING)
    ).repartition(4)
    readings_df = filter_valid(decode(messages_df, SENSOR_READING_SCHEMA)).drop(
        "payload"
    )
    assert_rows_equal(readings_df, parse_valid_texts(parse_json_reading, payloads))
    expected = [
        (index, payload, classify_json_payload(payload)) for index, payload in payloads
    ]
    assert_rows_equal(validate_messages(messages_df, SENSOR_READING_SCHEMA), expected)


def test_valid_json_is_accepted_regardless_of_size_or_nesting_depth(spark, tmp_path):
    ignored_members = [
        '"id":{"a":1,"a":2}',
        f'"x":{"7" * 5000}',
        f'"x":{"[" * 50_000}{"]" * 50_000}',
        f'"{"n" * 60_000}":1',
    ]
    valid = [f'{{{member},"id":"1009","temperature":40}}' for member in ignored_members]
    valid.append(f'{{"id":"1009","temperature":40.{"0" * 1200}}}')
    invalid = [
        '{"id":{"a":1,"a":2}}',
        '{"ts":{"a":1,"a":2},"x":1}',
        f'{{"ts":{"7" * 1200}}}',
    ]
    invalid.append(f'{{"x":{"[" * 1100}}}')
    messages = [
        (n, 0, datetime.now(UTC), text) for n, text in enumerate(valid + invalid)
    ]
    write_table(tmp_path, SENSOR_MESSAGES, messages)
    jobs = (
        plans.validate_json_strict,
        plans.ingest_sensor_topic,
        plans.relay_topic_json,
        plans.sensor_alert_feed,
        plans.upsert_search_index,
    )
    runs = (partial(job, spark, str(tmp_path)) for job in jobs)
    validated_df, ingested_df, relayed_df, alerts_df, indexed_df = run_concurrently(
        spark, *runs
    )
    expected = [
        "ok",
        *["unknown_member"] * 3,
        "ok",
        "wrong_type",
        "unknown_member",
        "wrong_type",
    ]
    assert_rows_equal(
        validated_df.drop("partition_no"), enumerate([*expected, "malformed"])
    )
    for result in (ingested_df.filter("is_valid"), relayed_df, alerts_df):
        readings_df = result.select("msg_offset", "id", "temperature")
        assert_rows_equal(
            readings_df, [(offset, "1009", 40.0) for offset in range(len(valid))]
        )
    assert_rows_equal(indexed_df, [("1009", 40.0)])


def test_line_with_out_of_range_timestamp_is_quarantined(spark, output):
    rows = [(1, "1,1,1,pv,1709251200000"), (2, "1,1,1,pv,+000000000000001")]
    counts_df = plans.page_views(
        spark, from_records(spark, rows, BEHAVIOR_LINES.schema), output
    )
    assert_rows_equal(counts_df, [("pv", 3_600_000, 1)])
    assert_rows_equal(spark.read.parquet(f"{output}/quarantine"), rows[:1])
