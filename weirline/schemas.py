"""Explicit schemas for the input tables and records. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# A row's unique sequence number in arrival order. It has gaps and is independent of event time.
SEQ = "seq"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table within a dataset."""

    name: str
    schema: StructType


def _event_log_table(name: str, event_schema: StructType) -> Table:
    """Define an event log table by prepending the ``seq`` column to the event schema."""
    return Table(name, StructType([StructField(SEQ, BIGINT), *event_schema]))


LINE_SCHEMA = make_schema(line=STRING)
SENSOR_READING_SCHEMA = make_schema(id=STRING, ts=BIGINT, temperature=DOUBLE)
SHOP_EVENT_SCHEMA = make_schema(
    user_id=BIGINT, item_id=BIGINT, category_id=INT, behavior=STRING, ts=BIGINT
)

# Raw text.
BEHAVIOR_LINES = _event_log_table("behavior_lines", LINE_SCHEMA)
SENSOR_LINES = _event_log_table("sensor_lines", LINE_SCHEMA)
ACCESS_LOG = _event_log_table("access_log", LINE_SCHEMA)
TEXT_LINES = _event_log_table("text_lines", LINE_SCHEMA)

# Logs whose ``ts`` is in epoch seconds.
USER_BEHAVIOR = _event_log_table("user_behavior", SHOP_EVENT_SCHEMA)
AD_CLICK_LOG = _event_log_table(
    "ad_click_log",
    make_schema(user_id=BIGINT, ad_id=BIGINT, province=STRING, city=STRING, ts=BIGINT),
)
LOGIN_LOG = _event_log_table(
    "login_log", make_schema(user_id=BIGINT, ip=STRING, status=STRING, ts=BIGINT)
)
ORDER_LOG = _event_log_table(
    "order_log",
    make_schema(order_id=BIGINT, event_type=STRING, tx_id=STRING, ts=BIGINT),
)
RECEIPT_LOG = _event_log_table(
    "receipt_log", make_schema(tx_id=STRING, pay_channel=STRING, ts=BIGINT)
)

# Logs whose ``ts`` is in epoch milliseconds.
MARKETING_EVENTS = _event_log_table(
    "marketing_events",
    make_schema(user_id=BIGINT, behavior=STRING, channel=STRING, ts=BIGINT),
)
SENSOR_READINGS = _event_log_table(
    "sensor_readings",
    make_schema(id=STRING, ts=BIGINT, temperature=DOUBLE, arrival_ms=BIGINT),
)

# Messages captured from a topic. Each is uniquely identified by its partition and offset.
SENSOR_MESSAGES = Table(
    "sensor_messages",
    make_schema(
        msg_offset=BIGINT, partition_no=BIGINT, append_time=TIMESTAMP, payload=STRING
    ),
)
