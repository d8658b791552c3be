"""Jobs that consume a topic of JSON readings ``{"id": ..., "ts": ..., "temperature": ...}``.

The source is a live topic or a table of captured messages. Messages are deduplicated by partition
and offset, so each is processed once even if redelivered. Jobs that decode payloads append invalid
messages to ``quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import MINUTE
from weirline.operators.columns import union_all
from weirline.operators.sequences import is_jump, row_number_scan, lag_scan
from weirline.plans.sensors.readings import (
    HIGH_TEMPERATURE,
    JUMP_THRESHOLD_DEGREES,
    SENSOR_KEYS,
    all_not_null,
)
from weirline.schemas import (
    BIGINT,
    DOUBLE,
    SENSOR_MESSAGES,
    SENSOR_READING_SCHEMA,
    STRING,
    make_schema,
)
from weirline.session import cached, run_concurrently
from weirline.sinks.files import save_all
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.messages import (
    MESSAGES_SCHEMA,
    POSITION_COLUMNS,
    VERDICT,
    decode,
    validate_messages,
)
from weirline.sources.parsing import IS_VALID, filter_valid, fail_on_invalid, rejected
from weirline.sources.tables import Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import (
    DEFAULT_RUN_OPTIONS,
    BatchHandler,
    RunOptions,
    StreamJob,
)
from weirline.streaming.messages import BrokerTimeReorderBuffer, MessageDeduplicator
from weirline.streaming.scans import StatefulScan

_POSITION_FIELDS = dict.fromkeys(POSITION_COLUMNS, BIGINT)
DECODED_READINGS_SCHEMA = make_schema(
    **_POSITION_FIELDS, id=STRING, ts=BIGINT, temperature=DOUBLE
)
MESSAGE_COUNTS_SCHEMA = make_schema(**_POSITION_FIELDS, cnt=BIGINT)
ALERT_FEED_SCHEMA = make_schema(
    **_POSITION_FIELDS,
    alert=STRING,
    id=STRING,
    temperature=DOUBLE,
    previous_temperature=DOUBLE,
)

# Sort key for ordering messages across partitions. Requires `with_append_micros`.
TOPIC_ORDER = ("append_micros", *POSITION_COLUMNS)
_APPEND_MICROS_SQL = "unix_micros(append_time)"


def with_append_micros(messages: DataFrame) -> DataFrame:
    """Add the broker append time in epoch microseconds as ``append_micros``."""
    return messages.selectExpr("*", f"{_APPEND_MICROS_SQL} AS append_micros")


def consume_readings(
    job: StreamJob,
    messages: DataFrame,
    handler: BatchHandler,
    predicate: Column | None = None,
    strict: bool = False,
    at_end: Callable[[], None] | None = None,
) -> AppendTable:
    """Decode and deduplicate each batch of messages and pass the valid readings to ``handler``.

    Readings are filtered by ``predicate``, if given. Returns the quarantine table.
    """
    quarantine = AppendTable(job.folder / "quarantine", MESSAGES_SCHEMA)

    def decode_batch(batch: DataFrame) -> DataFrame:
        decoded = decode(batch, SENSOR_READING_SCHEMA)
        if strict:
            decoded = fail_on_invalid(decoded, MESSAGES_SCHEMA)
        return (
            decoded
            if predicate is None
            else decoded.filter(~F.col(IS_VALID) | predicate)
        )

    def route_batch(new_messages: DataFrame, batch_id: int) -> None:
        with cached(new_messages):
            run_concurrently(
                new_messages.sparkSession,
                lambda: handler(filter_valid(new_messages), batch_id),
                lambda: quarantine.write(
                    rejected(new_messages, MESSAGES_SCHEMA), batch_id
                ),
            )

    job.run(
        messages,
        MessageDeduplicator(job, route_batch, decode_batch),
        at_end,
        order=_APPEND_MICROS_SQL,
    )
    return quarantine


def archive_topic_text(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each message to ``archive`` once, with its partition, offset and raw payload."""
    job = StreamJob(spark, "archive_topic_text", output, options)
    archive = AppendTable(job.folder / "archive", MESSAGES_SCHEMA)
    job.run(
        job.stream(source, SENSOR_MESSAGES), MessageDeduplicator(job, archive.write)
    )
    return archive.read()


def ingest_sensor_topic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Ingest the topic into the typed ``readings`` table, starting from the earliest offset.

    If ``strict`` is set, an invalid message fails the job. Returns one row per message, with
    ``is_valid`` and the decoded fields.
    """
    job = StreamJob(spark, "ingest_sensor_topic", output, options)
    readings = AppendTable(job.folder / "readings", DECODED_READINGS_SCHEMA)
    messages = job.stream(source, SENSOR_MESSAGES)
    quarantine = consume_readings(job, messages, readings.write, strict=strict)
    return union_all(
        quarantine.read().selectExpr(*POSITION_COLUMNS, f"false AS {IS_VALID}"),
        readings.read().selectExpr("*", f"true AS {IS_VALID}"),
    )


def validate_json_strict(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate captured messages against the reading schema, treating unknown fields as errors.

    Writes each message's validation result to ``verdicts``, and rejected messages with their
    payload and result to ``quarantine``.
    """
    validated = validate_messages(
        load(spark, source, SENSOR_MESSAGES), SENSOR_READING_SCHEMA
    )
    is_rejected = F.col(VERDICT) != "ok"
    pruned = validated.withColumn("payload", F.when(is_rejected, F.col("payload")))
    folder = resolve_job_folder(spark, output, "validate_json_strict")
    with cached(pruned.distinct()) as messages:
        verdicts = messages.select(*POSITION_COLUMNS, VERDICT)
        quarantine = messages.filter(is_rejected)
        return save_all(folder, verdicts=verdicts, quarantine=quarantine)["verdicts"]


def partition_running_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Number each partition's messages from 1 in offset order, and append them to ``counts``.

    The counters are checkpointed with every batch and restored on restart. When replaying a table,
    they are saved and restored between every pair of batches.
    """
    job = StreamJob(spark, "partition_running_count", output, options)
    counts = AppendTable(job.folder / "counts", MESSAGE_COUNTS_SCHEMA)
    scan = row_number_scan(["partition_no"], ["msg_offset"])
    counter = StatefulScan(scan, SnapshotTable(job.state / "counters"), counts.write)

    def count_messages(new_messages: DataFrame, batch_id: int) -> None:
        with cached(new_messages.select(*POSITION_COLUMNS)) as positions:
            counter(positions, batch_id)

    messages = job.log(source, SENSOR_MESSAGES).drop("payload")
    job.run(messages, MessageDeduplicator(job, count_messages), order="msg_offset")
    return counts.read()


def sensor_alert_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    high: float = HIGH_TEMPERATURE,
    jump: float = JUMP_THRESHOLD_DEGREES,
    max_silence_ms: int = MINUTE,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append 'high' and 'jump' temperature alerts from a topic to a single ``alerts`` table.

    A sensor's messages span multiple partitions, so they are ordered by broker append time.
    One message can trigger both alerts.

    On a live topic, a message is buffered until all partitions have advanced past it. An idle
    partition times out after ``max_silence_ms``; older readings arriving afterward go to ``late``.
    """
    job = StreamJob(spark, "sensor_alert_feed", output, options)
    alerts = AppendTable(job.folder / "alerts", ALERT_FEED_SCHEMA)
    alert_types = F.array(
        F.when(F.col("temperature") > high, "high"),
        F.when(is_jump("temperature", jump), "jump"),
    )
    scan = replace(
        lag_scan(SENSOR_KEYS, TOPIC_ORDER, "temperature"),
        finish=lambda df: df.withColumn("alert", F.explode(alert_types)).filter(
            all_not_null("alert")
        ),
    )
    stateful_scan = StatefulScan(
        scan, SnapshotTable(job.state / "temperatures"), alerts.write
    )

    def emit_alerts(readings: DataFrame, batch_id: int) -> None:
        stateful_scan(
            with_append_micros(readings).select(*TOPIC_ORDER, "id", "temperature"),
            batch_id,
        )

    messages = job.log(source, SENSOR_MESSAGES)
    predicate = all_not_null("id", "temperature")
    if messages.isStreaming:
        late = AppendTable(job.folder / "late", DECODED_READINGS_SCHEMA)
        reorder_buffer = BrokerTimeReorderBuffer(
            job.state / "held", max_silence_ms, emit_alerts, late
        )
        consume_readings(
            job, messages, reorder_buffer, predicate, at_end=reorder_buffer.close
        )
    else:
        consume_readings(job, messages, emit_alerts, predicate)
    return alerts.read()
