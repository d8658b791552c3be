"""Jobs that stream readings to external sinks: Kafka, a Redis hash, a search index and JDBC.

Each job takes its destination as an address or as any :class:`~weirline.sinks.base.Sink`, and falls
back to a table in the output folder if none is given. The job returns the contents of the sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.text import fill_template, to_json_object
from weirline.operators.ranking import latest_per_group
from weirline.plans.sensors.readings import (
    READINGS_SCHEMA,
    SENSOR_KEYS,
    all_not_null,
    load_temperature_stream,
)
from weirline.plans.sensors.tables import TEMPERATURES_SCHEMA
from weirline.plans.sensors.topics import (
    TOPIC_ORDER,
    consume_readings,
    with_append_micros,
)
from weirline.schemas import (
    BIGINT,
    DOUBLE,
    SENSOR_MESSAGES,
    SENSOR_READING_SCHEMA,
    SENSOR_READINGS,
    SEQ,
    STRING,
    make_schema,
)
from weirline.sinks.base import Sink, resolve_sink
from weirline.sinks.jdbc import JdbcSink
from weirline.sinks.kafka import KafkaSink
from weirline.sinks.redis import HASH_FIELDS_SCHEMA, RedisHashSink
from weirline.sinks.search import DOCUMENTS_SCHEMA, SearchIndexSink
from weirline.sinks.tables import AppendTable, MergedTable, UpsertTable
from weirline.sources.kafka import topic_address
from weirline.sources.messages import POSITION_COLUMNS
from weirline.sources.tables import Source
from weirline.streaming.job import (
    DEFAULT_RUN_OPTIONS,
    BatchHandler,
    RunOptions,
    StreamJob,
)

# Text format of a reading, with placeholders for its id, timestamp and temperature.
READING_TEMPLATE = "SensorReading{id='{}', timestamp={}, temperature={}}"

TEXT_MESSAGES_SCHEMA = make_schema(seq=BIGINT, topic=STRING, message=STRING)
RELAYED_MESSAGES_SCHEMA = make_schema(
    partition_no=BIGINT, msg_offset=BIGINT, topic=STRING, message=STRING
)
CURRENT_TEMPERATURES_SCHEMA = make_schema(sensor_id=STRING, temperature=DOUBLE)


def publish_text_messages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    topic: str = "sensor",
    brokers: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Publish each reading to a Kafka topic as a text message with no key."""
    job = StreamJob(spark, "publish_text_messages", output, options)
    sink = resolve_sink(
        brokers,
        lambda servers: KafkaSink(spark, servers, topic, TEXT_MESSAGES_SCHEMA),
        AppendTable(job.folder / "topic", TEXT_MESSAGES_SCHEMA),
    )
    text = fill_template(READING_TEMPLATE, *map(F.col, SENSOR_READING_SCHEMA.names))
    readings = job.stream(source, SENSOR_READINGS)
    job.run(
        readings.select(SEQ, F.lit(topic).alias("topic"), text.alias("message")),
        sink.write,
    )
    return sink.read()


def relay_topic_json(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sensor_id: str = "1009",
    topic: str = "sensor_relay",
    brokers: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Forward one sensor's id and temperature from a topic of JSON readings to another topic."""
    if isinstance(brokers, str) and source == topic_address(brokers, topic):
        raise ValueError("a relay into the topic that it reads would never end")
    job = StreamJob(spark, "relay_topic_json", output, options)
    sink = resolve_sink(
        brokers,
        lambda servers: KafkaSink(spark, servers, topic, RELAYED_MESSAGES_SCHEMA),
        AppendTable(job.folder / "topic", RELAYED_MESSAGES_SCHEMA),
    )

    def relay_batch(readings: DataFrame, batch_id: int) -> None:
        message = to_json_object(*TEMPERATURES_SCHEMA.names).alias("message")
        sink.write(
            readings.select(*POSITION_COLUMNS, F.lit(topic).alias("topic"), message),
            batch_id,
        )

    consume_readings(
        job, job.stream(source, SENSOR_MESSAGES), relay_batch, F.col("id") == sensor_id
    )
    published = sink.read().withColumn(
        "content", F.from_json("message", TEMPERATURES_SCHEMA)
    )
    return published.select(*POSITION_COLUMNS, "content.*", "message")


def append_search_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    index: str = "sensor",
    search: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Add each reading to a search index as a JSON document.

    The reading's ``seq`` is used as the document id, so batch retries are idempotent.
    """
    job = StreamJob(spark, "append_search_index", output, options)
    sink = resolve_sink(
        search,
        lambda url: SearchIndexSink(spark, url, index),
        AppendTable(job.folder / "index", DOCUMENTS_SCHEMA),
    )
    readings = job.stream(source, SENSOR_READINGS).select(*READINGS_SCHEMA.names)
    job.run(
        _to_documents(readings, index, F.col(SEQ), SENSOR_READING_SCHEMA.names),
        sink.write,
    )
    return sink.read().selectExpr(
        f"bigint(document_id) AS {SEQ}", "index_name", "document"
    )


def upsert_search_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sensor_id: str | None = None,
    index: str = "sensor",
    search: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Upsert one search document per sensor with the temperature from its latest topic message.

    Partitions are consumed independently, so the job keeps each sensor's latest message in state to
    prevent an older one from overwriting it. If ``sensor_id`` is set, only that sensor is indexed.
    """
    job = StreamJob(spark, "upsert_search_index", output, options)
    sink = resolve_sink(
        search,
        lambda url: SearchIndexSink(spark, url, index),
        UpsertTable(job.folder / "index", DOCUMENTS_SCHEMA, ["document_id"]),
    )
    sensor_filter = (
        all_not_null("id") if sensor_id is None else F.col("id") == sensor_id
    )

    def index_documents(latest_readings: DataFrame, batch_id: int) -> None:
        # Add a prefix because a sensor id may be empty and the index rejects empty document ids.
        document_id = fill_template("sensor:{}", F.col("id"))
        sink.write(
            _to_documents(
                latest_readings, index, document_id, TEMPERATURES_SCHEMA.names
            ),
            batch_id,
        )

    write_latest = _make_latest_reading_handler(job, TOPIC_ORDER, index_documents)

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        write_latest(with_append_micros(readings), batch_id)

    consume_readings(
        job, job.stream(source, SENSOR_MESSAGES), upsert_batch, sensor_filter
    )
    documents = sink.read().withColumn(
        "content", F.from_json("document", TEMPERATURES_SCHEMA)
    )
    return documents.select("content.*")


def upsert_hash_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    hash_name: str = "sensor_temperature",
    store: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Upsert each sensor's latest temperature, by arrival order, into a Redis hash as a string."""
    job = StreamJob(spark, "upsert_hash_store", output, options)
    sink = resolve_sink(
        store,
        lambda url: RedisHashSink(spark, url, hash_name),
        UpsertTable(
            job.folder / "hash", HASH_FIELDS_SCHEMA, ["hash_name", "field_name"]
        ),
    )

    def set_fields(latest_readings: DataFrame, batch_id: int) -> None:
        columns = F.lit(hash_name), "id", F.col("temperature").cast("string")
        sink.write(
            latest_readings.select(*columns).toDF(*HASH_FIELDS_SCHEMA.names), batch_id
        )

    job.run(
        load_temperature_stream(job, source),
        _make_latest_reading_handler(job, [SEQ], set_fields),
    )
    return sink.read()


def upsert_relational_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "sensor_temperature",
    database: Sink | str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Upsert each sensor's latest temperature, by arrival order, into a relational table.

    The table has the columns ``sensor_id`` and ``temperature``. Each batch updates existing sensors
    and inserts new ones.
    """
    job = StreamJob(spark, "upsert_relational_table", output, options)
    sink = resolve_sink(
        database,
        lambda url: JdbcSink(spark, url, table, key="sensor_id"),
        UpsertTable(job.folder / table, CURRENT_TEMPERATURES_SCHEMA, ["sensor_id"]),
    )

    def upsert_batch(latest_readings: DataFrame, batch_id: int) -> None:
        sink.write(
            latest_readings.selectExpr("id AS sensor_id", "temperature"), batch_id
        )

    job.run(
        load_temperature_stream(job, source),
        _make_latest_reading_handler(job, [SEQ], upsert_batch),
    )
    return sink.read()


def _make_latest_reading_handler(
    job: StreamJob, order_cols: Sequence[str], write_batch: BatchHandler
) -> BatchHandler:
    """Build a handler that passes the latest reading of each sensor in a batch to ``write_batch``.

    The latest reading per sensor is kept in state, so an older reading in a later batch cannot
    overwrite it.
    """
    latest_table = MergedTable(
        job.state / "latest",
        None,
        lambda df: latest_per_group(df, SENSOR_KEYS, order_cols),
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        latest_table.write(
            readings.select(*TEMPERATURES_SCHEMA.names, *order_cols), batch_id
        )
        batch_keys = readings.select(*SENSOR_KEYS).distinct()
        write_batch(
            latest_table.read().join(batch_keys, [*SENSOR_KEYS], "semi"), batch_id
        )

    return process_batch


def _to_documents(
    df: DataFrame, index: str, document_id: Column, field_names: list[str]
) -> DataFrame:
    columns = F.lit(index), document_id.cast("string"), to_json_object(*field_names)
    return df.select(*columns).toDF(*DOCUMENTS_SCHEMA.names)
