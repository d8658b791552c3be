"""Kafka source. The session needs Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SCHEME = "kafka://"


def topic_address(bootstrap_servers: str, topic: str) -> str:
    """Build the ``kafka://`` source address for a topic."""
    return f"{_SCHEME}{bootstrap_servers}/{topic}"


def is_topic_address(source: str) -> bool:
    """Return whether the source is a Kafka address, as in ``kafka://host:port,host:port/topic``."""
    return str(source).startswith(_SCHEME)


def topic_options(address: str) -> dict[str, str]:
    """Parse a topic address into connector options that read from the earliest offset."""
    servers, _, topic = address.removeprefix(_SCHEME).partition("/")
    if not (servers and topic):
        raise ValueError(f"expected {_SCHEME}servers/topic, not {address}")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }


def read_topic(
    spark: SparkSession, address: str, max_messages: int | None = None
) -> DataFrame:
    """Stream a topic in the :func:`as_messages` schema, up to ``max_messages`` per micro-batch."""
    rate_limit = {} if max_messages is None else {"maxOffsetsPerTrigger": max_messages}
    reader = spark.readStream.format("kafka").options(
        **topic_options(address), **rate_limit
    )
    return as_messages(reader.load())


def as_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages: offset, partition, broker timestamp and string payload."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS BIGINT) AS partition_no",
        "timestamp AS append_time",
        "CAST(value AS STRING) AS payload",
    )
