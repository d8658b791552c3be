"""Kafka sink. The session needs Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KafkaSink:
    """A sink for rows with ``topic``, ``message`` and optional lineage columns.

    Messages have no key. Delivery is at-least-once; the lineage columns are sent as headers so
    that consumers can deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        schema: StructType,
    ):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": bootstrap_servers}
        self._topic = topic
        self._schema = schema
        self._headers = [
            field for field in schema if field.name not in ("topic", "message")
        ]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Publish one message per row."""
        self.to_records(rows).write.format("kafka").options(**self._options).save()

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        reader = self._spark.read.format("kafka").options(
            **self._options, subscribe=self._topic
        )
        return self.from_records(reader.option("includeHeaders", True).load())

    def to_records(self, df: DataFrame) -> DataFrame:
        """Convert rows to the Kafka connector's record schema."""
        headers = (
            F.struct(
                F.lit(field.name).alias("key"),
                F.col(field.name).cast("string").cast("binary").alias("value"),
            )
            for field in self._headers
        )
        value = F.col("message").cast("binary").alias("value")
        return df.select("topic", value, F.array(*headers).alias("headers"))

    def from_records(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka records back to the sink's schema. The inverse of :meth:`to_records`."""
        header_map = F.map_from_entries("headers")
        columns = {
            field.name: header_map[field.name].cast("string").cast(field.dataType)
            for field in self._headers
        }
        columns["message"] = F.col("value").cast("string")
        return records_df.withColumns(columns).select(*self._schema.names)
