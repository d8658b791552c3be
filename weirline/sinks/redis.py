"""Redis hash sink. Executors need the ``redis`` package."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.schemas import STRING, make_schema
from weirline.sinks.remote import send_partitions

HASH_FIELDS_SCHEMA = make_schema(
    hash_name=STRING, field_name=STRING, field_value=STRING
)

_FIELDS_PER_COMMAND = 1000


def connect_to_redis(url: str) -> Any:
    """Create a client for ``redis://host:port/database`` that decodes responses to strings."""
    try:
        import redis
    except ImportError as error:
        raise ImportError("writing to Redis needs the 'redis' package") from error
    return redis.Redis.from_url(url, decode_responses=True)


class RedisHashSink:
    """A sink for ``HASH_FIELDS_SCHEMA`` rows. Each batch must have at most one row per field.

    ``HSET`` is idempotent, so a batch can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        connect: Callable[[str], Any] = connect_to_redis,
    ):
        self._spark = spark
        self._name = name
        self._open = lambda: closing(connect(url))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Set the hash fields, using one connection per task."""
        name = self._name

        def set_fields(client: Any, fields: list[tuple]) -> None:
            client.hset(name, mapping=dict(fields))

        fields_df = rows.select("field_name", "field_value")
        send_partitions(fields_df, self._open, set_fields, _FIELDS_PER_COMMAND)

    def read(self) -> DataFrame:
        """Scan the hash fields in a single task, since the whole hash is stored on one server."""
        name, open_client = self._name, self._open

        def scan_hash(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with open_client() as client:
                fields = client.hscan_iter(name, count=_FIELDS_PER_COMMAND)
                while page := dict(islice(fields, _FIELDS_PER_COMMAND)):
                    yield pa.record_batch(
                        {"field_name": [*page], "field_value": [*page.values()]}
                    )

        single_partition_df = self._spark.range(1, numPartitions=1)
        fields_df = single_partition_df.mapInArrow(
            scan_hash, "field_name STRING, field_value STRING"
        )
        # HSCAN may return a field more than once.
        return fields_df.dropDuplicates(["field_name"]).select(
            F.lit(name).alias("hash_name"), "*"
        )
