"""Send rows to an external system directly from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Client = TypeVar("Client")


def send_partitions(
    df: DataFrame,
    connect: Callable[[], AbstractContextManager[Client]],
    send: Callable[[Client, list[tuple]], None],
    chunk_size: int,
) -> None:
    """Connect once per partition and ``send`` its rows in chunks of at most ``chunk_size``."""

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as client:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    columns = batch.slice(start, chunk_size).to_pydict().values()
                    send(client, list(zip(*columns, strict=True)))
        yield from ()

    df.mapInArrow(send_partition, "unused INT").write.save(format="noop", mode="append")
