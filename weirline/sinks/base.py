"""The sink interface for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A destination for micro-batches. The last batch may be replayed after a failure."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def read(self) -> DataFrame:
        """Return the sink's current contents, with the same columns that were written."""


def resolve_sink(
    target: Sink | str | None, connect: Callable[[str], Sink], default_sink: Sink
) -> Sink:
    """Return ``target`` if it is a sink, connect to it if it is an address, or use ``default_sink``."""
    if target is None:
        return default_sink
    return connect(target) if isinstance(target, str) else target
