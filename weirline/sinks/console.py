"""Console output for inspecting results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prepend a constant ``label`` column to distinguish results."""
    return df.select(F.lit(label).alias("label"), "*")


def show(df: DataFrame, label: str, limit: int = 20) -> StreamingQuery | None:
    """Print the first ``limit`` rows with a label. For a stream, start a query that does so per batch."""
    df = with_label(df, label)
    if df.isStreaming:
        return df.writeStream.start(format="console", numRows=limit, truncate=False)
    df.show(limit, truncate=False)
    return None
