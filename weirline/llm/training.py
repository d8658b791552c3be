"""Sampling of labelled texts for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids by hash and return their distinct texts.

    Returns ``example`` (a hash of the text), ``text`` and ``label``. Null ids, null labels and
    labels with no matching document are dropped. A text with multiple labels gets the highest.
    Texts are deduplicated so that a heavily duplicated page does not dominate the model.
    """
    label = F.col("label")
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(label.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("example"), "text")
        .agg(F.max(label).alias("label"))
    )
