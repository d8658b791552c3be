"""Group near-duplicate documents by word-shingle similarity and keep one per group."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.chosen_path import ChosenPathConfig, find_spanning_edges
from weirline.llm.components import component_roots, with_root
from weirline.llm.frames import (
    KEY,
    document_key,
    prevent_inlining,
    select_by_document_key,
    materialize,
)
from weirline.llm.shingle_sets import minhash_sketches
from weirline.llm.words import batched_arrow_udf


def group_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each input row.

    Each document is represented by its set of ``config.shingle_words``-word shingles, with ASCII
    letters lowercased; a shorter text is a single shingle. Documents share an edge if their set
    similarity is at least ``config.min_percent``. Each group is a connected component, and the
    document with the smallest key supplies its id and is marked ``kept``. Every edge is verified on
    the full sets of 64-bit shingle hashes. Identical sets are deduplicated before the search, so
    exact duplicates cost only one row each.

    A null, empty or blank text has no shingles and forms a singleton group. Duplicate rows get the
    same result. A group's id is null only if all its documents have null ids.
    """
    sketch_udf = batched_arrow_udf(
        partial(
            minhash_sketches,
            width=config.shingle_words,
            tokens=config.tokens,
            seed=config.seed,
        ),
        "size long, digest binary, signature binary",
    )
    sketches = docs.select(
        document_key(), prevent_inlining(sketch_udf("text")).alias("sketch")
    )
    sketches = materialize(sketches.select(KEY, "sketch.*"))
    unique_sets = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(*(F.min(name).alias(name) for name in (KEY, "size", "signature")))
        .withColumn("set", F.monotonically_increasing_id())
    )
    roots = component_roots(find_spanning_edges(unique_sets, docs, config))
    components = with_root(
        unique_sets.select("set", "digest", KEY), roots, "set", "root"
    )
    canonical_by_root = materialize(
        components.groupBy("root").agg(F.min(KEY).alias("earliest"))
    )
    canonical_key = F.coalesce("earliest", KEY)
    canonical_by_digest = components.join(canonical_by_root, "root").select(
        "digest", "earliest"
    )
    return sketches.join(canonical_by_digest, "digest", "left").select(
        f"{KEY}.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col(KEY)).alias("kept"),
        KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row per ``group_near_duplicates`` group, preserving all input columns."""
    return select_by_document_key(
        docs, group_near_duplicates(docs, config).filter("kept")
    )
