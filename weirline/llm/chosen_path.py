"""A Chosen Path similarity join that emits enough edges to connect all similar sets.

Every set starts at the root of several independent trees. Each node selects a few MinHash tokens
and buckets its sets by their values, so similar sets tend to land in the same child node. Then:

1. An oversized node compares one central *pivot* with all its sets. If only a few do not match,
   they are replicated to each block of the matched sets; otherwise the node keeps branching.
2. A leaf node compares all its signatures, producing clusters of near-duplicate candidates.
3. Overlapping clusters are merged if the result is small or needs fewer comparisons, and each is
   verified exhaustively on full shingle sets. Texts are therefore fetched once, however many trees
   produced the candidate. Pairs within a *family*, a connected component of pivot matches, are not
   compared again.

No task holds more than one leaf's signatures or one tile's texts, and candidate pairs are never
materialized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm import shingle_sets
from weirline.llm.components import component_roots, with_root
from weirline.llm.frames import KEY, index_range, materialize, with_text
from weirline.llm.words import (
    batched_arrow_udf,
    flatten_list_array,
    to_list_array,
    splitmix64,
    run_offsets,
)

# Number of tree levels to descend between shuffles.
_STRIDE = 3


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    Sets of ``shingle_words``-word shingles match at a Jaccard similarity of at least
    ``min_percent``. The number of trees is chosen so that a pair exactly at the threshold still
    shares a node at ``depth`` with probability ``target_recall``; most nodes become leaves much
    earlier. A leaf holds at most ``node_size`` sets, and a task compares about ``tile_shingles``
    shingles at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    target_recall: float = 0.999
    depth: int = 9
    tokens: int = 128
    node_size: int = 4096
    tile_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and 0 < self.target_recall < 1
            and self.node_size > 1
        ):
            raise ValueError("min_percent, target_recall or node_size is out of range")

    @property
    def fan_out(self) -> float:
        """Tokens per node, such that a pair at the threshold shares one child on average."""
        return 100 / self.min_percent

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach ``target_recall``."""
        int_part, frac_part = divmod(self.fan_out, 1)
        miss_prob = 0.0
        for _ in range(self.depth):
            child_miss_prob = 1 - (1 - miss_prob) / self.fan_out
            miss_prob = child_miss_prob**int_part * (
                1 - frac_part + frac_part * child_miss_prob
            )
        return (
            math.ceil(math.log1p(-self.target_recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def min_agreeing(self) -> int:
        """Minimum matching tokens for a candidate: four standard deviations below the threshold."""
        threshold = self.min_percent / 100
        return math.floor(
            self.tokens * threshold
            - 4 * math.sqrt(self.tokens * threshold * (1 - threshold))
        )


def find_spanning_edges(
    sets: DataFrame, docs: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return (``set``, ``other``) pairs connected by matches verified on full shingle sets.

    ``sets`` has a numeric ``set`` id, a ``size``, a ``signature`` and the key of a document in
    ``docs`` with that shingle set.
    """
    roots = splitmix64(np.arange(1, config.trees + 1)).view(np.int64).tolist()
    frontier = sets.withColumn("nodes", F.lit(roots))
    is_leaf = F.col("count") <= config.node_size
    pivot_edges = sets.select("set", F.col("set").alias("other")).limit(0)
    leaves, shingles = [], None
    while True:
        members = _expand_frontier(frontier, config)
        leaves.append(members.filter(is_leaf).select("node", "set"))
        oversized = members.filter(~is_leaf)
        if oversized.isEmpty():
            break
        if shingles is None:
            shingles = _fetch_shingles(
                sets.join(oversized.select("set"), "set", "semi"), docs, config
            )
        comparisons = _compare_with_pivots(oversized, shingles, config)
        pivot_edges = pivot_edges.union(
            comparisons.filter("linked").select("set", "pivot")
        )
        blocks, unresolved = _split_resolved_nodes(comparisons, config)
        leaves.append(blocks)
        nodes = F.collect_set("node").alias("nodes")
        frontier = unresolved.groupBy("set").agg(nodes).join(sets, "set")
    candidates = _find_candidate_clusters(reduce(DataFrame.union, leaves), sets, config)
    families = component_roots(pivot_edges).toDF("set", "family")
    return _verify_candidates(
        _assign_tiles(
            _build_verification_groups(candidates, families, config), sets, config
        ),
        docs,
        config,
    ).union(families)


def _expand_frontier(frontier: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Descend ``_STRIDE`` levels and return a row per ``set`` and ``node`` with ``count`` > 1."""

    def descend(signatures: pa.Array, parents: pa.Array) -> pa.Array:
        matrix = shingle_sets.token_matrix(signatures, config.tokens)
        row_indices, nodes = flatten_list_array(parents)
        nodes = nodes.to_numpy().view(np.uint64)
        for _ in range(_STRIDE):
            row_indices, nodes = shingle_sets.expand_nodes(
                matrix, row_indices, nodes, config.fan_out
            )
        return to_list_array(row_indices, nodes.view(np.int64), len(signatures))

    nodes = batched_arrow_udf(descend, "array<long>")("signature", "nodes")
    members = frontier.select("set", F.explode(nodes).alias("node"))
    counts = materialize(members.groupBy("node").count().filter(F.col("count") > 1))
    return materialize(members.join(counts, "node"))


def _fetch_shingles(
    sets: DataFrame, docs: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    compute_shingles = partial(shingle_sets.shingle_lists, width=config.shingle_words)
    shingles = batched_arrow_udf(compute_shingles, "array<long>")("text").alias("mine")
    return materialize(with_text(sets.select("set", KEY), docs).select("set", shingles))


def _compare_with_pivots(
    oversized: DataFrame, shingles: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare each node's ``pivot`` with its other sets, flagging matches in ``linked``.

    The pivot is the set whose oversized nodes have the largest total size, which is usually the
    original in a group of near-duplicates. Most nodes therefore pick the same pivot, and each
    distinct pair is compared only once.
    """
    centrality = oversized.groupBy("set").agg(F.sum("count").alias("company"))
    pivot = F.max_by("set", F.struct("company", "set")).alias("pivot")
    pivots = materialize(oversized.join(centrality, "set").groupBy("node").agg(pivot))
    non_pivots = oversized.join(pivots, "node").filter(F.col("set") != F.col("pivot"))
    intersection_size = F.size(F.array_intersect("mine", "theirs")).cast("long")
    total_size = F.size("mine").cast("long") + F.size("theirs")
    is_match = (
        100 + config.min_percent
    ) * intersection_size >= config.min_percent * total_size
    comparisons = (
        non_pivots.select("set", "pivot")
        .distinct()
        .join(shingles, "set")
        .join(shingles.toDF("pivot", "theirs"), "pivot")
        .select("set", "pivot", is_match.alias("linked"))
    )
    return materialize(non_pivots.join(comparisons, ["set", "pivot"]))


def _split_resolved_nodes(
    comparisons: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Split nodes with few unmatched sets into leaves; return the leaves and unresolved nodes.

    Unmatched sets are replicated to every leaf of their node. Sets that match the pivot are
    already connected and need not be compared with each other.
    """
    half_node_size = config.node_size // 2
    unmatched_counts = (
        comparisons.filter(~F.col("linked"))
        .groupBy("node")
        .agg(F.count("*").alias("strays"))
    )
    pending = comparisons.join(materialize(unmatched_counts), "node")
    num_blocks = F.ceil(F.col("count") / half_node_size)
    assigned_block = F.array(F.pmod(F.xxhash64("set"), num_blocks))
    leaves = (
        pending.filter(F.col("strays") <= half_node_size)
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("linked"), assigned_block).otherwise(
                    index_range(0, num_blocks)
                )
            ),
        )
        .select(F.xxhash64("node", "block").alias("node"), "set")
    )
    return leaves, pending.filter(F.col("strays") > half_node_size)


def _find_candidate_clusters(
    leaves: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Cluster each leaf's sets by signature and return the distinct sorted ``members`` arrays."""

    def cluster_leaves(signatures: pa.Array, members: pa.Array) -> pa.Array:
        matrix = shingle_sets.token_matrix(signatures, config.tokens)
        set_ids_by_leaf = members.to_pylist()
        offsets = run_offsets([len(set_ids) for set_ids in set_ids_by_leaf])
        clusters_by_leaf = [
            [
                sorted(set_ids[idx] for idx in cluster)
                for cluster in shingle_sets.cluster_by_signature(
                    leaf_matrix, config.min_agreeing
                )
            ]
            for set_ids, leaf_matrix in zip(
                set_ids_by_leaf, np.split(matrix, offsets[1:-1]), strict=True
            )
        ]
        return pa.array(clusters_by_leaf, pa.list_(pa.list_(pa.int64())))

    leaf_signatures = (
        leaves.groupBy("node")
        .agg(F.sort_array(F.collect_set("set")).alias("members"))
        .select("members")
        .distinct()
        .withColumn("node", F.xxhash64("members"))
        .select("node", F.explode("members").alias("set"))
        .join(sets.select("set", "signature"), "set")
        .groupBy("node")
        .agg(F.collect_list(F.struct("set", "signature")).alias("members"))
    )
    signatures = F.array_join(
        F.col("members.signature").cast("array<string>"), ""
    ).cast("binary")
    clusters = batched_arrow_udf(cluster_leaves, "array<array<long>>")(
        signatures, "members.set"
    )
    return materialize(
        leaf_signatures.select(F.explode(clusters).alias("members")).distinct()
    )


def _build_verification_groups(
    candidates: DataFrame, families: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return a row per verification ``group`` and ``set``, with the set's ``family`` if any.

    A group is a union of overlapping clusters. If the union is large and would need more
    comparisons than its clusters combined, each cluster becomes its own group instead.
    """
    members = candidates.select(
        F.xxhash64("members").alias("cluster"),
        F.col("members")[0].alias("head"),
        F.size("members").alias("meetings"),
        "members",
    ).select("cluster", "head", "meetings", F.explode("members").alias("set"))
    roots = component_roots(members.select("set", "head"))
    num_comparisons = F.sum("meetings").alias("meetings")
    count = F.col("count")
    sets = with_root(members.groupBy("set").agg(num_comparisons), roots, "set", "root")
    sets = materialize(sets.join(families, "set", "left"))
    max_family_count = F.max(F.when(F.col("family").isNotNull(), count).otherwise(0))
    sparse_roots = materialize(
        sets.groupBy("root", "family")
        .agg(num_comparisons, F.count("*").alias("count"))
        .groupBy("root")
        .agg(
            num_comparisons,
            F.sum(count).alias("count"),
            max_family_count.alias("connected"),
        )
        .filter(
            (count > config.node_size)
            & (count - F.col("connected") > F.col("meetings") / count)
        )
        .select("root")
    )
    merged = sets.join(sparse_roots, "root", "anti").select(
        F.col("root").alias("group"), "set", "family"
    )
    unmerged = sets.join(sparse_roots, "root", "semi").join(
        members.select("cluster", "set"), "set"
    )
    return (
        merged
        if sparse_roots.isEmpty()
        else merged.union(unmerged.select("cluster", "set", "family"))
    )


def _assign_tiles(
    groups: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Assign ``tiles`` to each ``set`` so that every unconnected pair in a group shares a tile.

    Each group is hash-partitioned into blocks, and a tile is a pair of blocks. The largest family
    gets its own *closed* blocks, which are paired only with the *open* blocks of the remaining
    sets. A few unmatched sets therefore cost just one pass over a very large family.
    """
    members = materialize(groups.join(sets.select("set", "size", KEY), "set"))
    is_open = ~F.coalesce(F.col("family") == F.col("largest"), F.lit(False))

    def count_blocks(num_sets: Column, num_shingles: Column) -> Column:
        return F.least(num_sets, F.ceil(2 * num_shingles / config.tile_shingles))

    largest_count, largest_size = (
        F.zeroifnull(f"largest.{name}") for name in ("count", "size")
    )
    totals = [F.sum(name).alias(name) for name in ("count", "size")]
    family_stats = F.when(
        F.col("family").isNotNull(), F.struct("count", "size", "family")
    )
    layouts = materialize(
        members.groupBy("group", "family")
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .groupBy("group")
        .agg(*totals, F.max(family_stats).alias("largest"))
        .select(
            "group",
            F.col("largest.family").alias("largest"),
            count_blocks(
                F.col("count") - largest_count, F.col("size") - largest_size
            ).alias("open"),
            count_blocks(largest_count, largest_size).alias("closed"),
        )
    )
    block = F.col("block")
    partner = F.col("partner")
    set_hash = F.xxhash64("set")
    assigned_block = F.when(is_open, F.pmod(set_hash, "open")).otherwise(
        F.col("open") + F.pmod(set_hash, "closed")
    )
    num_blocks = F.col("open") + F.col("closed")
    partner_blocks = index_range(
        0, F.when(is_open, num_blocks).otherwise(F.col("open"))
    )
    tile_id = F.xxhash64("group", F.least(block, partner), F.greatest(block, partner))
    return (
        members.join(layouts, "group")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(partner_blocks))
        .filter((block != partner) | (num_blocks == 1))
        .groupBy(KEY, "set")
        .agg(F.collect_set(tile_id).alias("tiles"))
    )


def _verify_candidates(
    tiles: DataFrame, docs: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity and return edges spanning each cluster."""

    def verify_tile(tile):
        set_ids = tile["set"].to_pylist()
        full_sets = shingle_sets.shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        clusters = shingle_sets.cluster_by_jaccard(full_sets, config.min_percent)
        edges = [
            {"set": set_ids[idx], "other": set_ids[head]}
            for head, *rest in clusters
            for idx in rest
        ]
        return pa.Table.from_pylist(
            edges, pa.schema({"set": pa.int64(), "other": pa.int64()})
        )

    return (
        with_text(tiles, docs)
        .select(F.explode("tiles").alias("tile"), "set", "text")
        .groupBy("tile")
        .applyInArrow(verify_tile, "set long, other long")
    )
