"""Mix sources by target weight into shuffled shards of fixed-size word blocks.

Each source's documents are concatenated in random order and split into blocks. A source's target
becomes a block quota, which a hypergeometric tree allocates to the shards. Each shard takes its own
range of a permutation of the source's blocks and shuffles its blocks locally. This avoids a global
sort, and no block is sampled again until all other blocks of its source have been.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.frames import (
    KEY,
    WORD,
    count_words,
    document_key,
    index_range,
    bind_once,
    materialize,
    with_text,
)
from weirline.llm.hypergeometric import allocate_quotas

# A prime larger than any block count, so modular multiplication by it permutes block indices.
_PRIME = (1 << 61) - 1
# Split each source into 2 ** 12 hash buckets, so no single task has to sort a whole source.
_STRETCH_BITS = 12


@dataclass(frozen=True)
class MixOptions:
    """Size and layout settings for a mix.

    The mix contains ``total_share`` times the input word count and uses no source more than
    ``max_epochs`` times. It has ``min_shards`` shards, or more if needed to limit each shard to
    ``max_shard_blocks`` blocks of ``block_words`` words.
    """

    total_share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2048
    min_shards: int = 64
    max_shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The document slices sampled for a mix and their shard assignments.

    - ``sizes``: the ``key``, ``source`` and ``size`` in words of each document.
    - ``targets``: the ``source_size`` and ``target`` in words of each ``source``.
    - ``pieces``: document slices of ``n_words`` words starting at ``first_word``, with their block's
      ``shard`` and ``position`` in that shard, their ``offset`` in the block, and the ``epoch``.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size, source target and sampled words (``taken``)."""
        sampled_counts = self.pieces.select(KEY, "source", "size", "n_words")
        return (
            sampled_counts.unionByName(self.sizes.withColumn("n_words", F.lit(0)))
            .groupBy(KEY, "source", "size")
            .agg(F.sum("n_words").alias("taken"))
            .transform(_join_on_source, self.targets)
            .select(f"{KEY}.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``, partitioned by shard and sorted in reading order."""
        piece = F.struct(
            "source", "shard", "position", "offset", "epoch", "first_word", "n_words"
        )
        pieces_by_doc = self.pieces.groupBy(KEY).agg(
            F.collect_list(piece).alias("pieces")
        )

        def add_text(words: Column, piece: Column) -> Column:
            word_indices = index_range(
                piece["first_word"], piece["first_word"] + piece["n_words"]
            )
            text = F.array_join(F.transform(word_indices, lambda i: words[i]), "")
            return piece.withField("text", text)

        spaced_words = F.regexp_extract_all("text", F.lit(rf"{WORD}\s*"), 0)
        pieces_with_text = bind_once(
            spaced_words,
            lambda words: F.transform("pieces", lambda x: add_text(words, x)),
        )
        return (
            with_text(pieces_by_doc, docs)
            .select(f"{KEY}.doc_id", F.inline(pieces_with_text))
            .repartition("shard")
            .sortWithinPartitions("shard", "position", "offset")
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> MixPlan:
    """Plan a mix of ``docs`` by their ``source`` column, using ``weights`` (``source``, ``weight``).

    The total is divided among sources by weight. If a source reaches ``max_epochs``, its shortfall
    is redistributed to the others by weight; if all are capped, the mix is smaller. Each source
    meets its target to the nearest word, because its last block is truncated.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null and empty texts have size 0 and no pieces. Rows
    are deduplicated by id, text and source. The plan is deterministic for the same rows and seed.
    Sources may be of any size, but the list of sources must fit in a single row.
    """
    size = count_words("text").alias("size")
    sizes = materialize(docs.select(document_key(), "source", size).distinct())
    targets = materialize(_compute_targets(sizes, weights, options))
    quotas = _compute_quotas(targets, options)
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(
        options.min_shards, math.ceil(num_blocks / options.max_shard_blocks)
    )
    allocations = materialize(allocate_quotas(quotas, num_shards, options.seed))
    sampled_blocks = _sample_blocks(_join_on_source(allocations, quotas), options)
    return MixPlan(
        sizes,
        targets,
        _slice_documents(_with_source_offsets(sizes, options), sampled_blocks, options),
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select("source").distinct()
    return sources.withColumn("weight", F.lit(list(cycle))[rank % len(cycle)])


def _join_on_source(rows: DataFrame, facts: DataFrame, *also: str) -> DataFrame:
    """Join on ``source`` (null-safe) and any additional join keys in ``also``."""
    wrapped = [df.withColumn("source", F.struct("source")) for df in (rows, facts)]
    return (
        wrapped[0]
        .join(wrapped[1], ["source", *also])
        .withColumn("source", F.col("source.source"))
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources cover the rest of the total.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(options.max_epochs)
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum(weight).cast("double"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
    )
    total = F.sum("source_size") * options.total_share
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        remaining = total - F.sum(F.when(is_capped, cap).otherwise(0))
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = F.least(cap, weight * scale).alias("target")
            return sources.select("source", "source_size", target)
        scale = next_scale


def _compute_quotas(targets: DataFrame, options: MixOptions) -> DataFrame:
    """Compute each source's ``words`` to sample, ``blocks`` per epoch and total block ``quota``."""
    size, words = F.col("source_size"), F.col("words")

    def count_blocks(num_words: Column) -> Column:
        return _div(num_words + options.block_words - 1, options.block_words)

    rounded_target = F.least(
        F.round("target").cast("long"), F.floor(size * float(options.max_epochs))
    )
    return (
        targets.withColumns({"words": rounded_target, "blocks": count_blocks(size)})
        .filter(words > 0)
        .withColumn(
            "quota", _div(words, size) * F.col("blocks") + count_blocks(words % size)
        )
    )


def _sample_blocks(allocations: DataFrame, options: MixOptions) -> DataFrame:
    """Return each sampled ``block`` with its ``length`` and shuffled position within its shard.

    Each epoch uses a new permutation of the source's full blocks, followed by its partial block.
    """
    size = F.col("source_size")
    draw = F.col("draw")
    block_size = options.block_words
    epoch = _div(draw, F.col("blocks"))
    step = draw % F.col("blocks")
    num_full_blocks = _div(size, block_size)
    shift = F.xxhash64(F.lit(options.seed), "source", epoch)
    permuted = F.pmod(
        step.cast("decimal(18, 0)") * _PRIME + shift, num_full_blocks
    ).cast("long")
    remaining_words = F.least(size, F.col("words") - epoch * size) - step * block_size
    sort_key = F.xxhash64(F.lit(options.seed), "shard", "source", draw)
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "source", draw)
    return (
        allocations.repartition("shard")
        .withColumn(
            "draw",
            F.explode(index_range(F.col("first"), F.col("first") + F.col("count"))),
        )
        .select(
            "source",
            F.when(step < num_full_blocks, permuted).otherwise(step).alias("block"),
            F.least(remaining_words, F.lit(block_size)).alias("length"),
            epoch.alias("epoch"),
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position"),
        )
    )


def _with_source_offsets(sizes: DataFrame, options: MixOptions) -> DataFrame:
    """Return non-empty documents with ``begins``, their word offset in the shuffled source."""
    bucketed = sizes.filter(F.col("size") > 0).withColumn(
        "luck", F.xxhash64(F.lit(options.seed), KEY)
    )
    bucketed = bucketed.withColumn("stretch", F.shiftright("luck", 64 - _STRETCH_BITS))

    def count_preceding_words(window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    bucket_sizes = bucketed.groupBy("source", "stretch").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = count_preceding_words(
        Window.partitionBy("source").orderBy("stretch")
    ).alias("base")
    offset_in_bucket = count_preceding_words(
        Window.partitionBy("source", "stretch").orderBy("luck", KEY)
    )
    joined = _join_on_source(
        bucketed, bucket_sizes.select("source", "stretch", bucket_offset), "stretch"
    )
    return joined.select(
        KEY, "source", "size", (F.col("base") + offset_in_bucket).alias("begins")
    )


def _slice_documents(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, options: MixOptions
) -> DataFrame:
    doc_start = F.col("begins")
    block_size = options.block_words
    doc_end = doc_start + F.col("size")
    block_start = F.col("block") * block_size
    overlapping_blocks = F.sequence(
        _div(doc_start, block_size), _div(doc_end - 1, block_size)
    )
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("length"))
    return (
        _join_on_source(
            doc_offsets.withColumn("block", F.explode(overlapping_blocks)),
            sampled_blocks,
            "block",
        )
        .filter(start < end)
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - doc_start,
                "n_words": end - start,
            }
        )
        .drop("block", "begins", "length")
    )
