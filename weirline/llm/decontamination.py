"""Detect benchmark contamination in documents using SimHash over item-sized windows.

Documents are fingerprinted with a stride of a few words, and benchmark items with the same window
sizes and a stride of one, so at least one window of a copy aligns with a window of its item.
Window pairs within a Hamming radius become candidates, which are verified against the actual words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import (
    KEY,
    document_key,
    index_range,
    bind_once,
    prevent_inlining,
    named_struct,
    materialize,
    join_document_results,
    with_text,
)
from weirline.llm.simhash import HammingBlocks, hamming_distance, window_fingerprints

_SEPARATOR = r"[^a-z\p{L}\p{M}\p{N}]+"
_SHORT_WORD_BYTES = 3
# Beyond this many document scans, a single scan with probe-side key expansion is cheaper.
_MAX_WIDE_SLICES = 3


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak candidate generation and verification.

    - ``window_sizes``: each item is searched at the two largest sizes that fit it at any stride
      alignment. The smaller size catches truncated or edited copies. Sizes are odd to avoid ties
      in SimHash bit votes. Items longer than the largest size are searched by all their windows.
    - ``max_stride``: the step in words between document windows, reduced if the shortest item
      requires it.
    - ``hamming``: the maximum Hamming distance between document and item window fingerprints.
    - ``shingle_words``, ``min_similarity``: a candidate is a leak if the aligned passage contains
      at least ``min_similarity`` of the item's shingles, by weight. Shingles are weighted by
      inverse item frequency, so shared question templates contribute little.
    - ``max_broadcast_keys``: a larger index is split into slices of about this size, each costing
      one document scan. A small index stores every key within the radius, about 2,000 per item. A
      large one stores about 120 and expands keys on the probe side instead, with the same result.
    """

    window_sizes: tuple[int, ...] = (1, 3, 5, 7, 9, 13, 19, 27, 39)
    max_stride: int = 4
    hamming: HammingBlocks = HammingBlocks()
    shingle_words: int = 5
    min_similarity: float = 0.75
    max_broadcast_keys: int = 2_000_000

    def __post_init__(self) -> None:
        if 1 not in self.window_sizes:
            raise ValueError("window_sizes must hold 1, so that every item has a size")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each leak is ``(similarity, item_id, start)``: the item's best match and its approximate word
    offset. Leaks are sorted by descending similarity, then by id. ``contaminated`` flags documents
    with at least one leak. Words are lowercased runs of letters and digits.

    Verbatim copies are always detected. Edited copies are detected if at least one window stays
    within the Hamming radius. Items without words are ignored, and items shorter than a shingle
    must match in full. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Duplicate items count once, and duplicate rows get the same result.
    """
    items = _build_weighted_items(benchmark, config)
    candidates = _find_candidates(docs, items, config)
    scored = _with_similarity(candidates, docs, items, config)
    sort_key = F.struct(
        (-F.col("similarity")).alias("rank"), "item", "distance", "start", "similarity"
    )
    best_matches = scored.groupBy(KEY, "item").agg(F.min(sort_key).alias("best"))
    confirmed = best_matches.filter(F.col("best.similarity") >= config.min_similarity)
    leaks = F.transform(
        F.sort_array(F.collect_list("best")),
        lambda hit: named_struct(
            {
                "similarity": hit["similarity"],
                "item_id": hit["item"]["id"],
                "start": hit["start"],
            }
        ),
    )
    leaks_by_doc = materialize(confirmed.groupBy(KEY).agg(leaks.alias("leaks")))
    empty_leaks = F.array().cast(leaks_by_doc.schema["leaks"].dataType)
    return join_document_results(
        docs,
        leaks_by_doc,
        lambda row: named_struct(
            {
                "leaks": F.coalesce(row["leaks"], empty_leaks),
                "contaminated": row["leaks"].isNotNull(),
            }
        ),
    )


def _tokenize(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), _SEPARATOR), "")


def _hash_words(words: Column, context_offset: int) -> Column:
    """Hash each word, combining short words with the word ``context_offset`` positions earlier.

    Otherwise a few frequent stop words dominate the SimHash, and unrelated windows look similar.
    """

    def hash_all(words: Column) -> Column:
        def hash_word(word: Column, i: Column) -> Column:
            is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
            return F.xxhash64(word, F.when(is_short, F.get(words, i - context_offset)))

        return F.transform(words, hash_word)

    return bind_once(words, hash_all)


def _shingles(words: Column, start: Column, end: Column, width: Column) -> Column:
    """Return the distinct shingles of ``width`` words within ``[start, end)``."""

    def build_shingle(offset: Column) -> Column:
        return F.array_join(
            F.transform(index_range(offset, offset + width), lambda i: words[i]), " "
        )

    return F.array_distinct(
        F.transform(index_range(start, end - width + 1), build_shingle)
    )


def _build_weighted_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each ``item`` with a unique ``number``, its ``words`` and ``shingles`` grouped by weight."""
    item_key = named_struct({"id": F.col("item_id"), "text_hash": F.xxhash64("text")})
    words = F.col("words")
    items = benchmark.select(item_key.alias("item"), _tokenize("text").alias("words"))
    items = materialize(items.filter(F.size(words) > 0).dropDuplicates(["item"]))
    width = F.least(F.size(words), F.lit(config.shingle_words))
    shingles = items.withColumn(
        "shingle", F.explode(_shingles(words, 0, F.size(words), width))
    )
    idf_weight = F.log1p(items.count() / F.count("*")).alias("weight")
    weighted_shingles = (
        shingles.select("item", "shingle")
        .join(materialize(shingles.groupBy("shingle").agg(idf_weight)), "shingle")
        .groupBy("item", "weight")
        .agg(F.collect_list("shingle").alias("texts"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "texts"))).alias("shingles")
        )
    )
    surrogate_key = F.monotonically_increasing_id()
    return materialize(
        items.join(weighted_shingles, "item").withColumn("number", surrogate_key)
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return SimHash matches with the item's ``number`` and estimated ``start`` in the document."""
    length = F.size("words")
    min_length = items.agg(F.min(length)).first()[0] or 1
    stride = max(1, min(config.max_stride, min_length // 3))
    context_offset = min(1, min_length - 1)
    sizes_desc = F.lit(sorted(config.window_sizes, reverse=True))
    item_sizes = F.slice(
        F.filter(sizes_desc, lambda size: size <= length - context_offset - stride + 1),
        1,
        2,
    )
    sizes = sorted(
        row[0] for row in items.select(F.explode(item_sizes)).distinct().collect()
    ) or [1]

    owner = F.struct("number", item_sizes.alias("sizes"))
    item_windows = materialize(
        window_fingerprints(
            items, owner, _hash_words(F.col("words"), context_offset), sizes, stride=1
        )
        .filter(
            F.array_contains("owner.sizes", F.col("size"))
            & (F.col("start") >= context_offset)
        )
        .select("owner.number", F.col("start").alias("offset"), "size", "fingerprint")
        .withColumnRenamed("fingerprint", "wanted")
    )
    word_hashes = _hash_words(_tokenize("text"), context_offset)
    doc_windows = window_fingerprints(docs, document_key(), word_hashes, sizes, stride)
    return _join_within_radius(doc_windows, item_windows, config)


def _join_within_radius(
    doc_windows: DataFrame, item_windows: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join windows within the Hamming radius, broadcasting the item index to avoid a shuffle."""
    hamming, size = config.hamming, F.col("size")
    load_factor = item_windows.count() * hamming.blocks / config.max_broadcast_keys
    widen_index = load_factor * hamming.widening <= _MAX_WIDE_SLICES
    num_slices = (
        math.ceil(load_factor * hamming.widening if widen_index else load_factor) or 1
    )
    probes = hamming.with_keys(
        doc_windows, F.col("fingerprint"), size, widened=not widen_index
    )

    def search_slice(slice_id: int) -> DataFrame:
        item_slice = item_windows.filter(
            F.pmod(F.xxhash64("number", "offset"), num_slices) == slice_id
        )
        index = hamming.with_keys(
            item_slice, F.col("wanted"), size, widened=widen_index
        ).drop("size")
        distance = hamming_distance(F.col("fingerprint"), F.col("wanted")).alias(
            "distance"
        )
        start = (F.col("start") - F.col("offset")).alias("start")
        hits = probes.join(F.broadcast(index), "block")
        hits = hits.select(F.col("owner").alias(KEY), "number", start, distance)
        return materialize(hits.filter(F.col("distance") <= hamming.radius))

    return reduce(DataFrame.union, map(search_slice, range(num_slices)))


def _with_similarity(
    candidates: DataFrame, docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Score candidates by weighted containment of the item's shingles in the passage at ``start``."""
    item_lengths = items.select("number", F.size("words").alias("length"))
    closest = candidates.groupBy(KEY, "number", "start").agg(
        F.min("distance").alias("distance")
    )
    candidate_list = F.collect_list(
        F.struct("number", "start", "distance", "length")
    ).alias("places")
    candidates_by_doc = (
        closest.join(item_lengths, "number").groupBy(KEY).agg(candidate_list)
    )

    def extract_passage(words: Column, candidate: Column) -> Column:
        # Pad both ends, since inserted words make a copy longer than the item.
        padding = F.ceil(candidate["length"] * (1 - config.min_similarity)).cast("int")
        start = F.greatest(candidate["start"] - padding, F.lit(0))
        end = F.least(candidate["start"] + candidate["length"] + padding, F.size(words))
        width = F.least(candidate["length"], F.lit(config.shingle_words))
        return named_struct(
            {
                "number": candidate["number"],
                "start": F.greatest(candidate["start"], F.lit(0)),
                "distance": candidate["distance"],
                "present": _shingles(words, start, end, width),
            }
        )

    def sum_weights(select_shingles) -> Column:
        return F.aggregate(
            "shingles",
            F.lit(0.0),
            lambda acc, group: acc
            + group["weight"] * F.size(select_shingles(group["texts"])),
        )

    passages = bind_once(
        _tokenize("text"),
        lambda words: F.transform(
            "places", lambda candidate: extract_passage(words, candidate)
        ),
    )
    matched_weight = sum_weights(
        lambda shingles: F.array_intersect(shingles, "present")
    )
    similarity = F.round(matched_weight / sum_weights(lambda shingles: shingles), 12)
    return (
        with_text(candidates_by_doc, docs)
        .select(KEY, F.inline(passages))
        .join(items, "number")
        .select(
            KEY,
            "item",
            "start",
            "distance",
            prevent_inlining(similarity).alias("similarity"),
        )
    )
