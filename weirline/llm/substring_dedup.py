"""Exact substring deduplication using seed-and-extend matching on winnowed anchors.

1. *Seed.* Each window of ``min_words`` words selects its ``anchor_words``-gram with the smallest
   hash as its anchor. Identical windows select the same anchor, and adjacent windows usually share
   one, so only about one position in seven is shuffled. The anchors are the join key.
2. *Extend.* Each seed is aligned with its anchor's first occurrence and extended word by word in
   both directions. The number of comparisons is therefore linear, rather than quadratic, in the
   number of documents that contain a passage.
3. *Match remaining windows.* Two later occurrences may still match each other after they diverge
   from the first. Windows not covered by an extension are deduplicated against each other.
4. *Merge.* Overlapping matches are merged into maximal duplicate spans, which are removed.

Windows repeated within a single text are deduplicated locally and select no anchor. Words and
windows are compared by 64-bit hash, and only within the same text or anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import (
    KEY,
    document_key,
    find_later_duplicates,
    filter_non_unique,
    materialize,
    join_document_results,
    with_text,
)
from weirline.llm.words import (
    TokenizedTexts,
    batched_arrow_udf,
    coverage_mask,
    flatten_list_array,
    find_repeats,
    ngram_hashes,
    to_list_array,
    ragged_indices,
    to_struct_array,
    run_starts,
)

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_EXCERPTS_SCHEMA = "array<struct<anchor: long, lead: long, excerpt: binary>>"
_EXTENSION_SCHEMA = f"matches {_SPANS_SCHEMA}, unreached array<struct<anchor: long, content: long, start: long>>"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum duplicate length and anchor length. The anchor length affects only performance."""

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")


def remove_repeated_passages(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Remove every word in a ``min_words``-word window that also starts earlier in the corpus.

    "Earlier" means in an earlier document or at an earlier position in the same one, and always
    refers to the original input. Words are split on ASCII whitespace and are not normalised.

    Returns every row with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed``
    and ``removed_spans``, the maximal duplicate spans as zero-based word ranges ``[start, end)``.
    Whitespace in the remaining text is preserved. Null texts, empty texts and texts shorter than
    ``min_words`` are unchanged, and a fully duplicated text becomes empty. Duplicate rows are
    treated as one document and get the same result.
    """

    def make_udf(func, return_type):
        return batched_arrow_udf(partial(func, winnowing=winnowing), return_type)

    anchors = make_udf(_select_anchors, "array<long>")("text").alias("anchors")
    doc_anchors = materialize(docs.select(document_key(), anchors))
    seeds = doc_anchors.select(KEY, F.posexplode("anchors").alias("seed", "anchor"))
    duplicate_seeds = materialize(
        find_later_duplicates(
            materialize(filter_non_unique(seeds, "anchor")), ["anchor"], [KEY, "seed"]
        )
    )

    first_seeds = (
        duplicate_seeds.select("first.*")
        .groupBy(KEY)
        .agg(F.collect_set("seed").alias("seeds"))
    )
    excerpts = with_text(first_seeds, docs).select(
        F.inline(make_udf(_extract_excerpts, _EXCERPTS_SCHEMA)("text", "seeds"))
    )
    aligned = (
        duplicate_seeds.join(excerpts, "anchor")
        .groupBy(KEY)
        .agg(F.collect_set(F.struct("seed", "lead", "excerpt")).alias("seeds"))
    )
    extension = make_udf(_extend_seeds, _EXTENSION_SCHEMA)("text", "seeds").alias(
        "found"
    )
    extended = materialize(with_text(aligned, docs).select(KEY, extension))

    uncovered_windows = extended.select(KEY, F.inline("found.unreached"))
    duplicate_windows = find_later_duplicates(
        uncovered_windows, ["anchor", "content"], [KEY, "start"]
    )
    matches = extended.select(KEY, F.inline("found.matches")).union(
        duplicate_windows.select(KEY, "start", F.col("start") + winnowing.min_words)
    )
    spans = materialize(
        matches.groupBy(KEY).agg(F.collect_list(F.struct("start", "end")).alias("all"))
    )
    return join_document_results(
        docs,
        spans,
        lambda result: make_udf(_remove_spans, _RESULT_SCHEMA)("text", result["all"]),
    )


class _Windows:
    """Sliding word windows, deduplicated per text. ``repeated`` holds the duplicates' starts."""

    def __init__(self, words: TokenizedTexts, size: int):
        starts = words.window_starts(size)
        window_hashes = ngram_hashes(words.hashes, size)[starts]
        duplicate_idx, _ = find_repeats(window_hashes, words.owner[starts])
        self.repeated = starts[duplicate_idx]
        self.starts = np.delete(starts, duplicate_idx)
        self.contents = np.delete(window_hashes, duplicate_idx)


class _Seeds:
    """The anchor occurrences selected by winnowing a batch of texts.

    Seed ``s`` starts at word ``at[s]``. It was selected by the windows in
    ``[choosers[s], choosers[s + 1])``, which together span the words ``[start[s], end[s])``.
    """

    def __init__(self, texts: pa.Array, winnowing: WinnowingConfig):
        self.words = TokenizedTexts(texts)
        self.windows = _Windows(self.words, winnowing.min_words)
        candidate_hashes = ngram_hashes(self.words.hashes, winnowing.anchor_words)
        candidates_per_window = winnowing.min_words - winnowing.anchor_words + 1
        starts = self.windows.starts
        anchor_positions = (
            starts
            + _distance_to_minimum(candidate_hashes, candidates_per_window)[starts]
        )
        self.choosers = np.append(run_starts(anchor_positions), len(anchor_positions))
        self.at = anchor_positions[self.choosers[:-1]]
        self.start = starts[self.choosers[:-1]]
        self.end = starts[self.choosers[1:] - 1] + winnowing.min_words
        self.anchor = candidate_hashes[self.at].view(np.int64)
        self.owner = self.words.owner[self.at]

    def find(self, text_idx: np.ndarray, seed_numbers: pa.Array) -> np.ndarray:
        """Convert per-text seed numbers to batch-level seed indices."""
        return np.searchsorted(self.owner, text_idx) + seed_numbers.to_numpy()


def _distance_to_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the minimum in each window of ``width`` hashes, leftmost on ties."""
    offset_mask = np.uint64((1 << width.bit_length()) - 1)
    high_bits = hashes & ~offset_mask
    minima = high_bits.copy()
    for offset in range(1, width):
        np.minimum(
            minima[:-offset],
            high_bits[offset:] | np.uint64(offset),
            out=minima[:-offset],
        )
    return (minima & offset_mask).view(np.int64)


def _select_anchors(texts: pa.Array, winnowing: WinnowingConfig) -> pa.Array:
    seeds = _Seeds(texts, winnowing)
    return to_list_array(seeds.owner, seeds.anchor, len(texts))


def _extract_excerpts(
    texts: pa.Array, numbers: pa.Array, winnowing: WinnowingConfig
) -> pa.Array:
    """Extract the text around the given seeds. ``lead`` is the word count before the anchor."""
    seeds = _Seeds(texts, winnowing)
    text_idx, seed_numbers = flatten_list_array(numbers)
    seed_idx = seeds.find(text_idx, seed_numbers)
    words = seeds.words
    starts = words.starts[seeds.start[seed_idx]]
    ends = words.ends[seeds.end[seed_idx] - 1]
    data = words.data.tobytes()
    excerpts = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    records = to_struct_array(
        anchor=seeds.anchor[seed_idx],
        lead=(seeds.at - seeds.start)[seed_idx],
        excerpt=pa.array(excerpts, pa.binary()),
    )
    return to_list_array(text_idx, records, len(texts))


def _extend_seeds(
    texts: pa.Array, aligned: pa.Array, winnowing: WinnowingConfig
) -> pa.Array:
    """Extend each seed against the excerpt from its anchor's first occurrence.

    Returns the matches of at least ``min_words`` words and the windows left uncovered.
    """
    seeds = _Seeds(texts, winnowing)
    text_idx, pairs = flatten_list_array(aligned)
    seed_idx = seeds.find(text_idx, pairs.field("seed"))
    words = seeds.words
    excerpts = TokenizedTexts(pairs.field("excerpt"))
    anchor_offset = pairs.field("lead").to_numpy()
    text_pos = seeds.at[seed_idx]
    excerpt_pos = excerpts.first[:-1] + anchor_offset

    def count_matching_words(
        offset: int, direction: int, max_length: np.ndarray
    ) -> np.ndarray:
        length = np.zeros(len(seed_idx), np.int64)
        active = np.flatnonzero(max_length > 0)
        while len(active):
            shift = offset + direction * length[active]
            is_match = (
                words.hashes[text_pos[active] + shift]
                == excerpts.hashes[excerpt_pos[active] + shift]
            )
            length[active] += is_match
            active = active[is_match & (length[active] < max_length[active])]
        return length

    max_left = np.minimum(text_pos - words.first[text_idx], anchor_offset)
    max_right = np.minimum(
        words.first[text_idx + 1] - text_pos, excerpts.counts - anchor_offset
    )
    start = text_pos - count_matching_words(-1, -1, max_left)
    end = text_pos + count_matching_words(0, 1, max_right)
    meets_min_length = end - start >= winnowing.min_words

    pair_idx, window_offset = ragged_indices(np.diff(seeds.choosers)[seed_idx])
    window_idx = seeds.choosers[seed_idx[pair_idx]] + window_offset
    window_start = seeds.windows.starts[window_idx]
    is_uncovered = (window_start < start[pair_idx]) | (
        window_start + winnowing.min_words > end[pair_idx]
    )
    windows = to_struct_array(
        anchor=seeds.anchor[seed_idx[pair_idx]],
        content=seeds.windows.contents[window_idx].view(np.int64),
        start=window_start - words.first[text_idx[pair_idx]],
    )
    return to_struct_array(
        matches=_to_span_lists(
            words, *_merge_spans(words, start[meets_min_length], end[meets_min_length])
        ),
        unreached=to_list_array(
            text_idx[pair_idx[is_uncovered]], windows.filter(is_uncovered), len(texts)
        ),
    )


def _remove_spans(
    texts: pa.Array, matches: pa.Array, winnowing: WinnowingConfig
) -> pa.Array:
    """Remove cross-document matches and within-document duplicates from each text."""
    words = TokenizedTexts(texts)
    text_idx, spans = flatten_list_array(matches)
    repeat_starts = _Windows(words, winnowing.min_words).repeated
    starts, ends = (
        words.first[text_idx] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    starts, ends = _merge_spans(
        words,
        np.r_[starts, repeat_starts],
        np.r_[ends, repeat_starts + winnowing.min_words],
    )

    # Also remove a span's trailing whitespace, or its leading whitespace if it ends the text.
    text_idx = words.owner[starts]
    at_text_start = starts == words.first[text_idx]
    at_text_end = ends == words.first[text_idx + 1]
    prev_end = np.where(at_text_start, words.origins[text_idx], words.ends[starts - 1])
    byte_starts = (
        np.where(at_text_end, prev_end, words.starts[starts]) - words.origins[text_idx]
    )
    byte_ends = np.append(words.starts, len(words.data))[ends] - words.origins[text_idx]
    span_bounds = np.column_stack([byte_starts, byte_ends]).ravel().tolist()
    row_offsets = (2 * np.searchsorted(text_idx, np.arange(len(texts) + 1))).tolist()
    deduped_texts = []
    for row, text in enumerate(words.texts):
        keep_bounds = [
            0,
            *span_bounds[row_offsets[row] : row_offsets[row + 1]],
            len(text),
        ]
        deduped_texts.append(
            b"".join(
                text[keep_bounds[i] : keep_bounds[i + 1]]
                for i in range(0, len(keep_bounds), 2)
            )
        )
    return to_struct_array(
        text=pa.array(
            deduped_texts, pa.binary(), mask=np.asarray(texts.is_null())
        ).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        removed_spans=_to_span_lists(words, starts, ends),
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    covered = np.flatnonzero(coverage_mask(len(words.owner), starts, ends))
    run_ids = covered - np.arange(len(covered)) + words.owner[covered]
    bounds = np.append(run_starts(run_ids), len(covered))
    return covered[bounds[:-1]], covered[bounds[1:] - 1] + 1


def _to_span_lists(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text_idx = words.owner[starts]
    spans = to_struct_array(
        start=starts - words.first[text_idx], end=ends - words.first[text_idx]
    )
    return to_list_array(text_idx, spans, len(words.texts))
