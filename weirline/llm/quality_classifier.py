"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are word n-grams and word-shape n-grams. A word shape encodes capitalisation, trailing
punctuation and repetition, so it generalises to unseen words.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import prevent_inlining
from weirline.llm.training import sample_labelled_texts
from weirline.llm.words import (
    TokenizedTexts,
    batched_arrow_udf,
    find_repeats,
    ngram_hashes,
    splitmix64,
    run_starts,
    sigmoid,
)

# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep other bytes.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``max_words`` words into ``2 ** bits`` feature slots."""

    max_words: int = 2
    bits: int = 18

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format, as ``(rows, slots, values)``.

        Each value is the square root of the n-gram's relative frequency in its feature group, so
        every group has unit L2 norm regardless of text length. The last two groups are a bias term
        and a text-length bucket.
        """
        words = TokenizedTexts(texts)
        rows = np.arange(len(texts))
        feature_groups = [
            (words.owner[starts], ngram_hashes(tokens, ngram_size)[starts])
            for tokens in (words.hashes, _hash_word_shapes(words))
            for ngram_size in range(1, self.max_words + 1)
            for starts in [words.window_starts(ngram_size)]
        ]
        feature_groups += [
            (rows, np.zeros(len(texts))),
            (rows, np.log2(1 + words.counts) + 1),
        ]
        entries = [
            self._shares(row_ids, splitmix64(ngrams))
            for row_ids, ngrams in feature_groups
        ]
        return tuple(np.concatenate(part) for part in zip(*entries, strict=True))

    def _shares(
        self, row_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        keys = np.sort(
            row_ids << self.bits | (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        )
        starts = run_starts(keys)
        rows = keys[starts] >> self.bits
        counts = np.diff(starts, append=len(keys))
        return (
            rows,
            keys[starts] & (1 << self.bits) - 1,
            np.sqrt(counts / np.bincount(row_ids)[rows]),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL-Proximal training with iterative parameter mixing.

    Up to ``max_examples`` labelled documents are split into shards of about ``shard_bytes`` of
    text. In each of ``mixes`` rounds, every shard runs ``passes`` online epochs from the shared
    state, and the resulting states are averaged. ``alpha`` and ``beta`` set the per-coordinate
    learning rate; ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_examples: int = 20_000
    shard_bytes: int = 3_500_000
    mixes: int = 2
    passes: int = 4
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted logistic regression model with one weight per feature slot."""

    hashing: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the text is high quality.

        Reads only ``text``, without truncation. Null is scored as empty text. Requires no shuffle.
        """
        return docs.withColumn(
            "score", prevent_inlining(batched_arrow_udf(self._scores, "double")("text"))
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, slots, values = self.hashing.features(texts)
        return pa.array(
            sigmoid(np.bincount(rows, self.weights[slots] * values, len(texts)))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    hasher: NgramHasher = NgramHasher(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model to ``labels``, keyed by ``doc_id``; a positive ``label_col`` means high quality.

    Null labels are ignored and texts are deduplicated. With no labels, every score is 0.5.
    The result does not depend on row order or partitioning.
    """
    examples = sample_labelled_texts(docs, labels, label_col, ftrl.max_examples)
    total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / ftrl.shard_bytes)
    state = np.zeros((2, 1 << hasher.bits))
    for _ in range(ftrl.mixes):
        state = (
            state
            + _sum_shard_updates(examples, num_shards, state, hasher, ftrl) / num_shards
        )
    return QualityModel(hasher, ftrl.weights(*state))


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    second_last = np.maximum(words.ends - 2, words.starts)
    classes = [
        _BYTE_CLASSES[words.data[pos]]
        for pos in (words.starts, second_last, words.ends - 1)
    ]
    word_repeats, trigram_repeats = np.zeros((2, len(words.owner)), np.uint8)
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    word_repeats[bigram_starts] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    repeat_idx, _ = find_repeats(
        ngram_hashes(words.hashes, 3)[trigram_starts], words.owner[trigram_starts]
    )
    trigram_repeats[trigram_starts[repeat_idx]] = 2
    return splitmix64(
        np.column_stack([*classes, word_repeats | trigram_repeats])
        .view(np.uint32)
        .ravel()
    )


def _vectorize(texts: pa.Array, hasher: NgramHasher) -> tuple[list, list]:
    """Return the distinct feature slots of each text and their summed values."""
    rows, slots, values = hasher.features(texts)
    keys, inverse = np.unique(rows << hasher.bits | slots, return_inverse=True)
    row_splits = run_starts(keys >> hasher.bits)[1:]
    slots = keys & (1 << hasher.bits) - 1
    values = np.bincount(inverse, values)
    return np.split(slots, row_splits), np.split(values, row_splits)


def _sum_shard_updates(
    examples: DataFrame,
    num_shards: int,
    state: np.ndarray,
    hasher: NgramHasher,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Train each shard from ``state`` and sum the updates, collecting one row per updated slot.

    Shuffles the raw texts because their feature vectors are four times as large.
    """

    def compute_update(shard):
        delta = _train_shard(shard.sort_by("example"), state, hasher, ftrl) - state
        slots = np.flatnonzero(delta.any(axis=0))
        return pa.table({"slot": slots, "z": delta[0, slots], "n": delta[1, slots]})

    # Sum as decimals so the result does not depend on aggregation order.
    sums = (
        F.sum(F.col(name).cast("decimal(28, 12)")).cast("double").alias(name)
        for name in "zn"
    )
    totals = (
        examples.groupBy(F.pmod("example", num_shards))
        .applyInArrow(compute_update, "slot long, z double, n double")
        .groupBy("slot")
        .agg(*sums)
        .toArrow()
    )
    updates = np.zeros_like(state)
    updates[:, totals["slot"].to_numpy()] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return updates


def _train_shard(
    shard: pa.Table, state: np.ndarray, hasher: NgramHasher, ftrl: FtrlConfig
) -> np.ndarray:
    slots, values = _vectorize(shard["text"].combine_chunks(), hasher)
    is_positive = shard["label"].to_numpy() > 0
    z, n = state = state.copy()
    rng = np.random.default_rng(0)
    for _ in range(ftrl.passes):
        for row in rng.permutation(len(is_positive)):
            idx, x = slots[row], values[row]
            z_old, n_old = z[idx], n[idx]
            weights = ftrl.weights(z_old, n_old)
            gradient = (sigmoid((weights * x).sum()) - is_positive[row]) * x
            n[idx] = n_new = n_old + gradient * gradient
            z[idx] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
            )
    return state
