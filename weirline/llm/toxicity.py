"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

A single weight vector gives each text a score ``s``, and ordered thresholds map it to grades:
``P(grade > k) = sigmoid(s - threshold[k])``. Weights are sparse and non-negative, so benign words
neither accumulate into a toxic prediction nor offset toxic terms.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import with_struct_fields
from weirline.llm.training import sample_labelled_texts
from weirline.llm.words import (
    TokenizedTexts,
    make_byte_table,
    batched_arrow_udf,
    distinct,
    flatten_list_array,
    to_list_array,
    splitmix64,
    to_struct_array,
    sigmoid,
)

_TERM_BYTE_TABLE = make_byte_table(separators=string.punctuation)
# Word prefixes of these lengths are used as terms alongside whole words, to match inflected forms.
_STEM_BYTES = (4, 6)
_PREFILTER_SLOTS = 1 << 18
_PREDICTION_SCHEMA = "severity double, p_toxic double, grade int, toxic boolean"


@dataclass(frozen=True)
class OrdinalFitConfig:
    """Training hyperparameters for the severity model.

    Spark ranks all terms in at most ``max_examples`` labelled documents by their association with
    grades above 0. The top ``max_terms`` are selected as features, so the training matrix has at
    most ``max_examples * max_terms`` cells.

    Each feature is ``log(1 + count)``. For texts longer than ``pivot_words``, the count is
    normalised to that many words. ``l1`` is the L1 regularisation strength, which is scaled by the
    square root of the number of examples.
    """

    max_examples: int = 20_000
    max_terms: int = 1024
    pivot_words: int = 400
    l1: float = 0.004
    steps: int = 300
    step_size: float = 0.3


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per term."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """A fitted model: term hashes in ascending order, their weights, and the grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    pivot_words: int

    def score(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``severity`` (the expected grade), ``p_toxic``, ``grade`` (the median) and ``toxic``.

        ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it is at least
        ``min_probability``. Only ``text`` is read, without truncation. Null and empty texts score
        the same as any text with no weighted terms. Does not trigger a shuffle.
        """
        predict_udf = batched_arrow_udf(
            partial(self._verdicts, min_probability=min_probability), _PREDICTION_SCHEMA
        )
        return with_struct_fields(docs, predict_udf("text"))

    def _verdicts(self, texts: pa.Array, min_probability: float) -> pa.Array:
        scores = _build_feature_matrix(texts, self.terms, self.pivot_words).times(
            self.weights
        )
        p_above_grade = sigmoid(scores - self.thresholds[:, None])
        return to_struct_array(
            severity=p_above_grade.sum(axis=0),
            p_toxic=p_above_grade[0],
            grade=(p_above_grade >= 0.5).sum(axis=0, dtype=np.int32),
            toxic=p_above_grade[0] >= min_probability,
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    config: OrdinalFitConfig = OrdinalFitConfig(),
) -> SeverityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and grades in ``label_col`` (0 is non-toxic).

    Null labels are ignored, negative labels are clipped to 0, and texts are deduplicated. If no
    grade is above 0, the model predicts every text as non-toxic.
    """
    terms, matrix, grades = _prepare_training_data(docs, labels, label_col, config)
    return _fit_model(terms, matrix, grades, config)


def fit_severity_model_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: OrdinalFitConfig = OrdinalFitConfig(),
    num_grades: int = 3,
) -> SeverityModel:
    """Like ``fit_severity_model``, but for binary toxicity labels.

    An initial single-threshold fit identifies the toxic terms. The flagged texts are then ranked by
    score and split into ``num_grades`` equal-frequency bins, used as grades for the final fit.
    """
    terms, matrix, flags = _prepare_training_data(docs, labels, label_col, config)
    grades = np.minimum(flags, 1)
    weights, _ = _maximise_likelihood(matrix, len(terms), grades, config)
    toxic_scores = matrix.times(weights)[flags > 0]
    grades[flags > 0] += (
        np.searchsorted(np.sort(toxic_scores), toxic_scores)
        * num_grades
        // max(len(toxic_scores), 1)
    )
    return _fit_model(terms, matrix, grades, config)


def _hash_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Hash each word and its stems. A stem's hash is 0 unless the word is longer than the stem."""
    words = TokenizedTexts(pc.utf8_lower(texts), _TERM_BYTE_TABLE)
    word_lengths = words.ends - words.starts
    stems = [
        splitmix64(words.prefixes(size)) * (word_lengths > size) for size in _STEM_BYTES
    ]
    return words, np.column_stack([words.hashes, *stems]).view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words, terms = _hash_terms(texts)
    terms_by_text = np.split(terms, words.first[1:-1])
    return pa.array(
        [distinct(hashes[hashes != 0]) for hashes in terms_by_text],
        pa.list_(pa.int64()),
    )


def _build_feature_matrix(
    texts: pa.Array, known: np.ndarray, pivot_words: int
) -> _SparseMatrix:
    words, terms = _hash_terms(texts)
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[known & _PREFILTER_SLOTS - 1] = True
    word_idx, form_idx = np.nonzero(prefilter[terms & _PREFILTER_SLOTS - 1])
    columns = np.minimum(
        np.searchsorted(known, terms[word_idx, form_idx]), len(known) - 1
    )
    in_vocab = known[columns] == terms[word_idx, form_idx]
    cell_keys, counts = np.unique(
        words.owner[word_idx[in_vocab]] << 32 | columns[in_vocab], return_counts=True
    )
    rows = cell_keys >> 32
    term_freqs = counts * pivot_words / np.maximum(words.counts[rows], pivot_words)
    return _SparseMatrix(len(texts), rows, cell_keys & 0xFFFFFFFF, np.log1p(term_freqs))


def _vectorize(texts: pa.Array, known: np.ndarray, pivot_words: int) -> pa.Array:
    matrix = _build_feature_matrix(texts, known, pivot_words)
    entries = to_struct_array(
        term=matrix.columns.astype(np.int32), value=matrix.values.astype(np.float32)
    )
    return to_list_array(matrix.rows, entries, len(texts))


def _prepare_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, config: OrdinalFitConfig
) -> tuple[np.ndarray, _SparseMatrix, np.ndarray]:
    sample = sample_labelled_texts(docs, labels, label_col, config.max_examples)
    sample = sample.withColumn("label", F.greatest("label", F.lit(0)))
    toxic_rate = F.avg(F.sign("label"))
    base_rate = sample.agg(toxic_rate).first()[0] or 0.0
    exploded_terms = F.explode(
        batched_arrow_udf(_distinct_terms, "array<long>")("text")
    ).alias("term")
    association = ((toxic_rate - base_rate) * F.sqrt(F.count("*") - 1)).alias(
        "association"
    )
    top_terms = (
        sample.select("label", exploded_terms)
        .groupBy("term")
        .agg(association)
        .filter(F.col("association") > 0)
        .orderBy(F.desc("association"), "term")
        .limit(config.max_terms)
    )
    terms = np.array(sorted(row.term for row in top_terms.collect()), np.int64)
    vectorize_udf = batched_arrow_udf(
        partial(_vectorize, known=terms, pivot_words=config.pivot_words),
        "array<struct<term: int, value: float>>",
    )
    table = sample.select(
        "example", "label", vectorize_udf("text").alias("vector")
    ).toArrow()
    table = table.sort_by("example")
    rows, entries = flatten_list_array(table["vector"].combine_chunks())
    columns, values = (entries.field(name).to_numpy() for name in ("term", "value"))
    matrix = _SparseMatrix(
        len(table), rows, columns.astype(np.intp), values.astype(float)
    )
    return terms, matrix, table["label"].to_numpy().astype(np.intp)


def _fit_model(
    terms: np.ndarray,
    matrix: _SparseMatrix,
    grades: np.ndarray,
    config: OrdinalFitConfig,
) -> SeverityModel:
    weights, thresholds = _maximise_likelihood(matrix, len(terms), grades, config)
    return SeverityModel(
        terms[weights > 0], weights[weights > 0], thresholds, config.pivot_words
    )


def _maximise_likelihood(
    matrix: _SparseMatrix, width: int, grades: np.ndarray, config: OrdinalFitConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with projected Adam on the L1-penalised log-likelihood."""
    max_grade = grades.max(initial=0)
    if max_grade == 0:
        return np.zeros(width), np.array([np.inf])
    min_offsets = 1e-3 * np.arange(max_grade)
    weights = np.zeros(width)
    thresholds = 1.0 + np.arange(max_grade)
    first_moment, second_moment = np.zeros((2, width + max_grade))
    for step in range(config.steps):
        # A grade's probability is sigmoid(upper - score) - sigmoid(lower - score).
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        scores = matrix.times(weights)
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        p_above = sigmoid(scores - upper)
        p_below = sigmoid(lower - scores)
        gap_grad = 1 / np.expm1(upper - lower)
        entry_grads = (p_above - p_below)[matrix.rows] * matrix.values
        cutpoint_grads = np.bincount(grades, p_below + gap_grad, max_grade + 2)
        cutpoint_grads -= np.bincount(grades + 1, p_above + gap_grad, max_grade + 2)
        penalty = config.l1 * np.sqrt(len(grades))
        gradient = np.r_[
            np.bincount(matrix.columns, entry_grads, width) + penalty,
            cutpoint_grads[1:-1],
        ]

        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        update = (
            config.step_size
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights = np.maximum(weights - update[:width], 0)
        thresholds = (
            np.maximum.accumulate(thresholds - update[width:] - min_offsets)
            + min_offsets
        )
    return weights, thresholds
