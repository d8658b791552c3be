"""Tests for the quality and severity models, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    random_words,
    numbered,
    read_rows,
    table,
    write_data_set,
)
from weirline.llm.quality_classifier import FtrlConfig, fit_quality_model
from weirline.llm.queries import quality_scores, toxicity_report
from weirline.llm.toxicity import fit_severity_model, fit_severity_model_from_flags
from weirline.llm.training import sample_labelled_texts

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_DOCS = [
    *numbered(EDGE_CASE_TEXTS),
    (50, "twice"),
    (50, "twice"),
    (None, "twice"),
]


@pytest.fixture(scope="module")
def larger(sample) -> str:
    return str(Path(sample).with_name("sf0.01"))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text with placeholder insults; higher grades use stronger words."""
    words = random_words(rng, rng.randint(10, 200), vocabulary=500)
    words += [["rude"], ["Nasty!"], ["vile,"]][grade - 1] * 2 if grade else []
    return " ".join(rng.sample(words, len(words)))


def test_predicts_quality_for_held_out_documents(spark, larger):
    rows = {row.doc_id: row for row in quality_scores(spark, larger).collect()}
    assert len(rows) == len(read_rows(larger, "documents"))
    for row in rows.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == is_held_out(row.doc_id)
    held_out = [
        label for label in read_rows(larger, "labels") if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        predictions = [
            rows[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped_labels = [
        label | {"quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in read_rows(sample, "labels")
    ]
    reversed_docs = read_rows(sample, "documents")[::-1]
    modified = write_data_set(tmp_path, documents=reversed_docs, labels=flipped_labels)
    scores = (
        sorted(quality_scores(spark, data_set).collect())
        for data_set in (sample, modified)
    )
    assert next(scores) == next(scores)


def test_sharded_training_learns_bigrams(spark):
    rng = random.Random(11)
    texts = [
        " ".join(
            [*random_words(rng, 3, 20), *(["ab", "cd"] if doc_id % 2 else ["cd", "ab"])]
        )
        for doc_id in range(500)
    ]
    docs = make_corpus(spark, numbered(texts))
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    model = fit_quality_model(docs, labels, "label", ftrl=FtrlConfig(shard_bytes=1500))
    assert [
        round(row.score) for row in collect_and_check_columns(model.score(docs))[400:]
    ] == [0, 1] * 50
    scores = [
        row.score
        for row in collect_and_check_columns(
            model.score(make_corpus(spark, EDGE_CASE_DOCS))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(scores[:3])) == len(set(scores[-3:])) == 1


def test_predicts_ordinal_severity_grades(spark):
    rng = random.Random(12)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    docs = make_corpus(
        spark, numbered(make_graded_text(rng, grade) for grade in grades)
    )
    model = fit_severity_model(
        docs, table(spark, LABELS_SCHEMA, numbered(grades[:400])), "label"
    )
    assert len(model.thresholds) == 3 and all(np.diff(model.thresholds) > 0)
    rows = collect_and_check_columns(model.score(docs))[400:]
    assert [row.grade for row in rows] == grades[400:]
    assert [row.severity for row in rows] == pytest.approx(grades[400:], abs=0.25)
    assert [row.toxic for row in rows] == [grade > 0 for grade in grades[400:]]
    assert not any(
        row.toxic
        for row in collect_and_check_columns(
            model.score(make_corpus(spark, EDGE_CASE_DOCS))
        )
    )


def test_model_trained_on_flags_detects_held_out_toxic_documents(
    spark, larger, tmp_path
):
    labels = read_rows(larger, "labels")
    train_labels = [label for label in labels if not is_held_out(label["doc_id"])]
    data_set = write_data_set(
        tmp_path, documents=read_rows(larger, "documents"), labels=train_labels
    )
    rows = {row.doc_id: row for row in toxicity_report(spark, data_set).collect()}
    held_out = [
        (label["toxic"], rows[label["doc_id"]].toxic)
        for label in labels
        if label not in train_labels
    ]
    assert sum(label == predicted for label, predicted in held_out) >= 0.93 * len(
        held_out
    )
    assert held_out.count((1, True)) > held_out.count((1, False))
    assert {row.grade for row in rows.values()} == {0, 1, 2, 3}


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_corpus(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, 1), (2, 0), (3, 0), (4, None), (9, 1), (None, 1)],
    )
    rows = sample_labelled_texts(docs, labels, "label", 3).collect()
    assert len(rows) == 2 and {row.text: row.label for row in rows} == {"a": 1, None: 0}
    assert sample_labelled_texts(docs, labels, "label", 1).count() == 1


@pytest.mark.parametrize("documents", [[], EDGE_CASE_DOCS])
def test_models_without_labels_return_neutral_scores(spark, documents):
    docs = make_corpus(spark, documents)
    labels = table(spark, LABELS_SCHEMA, [])
    scored = fit_quality_model(docs, labels, "label").score(docs)
    rows = collect_and_check_columns(
        fit_severity_model_from_flags(docs, labels, "label").score(scored)
    )
    actual = [(row.score, row.severity, row.toxic) for row in rows]
    assert actual == [(0.5, 0, False)] * len(documents)
