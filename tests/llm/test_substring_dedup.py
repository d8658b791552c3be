"""Tests for seed-and-extend substring deduplication against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    replace_random_words,
    random_words,
    numbered,
    write_extended_sample,
    split_words,
)
from weirline.llm.queries import repeated_passage_report
from weirline.llm.substring_dedup import WinnowingConfig, remove_repeated_passages


def expected_removed_positions(texts, ngram_size: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(split_words, texts):
        removed.append(set())
        for i in range(len(words) - ngram_size + 1):
            ngram = tuple(words[i : i + ngram_size])
            if ngram in seen:
                removed[-1].update(range(i, i + ngram_size))
            seen.add(ngram)
    return removed


def remaining_words(text, removed_positions: set[int]) -> list[str]:
    return [
        word for i, word in enumerate(split_words(text)) if i not in removed_positions
    ]


def make_overlapping_texts() -> list:
    """Generate near-duplicate chains, partial quotes, periodic texts and small-vocabulary texts."""
    rng = random.Random(4)
    passage = random_words(rng, 70)
    near_duplicates = [random_words(rng, 150)]
    for _ in range(40):
        near_duplicates.append(
            replace_random_words(rng, rng.choice(near_duplicates), rng.randrange(4))
        )
    quotes = [
        random_words(rng, rng.randrange(30))
        + passage[rng.randrange(30) : rng.randrange(71)]
        for _ in range(60)
    ]
    periodic = [
        (random_words(rng, period, 3) * 90)[: rng.randrange(90)]
        for period in range(1, 30)
    ]
    small_vocab = [random_words(rng, 400, vocabulary=2) for _ in range(25)]
    texts = [
        " ".join(words) for words in near_duplicates + quotes + periodic + small_vocab
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(11, 2), WinnowingConfig(3, 3)]
)
def test_removed_spans_match_brute_force_search(spark, winnowing):
    texts = make_overlapping_texts()
    rows = collect_and_check_columns(
        remove_repeated_passages(make_corpus(spark, numbered(texts)), winnowing)
    )
    removed_by_doc = expected_removed_positions(texts, winnowing.min_words)
    for row, text, removed in zip(rows, texts, removed_by_doc, strict=True):
        assert (row.n_words, row.n_removed) == (len(split_words(text)), len(removed))
        assert split_words(row.text) == remaining_words(text, removed)
        assert removed or row.text == text
        assert [span.start for span in row.removed_spans] == sorted(
            removed - {i + 1 for i in removed}
        )
        assert [span.end for span in row.removed_spans] == sorted(
            {i + 1 for i in removed} - removed
        )


def test_handles_whitespace_and_duplicate_or_null_ids(spark):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " é\ta  b\nc y\n"),
        (3, "z \n a b c "),
        (4, " a b c "),
        (None, "a b c d"),
    ]
    rows = collect_and_check_columns(
        remove_repeated_passages(make_corpus(spark, docs), WinnowingConfig(3, 2))
    )
    assert [row.text for row in rows] == ["a b c", "a b c", " é\ty\n", "z", "", "d"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_report_hashes_remaining_words(spark, sample, tmp_path):
    data_set, docs = write_extended_sample(sample, tmp_path, [])
    docs.sort(key=lambda doc: doc["doc_id"])
    removed_by_doc = expected_removed_positions([doc["text"] for doc in docs], 20)
    expected = [
        (
            doc["doc_id"],
            len(split_words(doc["text"])),
            len(removed),
            hashlib.sha256(
                " ".join(remaining_words(doc["text"], removed)).encode()
            ).hexdigest(),
        )
        for doc, removed in zip(docs, removed_by_doc, strict=True)
    ]
    assert (
        sorted(row[:4] for row in repeated_passage_report(spark, data_set).collect())
        == expected
    )
