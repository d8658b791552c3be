"""Tests for line-level cleaning and document-level text statistics."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    numbered,
    write_extended_sample,
    split_words,
)
from weirline.llm.quality_rules import LineRules, clean_lines, with_text_statistics
from weirline.llm.queries import quality_rule_report

# Synthetic test lines.
PROSE = (
    "The river rose during the night, and by morning the lower meadow lay under water."
)
LINE_CASES = {
    PROSE: None,
    'She asked: "Is it far?"': None,
    "One sentence ends here. The next is cut": None,
    "今天下雨了。": None,
    f"{PROSE} Our privacy policy has nothing to do with it. {PROSE}": None,
    "   ": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "Copyright 2024. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "free*** money$$$ here###.": "punctuation",
}


def expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_lines_are_removed_and_counted_by_rule(spark):
    rows = collect_and_check_columns(
        clean_lines(
            make_corpus(spark, numbered(f"{PROSE}\n{line}" for line in LINE_CASES))
        )
    )
    for row, (line, rule) in zip(rows, LINE_CASES.items(), strict=True):
        assert row.text == (PROSE if rule else f"{PROSE}\n{line}")
        for name in ("navigation", "boilerplate", "punctuation"):
            assert row[f"n_{name}_lines"] == (name == rule), line


def test_rejects_documents_exceeding_max_lost_share(spark):
    docs = make_corpus(
        spark, numbered(["Rain fell.\n" + "x" * 9, "Rain fell.\n" + "x" * 10])
    )
    rows = collect_and_check_columns(clean_lines(docs))
    assert [(row.lost_share, row.kept) for row in rows] == [
        (0.5, True),
        (11 / 21, False),
    ]
    lenient_rules = LineRules(
        max_lost_share=0.6, boilerplate_phrases=(), navigation_labels=()
    )
    assert all(
        row.kept for row in collect_and_check_columns(clean_lines(docs, lenient_rules))
    )


def test_texts_without_words_are_unchanged_and_rejected(spark):
    docs = make_corpus(
        spark, [*numbered(EDGE_CASE_TEXTS[:3]), (None, PROSE), (None, PROSE)]
    )
    rows = collect_and_check_columns(clean_lines(docs.withColumn("kept", docs.text)))
    expected = [(text, 0.0, False) for text in EDGE_CASE_TEXTS[:3]] + [
        (PROSE, 0.0, True)
    ] * 2
    assert [(row.text, row.lost_share, row.kept) for row in rows] == expected


@pytest.mark.parametrize("operator", [clean_lines, with_text_statistics])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_statistics(spark, sample, tmp_path):
    texts = [
        "a a a a a a",
        "a b c d e\na b c d e\n \n \na b c d e ",
        "a b c d e",
        "a b c d e",
    ]
    data_set, docs = write_extended_sample(sample, tmp_path, texts)
    actual = {row.doc_id: row for row in quality_rule_report(spark, data_set).collect()}
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc["doc_id"]: expected_statistics(doc["text"]) for doc in docs
    }
    assert not any(row.kept and row.base_failed for row in actual.values())
    assert sum(row.kept for row in actual.values()) > 0.7 * len(docs)
