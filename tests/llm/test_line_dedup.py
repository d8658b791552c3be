"""Tests for content-defined line chunking and chunk deduplication."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    random_words,
    numbered,
    split_words,
)
from weirline.llm import line_dedup
from weirline.llm.line_dedup import LineChunker, remove_repeated_chunks
from weirline.llm.queries import deduplicated_lines


def random_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(random_words(rng, 4)) for _ in range(count)]


def collect_chunks(spark, texts, chunker=LineChunker()) -> list:
    docs = make_corpus(spark, numbered(texts))
    return [
        row.parts
        for row in collect_and_check_columns(
            docs.withColumn("parts", chunker.of(docs.text))
        )
    ]


def expected_deduplicated_texts(spark, texts) -> list:
    seen, deduplicated = set(), []
    for doc_chunks in collect_chunks(spark, texts):
        retained_chunks = []
        for chunk in doc_chunks or []:
            if (
                chunk not in seen
                or sum(bool(split_words(line)) for line in chunk.split("\n")) < 2
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        deduplicated.append(doc_chunks and "\n".join(retained_chunks))
    return deduplicated


@pytest.fixture(scope="module")
def texts() -> list:
    footer = random_lines(0, 30)
    pages = [
        "\n".join(random_lines(seed, seed) + footer + random_lines(-seed - 99, 2))
        for seed in range(1, 25)
    ]
    repeated_text = "\n\n".join(random_lines(50, 20) * 2)
    return [
        *pages,
        pages[3],
        repeated_text,
        "same\n" * 500,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("chunks", [LineChunker(), LineChunker(window=4, min_lines=3)])
def test_chunks_reconstruct_text_and_respect_min_lines(spark, texts, chunks):
    texts = [*texts, "\n".join(random_lines(7, 20_000))]
    for text, doc_chunks in zip(
        texts, collect_chunks(spark, texts, chunks), strict=True
    ):
        assert (doc_chunks and "\n".join(doc_chunks)) == text
        if doc_chunks and len(doc_chunks) > 1:
            assert (
                min(chunk.count("\n") for chunk in doc_chunks) >= chunks.min_lines - 1
            )


def test_insertion_shifts_only_nearby_chunk_boundaries(spark):
    body = random_lines(1, 300)
    before, after = collect_chunks(
        spark, ["\n".join(body), "\n".join(["a new line", *body])]
    )
    assert len(before) > 80 and len(set(before) - set(after)) <= 2


def test_keeps_only_first_occurrences(spark, texts):
    rows = collect_and_check_columns(
        remove_repeated_chunks(make_corpus(spark, numbered(texts)))
    )
    assert [row.text for row in rows] == expected_deduplicated_texts(spark, texts)
    assert [row.n_removed_chars for row in rows] == [
        len(text or "") - len(row.text or "")
        for text, row in zip(texts, rows, strict=True)
    ]
    assert rows[0].n_removed_chunks == 0 and rows[24].text == ""
    assert all(row.n_removed_chunks >= 3 for row in rows[1:26])


def test_fingerprint_collisions_do_not_remove_distinct_chunks(
    spark, texts, monkeypatch
):
    original_fingerprint = line_dedup._fingerprint
    monkeypatch.setattr(
        line_dedup, "_fingerprint", lambda chunk: original_fingerprint(chunk) * 0
    )
    rows = collect_and_check_columns(
        remove_repeated_chunks(make_corpus(spark, numbered(texts)))
    )
    assert [row.text for row in rows] == expected_deduplicated_texts(spark, texts)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text_a, text_b = "a\nb", "c\nd"
    docs = make_corpus(
        spark, [(None, text_a), (1, text_a), (1, text_a), (1, text_b), (2, text_b)]
    )
    actual = [
        (row.doc_id, row.text)
        for row in collect_and_check_columns(remove_repeated_chunks(docs))
    ]
    assert sorted(actual[:3]) + actual[3:] == [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, ""),
        (None, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_corpus(spark, [])).collect() == []


def test_removes_duplicate_chunks_from_sample(spark, sample):
    totals = (
        deduplicated_lines(spark, sample)
        .agg(F.count("*"), F.sum("n_removed_chunks"))
        .first()
    )
    assert (
        totals[0] == spark.read.parquet(f"{sample}/documents.parquet").count()
        and totals[1] > 0
    )
