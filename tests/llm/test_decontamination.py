"""Tests for SimHash windows, Hamming blocks and leak detection on synthetic benchmark items."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    replace_random_words,
    random_words,
    numbered,
    read_rows,
    table,
)
from weirline.llm.decontamination import LeakSearchConfig, mark_leaks
from weirline.llm.queries import leak_report
from weirline.llm.simhash import HammingBlocks, hamming_distance, window_fingerprints


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def collect_leaks(spark, texts, items, config=LeakSearchConfig()) -> list[list]:
    marked = mark_leaks(
        make_corpus(spark, numbered(texts)), make_benchmark(spark, items), config
    )
    rows = collect_and_check_columns(marked)
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    return [row.leaks for row in rows]


def embed_in_random_text(rng: random.Random, words: list[str]) -> str:
    prefix, suffix = (random_words(rng, rng.randrange(9)) for _ in range(2))
    return " ".join(prefix + words + suffix)


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    sizes = (1, 3, 9, 13, 39)
    words = random_words(random.Random(1), 50, vocabulary=30)
    df = table(spark, "words array<string>", [(words,)])
    features = F.transform("words", lambda word: F.xxhash64(word))
    hashes = df.select(features).first()[0]

    def compute_simhash(window: list[int]) -> int:
        votes = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(window))

    rows = window_fingerprints(df, F.lit(0), features, sizes, stride=2).collect()
    assert {(row.start, row.size): row.fingerprint % 2**64 for row in rows} == {
        (start, size): compute_simhash(hashes[start : start + size])
        for size in sizes
        for start in range(0, len(words) - size + 1, 2)
    }


@pytest.mark.parametrize(
    "hamming", [HammingBlocks(), HammingBlocks(5, 3), HammingBlocks(6, 7)]
)
def test_fingerprints_within_radius_share_a_blocking_key(spark, hamming):
    rng, pairs = random.Random(2), []
    for _ in range(2000):
        left = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), hamming.radius))
        pairs.append((left - 2**63, (left ^ flip_mask) - 2**63))
    left = F.col("one")
    right = F.col("other")
    family = F.lit(39)
    df = table(spark, "one long, other long", pairs)
    widened_keys = hamming.with_keys(df, right, family, widened=True)
    matched = (
        hamming.with_keys(df, left, family, widened=False)
        .intersect(widened_keys)
        .drop("block")
    )
    at_radius = matched.filter(hamming_distance(left, right) == hamming.radius)
    assert at_radius.distinct().count() == len(pairs)


@pytest.mark.parametrize("shortest", [1, 12])
def test_detects_all_verbatim_copies_without_false_positives(spark, shortest):
    rng = random.Random(shortest)
    items = [
        [f"q{word}" for word in random_words(rng, size)]
        for size in [*range(shortest, 48), 300]
    ]
    copies = [
        embed_in_random_text(rng, words).upper().replace(" ", ",\n")
        for words in items * 4
    ]
    truncated = [embed_in_random_text(rng, words[: len(words) // 2]) for words in items]
    shuffled = [
        embed_in_random_text(rng, rng.sample(words, len(words))) for words in items[12:]
    ]
    clean = [*truncated, *shuffled, *EDGE_CASE_TEXTS]
    sliced_config = LeakSearchConfig(max_broadcast_keys=50_000)
    leaks = collect_leaks(
        spark, copies + clean, numbered(map(" ".join, items)), sliced_config
    )
    expected = [[(1.0, item_id)] for item_id in range(len(items))] * 4 + [[]] * len(
        clean
    )
    assert [[leak[:2] for leak in doc_leaks] for doc_leaks in leaks] == expected


def test_detects_edited_and_truncated_copies(spark):
    rng = random.Random(3)
    items = [random_words(rng, rng.randint(26, 60)) for _ in range(60)]
    mutations = [
        lambda words: replace_random_words(rng, words, 1),
        lambda words: [*words[:12], "inserted", *words[12:]],
        lambda words: words[:12] + words[13:],
        lambda words: words[len(words) // 6 :],
    ]
    texts = [
        embed_in_random_text(rng, mutate(words))
        for words in items
        for mutate in mutations
    ]
    leaks = collect_leaks(spark, texts, numbered(map(" ".join, items)))
    assert sum(map(bool, leaks)) >= 0.95 * len(texts)
    assert all(0.75 <= leak.similarity < 1 for doc_leaks in leaks for leak in doc_leaks)


def test_broadcast_key_limit_does_not_affect_results(spark):
    rng = random.Random(6)
    items = [random_words(rng, rng.randint(26, 60)) for _ in range(40)]
    texts = [
        embed_in_random_text(rng, replace_random_words(rng, words, n_edits))
        for words in items
        for n_edits in range(3)
    ]
    items = numbered(map(" ".join, items))
    baseline = collect_leaks(spark, texts, items)
    assert all(baseline[::3])
    assert (
        collect_leaks(spark, texts, items, LeakSearchConfig(max_broadcast_keys=3000))
        == baseline
    )


def test_shared_template_is_downweighted(spark):
    rng = random.Random(4)
    template = random_words(rng, 40)
    items = [" ".join(template + random_words(rng, 8)) for _ in range(30)]
    leaks = collect_leaks(
        spark, [" ".join(template), f"one two three {items[7]}"], numbered(items)
    )
    assert leaks == [[], [(1.0, 7, 3)]]


def test_handles_edge_case_items_and_duplicate_rows(spark):
    text = " ".join(random_words(random.Random(5), 20))
    items = make_benchmark(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, "?!")]
    )
    docs = make_corpus(spark, [(1, text), (1, text), (2, "?!"), (None, text)])
    actual = [
        [leak.item_id for leak in row.leaks]
        for row in collect_and_check_columns(mark_leaks(docs, items))
    ]
    assert actual == [[None, 1]] * 2 + [[], [None, 1]]


def test_empty_tables(spark):
    assert collect_leaks(spark, ["some text"], []) == [[]]
    assert collect_leaks(spark, [], [(1, "some text")]) == []


def test_report_flags_documents_containing_benchmark_items(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(item["text"]) for item in read_rows(sample, "benchmark")]
    docs = read_rows(sample, "documents")
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(item in normalize(doc["text"]) for item in items)
    }
    rows = leak_report(spark, sample).collect()
    assert expected and expected == {row.doc_id for row in rows if row.similarity == 1}
    assert len(rows) == len(docs) and all(row.kept != row.contaminated for row in rows)
