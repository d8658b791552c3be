"""Tests for source targets, hypergeometric quota allocation and the text segments in a mix."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_words, write_extended_sample, table, split_words
from weirline.llm.hypergeometric import allocate_quotas, hypergeometric
from weirline.llm.mixing import MixOptions, cyclic_weights, plan_mix
from weirline.llm.queries import mix_report

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SMALL_MIX_OPTIONS = MixOptions(block_words=16, min_shards=2, max_shard_blocks=20)


def expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_draws_follow_the_hypergeometric_distribution(spark):
    trials = 20_000
    population, successes, draws = (F.lit(value).cast("long") for value in (30, 22, 12))
    grouped = spark.range(trials).groupBy(
        hypergeometric(population, successes, draws, F.col("id"))
    )
    observed = dict(grouped.count().collect())
    assert set(observed) <= set(range(4, 13))
    for count in range(4, 13):
        expected = (
            trials * math.comb(22, count) * math.comb(8, 12 - count) / math.comb(30, 12)
        )
        assert abs(observed.get(count, 0) - expected) < 4 * math.sqrt(expected) + 1


@pytest.mark.parametrize("shards", [1, 37])
def test_quotas_are_allocated_exactly_and_evenly(spark, shards):
    quotas = {"a": 1_000_003, "b": 400, None: 1}
    quotas_df = table(spark, "source string, quota long", quotas.items())
    rows = allocate_quotas(quotas_df, shards, seed=0).collect()
    shard_totals, allocated = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.shard):
        assert row.first == allocated[row.source]
        shard_totals[row.shard] += row["count"]
        allocated[row.source] += row["count"]
    assert allocated == quotas and sorted(shard_totals) == list(range(shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_segments_use_each_document_word_at_most_once_per_epoch(spark):
    rng = random.Random(9)
    sources = ["hot"] * 60 + ["rare"] * 2 + [None] * 9 + ["unweighted"]
    docs = [
        (doc_id, " \n".join(random_words(rng, rng.randrange(50))), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(None, "no id", "hot"), (100, None, "void")]
    weights = {"hot": 1.0, "rare": 3.0, None: 0.4, "void": 2.0}
    docs_df = table(spark, DOCS_SCHEMA, docs + docs[:5]).withColumns(
        {"size": F.lit(1), "key": F.lit(2)}
    )
    mix = plan_mix(
        docs_df,
        table(spark, WEIGHTS_SCHEMA, [*weights.items(), ("absent", 9.0)]),
        SMALL_MIX_OPTIONS,
    )
    segments = mix.texts(docs_df).collect()

    words = {doc_id: split_words(text) for doc_id, text, _ in docs}
    sizes = Counter()
    sampled_counts = Counter()
    word_uses = Counter()
    block_sizes = defaultdict(int)
    for doc_id, _, source in docs:
        sizes[source] += len(words[doc_id])
    for segment in segments:
        end = segment.first_word + segment.n_words
        assert (
            split_words(segment.text) == words[segment.doc_id][segment.first_word : end]
        )
        assert segment.offset == block_sizes[segment.shard, segment.position]
        block_sizes[segment.shard, segment.position] += segment.n_words
        sampled_counts[segment.source] += segment.n_words
        word_uses.update(
            (segment.doc_id, segment.epoch, i) for i in range(segment.first_word, end)
        )
    targets = expected_targets(sizes, weights)
    assert sampled_counts == {
        source: round(target) for source, target in targets.items() if target
    }
    assert sampled_counts["rare"] == 3 * sizes["rare"] and max(word_uses.values()) == 1
    blocks_per_shard = Counter(shard for shard, _ in block_sizes).values()
    assert (
        max(block_sizes.values()) == 16
        and min(blocks_per_shard) + 1 >= max(blocks_per_shard) <= 20
    )
    expected_usage = Counter(doc_id for doc_id, _, _ in word_uses)
    usage = {row.doc_id: row.taken for row in mix.usage().collect()}
    assert usage == {doc_id: expected_usage[doc_id] for doc_id in words}

    repartitioned_mix = plan_mix(
        docs_df.repartition(5),
        table(spark, WEIGHTS_SCHEMA, weights.items()),
        SMALL_MIX_OPTIONS,
    )
    assert Counter(repartitioned_mix.texts(docs_df).collect()) == Counter(segments)


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, docs):
    docs_df = table(spark, DOCS_SCHEMA, docs)
    mix = plan_mix(docs_df, cyclic_weights(docs_df, (1.0,)), SMALL_MIX_OPTIONS)
    assert [row[1:5] for row in mix.usage().collect()] == [(0, 0, 0.0, 0)] * len(docs)


def test_report_matches_source_targets(spark, sample, tmp_path):
    data_set, docs = write_extended_sample(sample, tmp_path, [])
    sizes, sampled_counts = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    rows = {row.doc_id: row for row in mix_report(spark, data_set).collect()}
    assert len(rows) == len(docs)
    for doc in docs:
        row, source = rows[doc["doc_id"]], doc["source"]
        assert row[1:3] == (len(split_words(doc["text"])), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row.size
        sampled_counts[source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
