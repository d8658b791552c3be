"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    make_corpus,
    replace_random_words,
    random_words,
    numbered,
    write_extended_sample,
    table,
    split_words,
)
from weirline.llm import chosen_path, shingle_sets
from weirline.llm.chosen_path import ChosenPathConfig
from weirline.llm.components import component_roots
from weirline.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from weirline.llm.queries import near_duplicate_report
from weirline.llm.words import splitmix64


def expected_component_roots(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_groups(docs) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingles.items(), 2
        )
        if left_set
        and 175 * len(left_set & right_set) >= 75 * (len(left_set) + len(right_set))
    ]
    roots = expected_component_roots(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    )


def collect_groups(groups) -> list[tuple]:
    return sorted(row[:4] for row in groups.collect())


def test_groups_match_brute_force(spark, sample, tmp_path):
    rng = random.Random(5)
    chain = [random_words(rng, 120)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rng.shuffle(chain)
    # Pairs exactly at the similarity threshold, and one shingle below it.
    truncations = [(random_words(rng, 104), length) for length in (79, 78) * 20]
    pairs = [
        variant for words, length in truncations for variant in (words, words[:length])
    ]
    edge_cases = ["Two Words", "two\twords", "words two", "É", "é", *EDGE_CASE_TEXTS]
    data_set, docs = write_extended_sample(
        sample, tmp_path, [*map(" ".join, chain + pairs), *edge_cases]
    )
    expected = brute_force_groups((doc["doc_id"], doc["text"]) for doc in docs)
    assert collect_groups(near_duplicate_report(spark, data_set)) == expected


@pytest.mark.parametrize("most_edits", [1, 7])
def test_groups_exceeding_node_and_tile_size_are_complete(spark, most_edits):
    rng = random.Random(most_edits)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    copies = [
        replace_random_words(rng, original, rng.randint(0, most_edits))
        for _ in range(120)
    ]
    outliers = [replace_random_words(rng, rng.choice(copies), 4) for _ in range(5)]
    partial_overlaps = [passage + random_words(rng, 40) for _ in range(60)]
    docs = numbered(map(" ".join, copies + outliers + partial_overlaps))
    config = ChosenPathConfig(node_size=32, tile_shingles=2000)
    assert collect_groups(
        group_near_duplicates(make_corpus(spark, docs), config)
    ) == brute_force_groups(docs)


@pytest.mark.parametrize("count", [1, 2, 3, 40])
def test_intersection_index_returns_intersection_sizes(count):
    rng = random.Random(count)
    sets = [
        {shingle for shingle in range(200) if rng.randrange(200) < shingle}
        for _ in range(count)
    ]
    sets.append({1000})
    index = shingle_sets.IntersectionIndex(
        [np.array(sorted(shingles), np.uint64) for shingles in sets]
    )
    for i, j in permutations(range(len(sets)), 2):
        assert index.of(i)[j] == len(sets[i] & sets[j])


def test_tiles_pair_family_with_outliers_but_not_with_itself(spark):
    outliers, family = range(12), range(12, 300)
    rows = [
        (0, set_id, 7 if set_id in family else None) for set_id in (*outliers, *family)
    ]
    groups = table(spark, "group long, set long, family long", rows)
    sets = groups.selectExpr("set", "100L AS size", "set AS key")
    tiles = chosen_path._assign_tiles(
        groups, sets, ChosenPathConfig(tile_shingles=1200)
    ).collect()
    tiles = {row.set: set(row.tiles) for row in tiles}
    assert all(
        tiles[outlier] & tiles[other]
        for outlier in outliers
        for other in (*outliers, *family)
    )
    assert {len(tiles[member]) for member in family} == {2}


def test_large_unions_are_merged_only_if_that_saves_comparisons(spark):
    chain = [[set_id, set_id + 1] for set_id in range(100, 130)]
    dense = [
        [set_id for set_id in range(9) if set_id != excluded] for excluded in range(9)
    ]
    candidates = table(
        spark, "members array<long>", [(members,) for members in chain + dense]
    )
    no_families = table(spark, "set long, family long", [])
    groups = defaultdict(list)
    for row in chosen_path._build_verification_groups(
        candidates, no_families, ChosenPathConfig(node_size=8)
    ).collect():
        groups[row.group].append(row.set)
    assert sorted(map(sorted, groups.values())) == [list(range(9)), *chain]


def test_trees_reach_target_recall_at_threshold():
    config = ChosenPathConfig(target_recall=0.95)
    rng = random.Random(6)
    originals = [random_words(rng, 104) for _ in range(400)]
    texts = pa.array(
        [" ".join(variant) for words in originals for variant in (words, words[:79])]
    )
    signatures = shingle_sets.minhash_sketches(
        texts, 5, config.tokens, config.seed
    ).field("signature")
    matrix = shingle_sets.token_matrix(signatures, config.tokens)
    doc_indices = np.repeat(np.arange(len(texts)), config.trees)
    nodes = splitmix64(
        1 + doc_indices // 2 * config.trees + np.arange(len(doc_indices)) % config.trees
    )
    for _ in range(config.depth):
        doc_indices, nodes = shingle_sets.expand_nodes(
            matrix, doc_indices, nodes, config.fan_out
        )
    shares_node = np.isin(nodes, nodes[doc_indices % 2 == 0]) & (doc_indices % 2 == 1)
    assert len(set(doc_indices[shares_node])) >= 0.9 * len(originals)


def test_keeps_one_row_per_group(spark):
    docs = [
        (None, "a b"),
        (3, "A b"),
        (3, "A b"),
        (4, "a B"),
        (4, "c"),
        (5, None),
        (6, None),
    ]
    rows = collect_and_check_columns(
        drop_near_duplicates(make_corpus(spark, [*docs, (None, "d")]))
    )
    expected = [(3, "A b"), (4, "c"), (5, None), (6, None), (None, "d")]
    assert [(row.doc_id, row.text) for row in rows] == expected


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


def test_connected_components_of_chains_stars_and_self_loops(spark):
    shuffled = random.Random(7).sample(range(100, 160), 60)
    chains = [*pairwise(range(41)), *pairwise(shuffled)]
    edges = [*chains, *((999, leaf) for leaf in range(900, 930)), (500, 500), (1, 0)]
    roots = expected_component_roots(
        {vertex for edge in edges for vertex in edge}, edges
    )
    result = component_roots(table(spark, "one long, other long", edges))
    assert dict(result.collect()) == {
        vertex: root for vertex, root in roots.items() if vertex != root
    }
