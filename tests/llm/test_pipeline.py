"""Tests for the five pipeline stages on a synthetic corpus with a known case for each stage."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    numbered,
    table,
    write_data_set,
)
from tests.support import assert_rows_equal

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPY, NEAR_COPY, QUOTING, LEAKING = range(200, 205)


def wrap_lines(words: list[str]) -> str:
    return "\n".join(" ".join(words[i : i + 5]) for i in range(0, len(words), 5))


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, list[tuple]]:
    rng = random.Random(13)
    clean_words = [random_words(rng, 150) for _ in range(60)]
    toxic_texts = [
        " ".join([*random_words(rng, 50), "rude", "rude"]) for _ in range(21)
    ]
    benchmark_words = random_words(rng, 30)
    injected_texts = [
        toxic_texts.pop(),
        wrap_lines(clean_words[1]),
        " ".join(replace_random_words(rng, clean_words[2], 2)),
        wrap_lines(clean_words[3] + random_words(rng, 100)),
        " ".join(random_words(rng, 40) + benchmark_words),
    ]
    texts = numbered([*map(wrap_lines, clean_words), *toxic_texts]) + numbered(
        injected_texts, TOXIC
    )
    texts += [*numbered(EDGE_CASE_TEXTS, 300), (None, "without an id"), texts[0]]
    sources = ["a", "b", None]
    docs = [
        (doc_id, text, None, rng.choice(sources), len(text or ""))
        for doc_id, text in texts
    ]
    data_set = write_data_set(
        tmp_path_factory.mktemp("planted"),
        documents=[
            dict(zip(DOCS_SCHEMA.replace(",", "").split()[::2], doc, strict=True))
            for doc in docs
        ],
        labels=[{"doc_id": doc_id, "toxic": int(doc_id >= 60)} for doc_id in range(80)],
        benchmark=[{"item_id": 0, "text": " ".join(benchmark_words)}],
    )
    return data_set, docs


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, planted, tmp_path
):
    data_set, rows = planted
    extra_cols = ("toxic", "contaminated", "n_removed_chunks", "rest", "key", "a.`b")
    docs = table(spark, DOCS_SCHEMA, rows).select(
        "*", *(F.lit("mine").alias(name) for name in extra_cols)
    )
    expected_dtypes = docs.dtypes
    expected_ids = {row[0] for row in rows}
    dropped_by_stage = [{*range(60, 80), TOXIC}, {COPY}, {NEAR_COPY}, {LEAKING}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=False
    ):
        stage(spark, docs, data_set).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        output_rows, expected_ids = docs.collect(), expected_ids - dropped_ids
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in output_rows} == expected_ids
        )
        assert all(row[5:] == ("mine",) * len(extra_cols) for row in output_rows)
        assert all(row.n_chars == len(row.text or "") for row in output_rows)
    assert len(output_rows) == len(expected_ids)
    original_texts = {row[0]: row[1] for row in rows}
    assert {
        row.doc_id for row in output_rows if row.text != original_texts[row.doc_id]
    } == {QUOTING}


def test_final_mix_excludes_dropped_documents(spark, planted):
    sampled_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, planted[0]).collect()
    }
    assert len(sampled_ids) > 30 and not sampled_ids & {
        *range(60, 80),
        TOXIC,
        COPY,
        NEAR_COPY,
        LEAKING,
    }


@pytest.mark.parametrize("name", ["line_dedup", "mixing"])
def test_task_retries_do_not_change_results(spark, planted, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    data_set, rows = planted
    docs = table(spark, DOCS_SCHEMA, rows)
    stage = dict(corpus_pipeline.STAGES)[name]
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert_rows_equal(stage(spark, flaky_docs, data_set), stage(spark, docs, data_set))


def test_empty_input_returns_no_rows(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, DOCS_SCHEMA, []), planted[0]).collect() == []
