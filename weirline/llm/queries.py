"""Per-document reports that apply the corpus operators to a dataset's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.decontamination import mark_leaks
from weirline.llm.line_dedup import remove_repeated_chunks
from weirline.llm.mixing import cyclic_weights, plan_mix
from weirline.llm.near_dedup import group_near_duplicates
from weirline.llm.quality_classifier import fit_quality_model
from weirline.llm.quality_rules import RULES, clean_lines, with_text_statistics
from weirline.llm.secret_scan import BASE_RULES, find_secrets
from weirline.llm.substring_dedup import remove_repeated_passages
from weirline.llm.toxicity import fit_severity_model_from_flags

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
FOLDS = 4
HELD_OUT_FOLD = 2
MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or mostly removed by line cleaning."""
    cleaned = clean_lines(with_text_statistics(_read_texts(spark, data_dir)))
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one fold of ids held out, then score every document."""
    docs = _read_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and report how much was removed from each document."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in duplicate passages of 20 or more words, and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = group_near_duplicates(_read_texts(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the best-matching item."""
    flagged = mark_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.get("leaks", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        (~F.col("contaminated")).alias("kept"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the base-rule spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a mix whose source weights cycle through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity and whether it is rejected as toxic."""
    docs = _read_texts(spark, data_dir)
    model = fit_severity_model_from_flags(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).withColumn("kept", ~F.col("toxic")).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
