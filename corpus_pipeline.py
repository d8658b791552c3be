"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data set directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. The first four stages preserve the columns
of ``docs``, regardless of their names, and pass null and empty texts through. Those texts add no
words to the final mix. Duplicate rows are kept until the third stage. Empty input produces empty
output.

Usage: ``python corpus_pipeline.py <data set> <output folder>``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.decontamination import mark_leaks
from weirline.llm.frames import materialize
from weirline.llm.line_dedup import remove_repeated_chunks
from weirline.llm.mixing import cyclic_weights, plan_mix
from weirline.llm.near_dedup import drop_near_duplicates
from weirline.llm.queries import SOURCE_WEIGHTS, read_table
from weirline.llm.toxicity import fit_severity_model_from_flags
from weirline.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the data set's labels and drop the documents it flags as toxic."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity_model_from_flags(training_docs, labels)
    return (
        model.score(_pack_columns(docs))
        .filter(~F.col("toxic"))
        .transform(_unpack_columns, docs)
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and drop any documents that become empty as a result."""
    is_emptied = (F.col("n_removed_chunks") > 0) & (F.col("text") == "")
    deduplicated = remove_repeated_chunks(_pack_columns(docs)).filter(~is_emptied)
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("n_removed_chunks") > 0, F.length("text"))
        n_chars = new_length.cast(docs.schema["n_chars"].dataType)
        rest = F.col("rest").withField("n_chars", F.coalesce(n_chars, "rest.n_chars"))
        deduplicated = deduplicated.withColumn("rest", rest)
    return _unpack_columns(deduplicated, docs)


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the earliest document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    marked = mark_leaks(_pack_columns(docs), read_table(spark, sf_dir, "benchmark"))
    return marked.filter(~F.col("contaminated")).transform(_unpack_columns, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text segments sampled for the mix, each with its shard and position."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicate_docs),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, mixing_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return mixing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the mix, partitioned by shard."""
    parser = argparse.ArgumentParser(description="Clean, deduplicate and mix a corpus.")
    parser.add_argument(
        "data_set", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder to write to, which must not exist")
    args = parser.parse_args()
    segments = run(build_session("corpus pipeline"), args.data_set)
    segments.write.partitionBy("shard").parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a ``rest`` struct so operators can't overwrite them."""
    rest = F.struct(
        *(_quote_identifier(name) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", rest.alias("rest"))


def _unpack_columns(boxed: DataFrame, like: DataFrame) -> DataFrame:
    return boxed.select("text", "rest.*").select(*map(_quote_identifier, like.columns))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    main()
