"""Batch and streaming word count jobs.

Lines are split on every space, and trailing empty tokens are dropped. Leading and interior empty
tokens count as the empty string, as does an empty line. Words are compared without normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.text import split_tokens
from weirline.operators.sequences import row_number_scan
from weirline.operators.windows import COUNT
from weirline.schemas import BIGINT, INT, SEQ, STRING, TEXT_LINES, make_schema
from weirline.sinks.files import save
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import StatefulScan

RUNNING_COUNTS_SCHEMA = make_schema(seq=BIGINT, pos=INT, word=STRING, cnt=BIGINT)


def words(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per ``word``, with the line's ``seq`` and the word's index ``pos``."""
    return lines.select(
        SEQ, F.posexplode(split_tokens(F.col("line"), " ")).alias("pos", "word")
    )


def word_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Write word counts to ``counts``, sorted by descending count within each file."""
    lines = load(spark, source, TEXT_LINES, input_format)
    counts = words(lines).groupBy("word").agg(F.count("*").alias(COUNT))
    folder = resolve_job_folder(spark, output, "word_count")
    return save(counts.sortWithinPartitions(F.desc(COUNT), "word"), folder / "counts")


def running_word_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append each incoming word and its running count to ``counts``."""
    job = StreamJob(spark, "running_word_count", output, options)
    counts_table = AppendTable(job.folder / "counts", RUNNING_COUNTS_SCHEMA)
    counter = StatefulScan(
        row_number_scan(["word"], [SEQ, "pos"]),
        SnapshotTable(job.state),
        counts_table.write,
    )
    lines = job.log(source, TEXT_LINES, input_format)
    job.run(lines, lambda batch, batch_id: counter(words(batch), batch_id))
    return counts_table.read()
