"""Deduplicate runs of lines across the corpus using content-defined chunking."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.frames import (
    KEY,
    document_key,
    index_range,
    bind_once,
    named_struct,
    filter_non_unique,
    materialize,
    join_document_results,
    with_text,
)
from weirline.session import task_count

# Split only before non-blank lines, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
_TWO_LINES = r"\A\s*+[^\n]++\n\s*+\S"


@dataclass(frozen=True)
class LineChunker:
    """Split text into content-defined chunks of lines.

    Each line has a rolling hash over the hashes of the last ``window`` lines. A chunk ends after a
    line whose rolling hash is the minimum within ``min_lines - 1`` lines on both sides. Boundaries
    therefore depend only on nearby lines and are unaffected by insertions elsewhere. Chunks have at
    least ``min_lines`` lines, unless the text is shorter, and about twice as many on average.
    """

    window: int = 2
    min_lines: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.min_lines < 2:
            raise ValueError("window must be from 1 to 64, and min_lines at least 2")

    def of(self, text: Column) -> Column:
        """Return chunks that reproduce ``text`` when joined with newlines, or null for null input."""
        return F.when(
            text.isNotNull(), bind_once(F.split(text, _LINE_BREAK), self._chunks)
        )

    def _chunks(self, lines: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, end), lambda i: lines[i]), "\n"
            )

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, F.size(lines)),
                join_lines,
            )

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return bind_once(
            bind_once(bind_once(hashes, self._rolling), self._cuts), split_at
        )

    def _rolling(self, hashes: Column) -> Column:
        """Compute cyclic polynomial rolling hashes (Buzhash), rotating each line hash by its lag."""

        def hash_window(acc: Column, i: Column) -> Column:
            for lag in range(1, self.window):
                line_hash = F.coalesce(F.get(hashes, i - lag), F.lit(0))
                rotated = F.shiftleft(line_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(line_hash, 64 - lag)
                )
                acc = acc.bitwiseXOR(rotated)
            return acc

        return F.transform(hashes, hash_window)

    def _cuts(self, hashes: Column) -> Column:
        def follows_local_minimum(boundary: Column) -> Column:
            i = boundary - 1
            conditions = [
                (hashes[i] < hashes[i - step]) & (hashes[i] <= hashes[i + step])
                for step in range(1, self.min_lines)
            ]
            return reduce(operator.and_, conditions)

        candidates = index_range(self.min_lines, F.size(hashes) - self.min_lines + 1)
        return F.filter(candidates, follows_local_minimum)


def remove_repeated_chunks(
    docs: DataFrame, chunks: LineChunker = LineChunker()
) -> DataFrame:
    """Keep only the corpus's first occurrence of each chunk with two or more non-blank lines.

    Chunks are counted by fingerprint. Those that share one are then fetched and compared byte by
    byte, so hash collisions never cause a removal. Occurrences are ordered by document key, then by
    position within the document.

    Returns every row with ``text`` rewritten, ``n_removed_chunks`` and ``n_removed_chars``. Null,
    empty and single-line texts are unchanged, and a text with all its chunks removed becomes empty.
    Duplicate rows are treated as one document and get the same result.
    """
    text = F.col("text")
    texts = docs.select(document_key(), "text")
    fingerprints = F.transform(chunks.of(text), _fingerprint)
    occurrences = texts.select(
        KEY, F.posexplode(fingerprints).alias("at", "fingerprint")
    )
    candidates = filter_non_unique(
        materialize(occurrences.filter(F.col("fingerprint").isNotNull())), "fingerprint"
    )

    def select_candidates(doc_chunks: Column) -> Column:
        return F.transform(
            "places", lambda i: named_struct({"at": i, "chunk": doc_chunks[i]})
        )

    candidate_docs = with_text(_collect_positions_by_document(candidates), docs)
    candidate_chunks = candidate_docs.select(
        KEY, F.inline(bind_once(chunks.of(text), select_candidates))
    )
    # ``texts`` has the same projection as in ``with_text``, so both joins reuse one shuffle.
    removals = texts.join(
        _collect_positions_by_document(_find_duplicate_chunks(candidate_chunks)),
        KEY,
        "left",
    ).dropDuplicates([KEY])

    def rewrite_text(removal: Column) -> Column:
        text = removal["text"]
        removed_positions = removal["places"]

        def join_retained(doc_chunks: Column) -> Column:
            retained_positions = F.array_except(
                index_range(0, F.size(doc_chunks)), removed_positions
            )
            return F.array_join(
                F.transform(retained_positions, lambda i: doc_chunks[i]), "\n"
            )

        def build_result(new_text: Column) -> Column:
            counts = {
                "chunks": F.array_size(removed_positions),
                "chars": F.length(text) - F.length(new_text),
            }
            metrics = {
                f"n_removed_{unit}": F.zeroifnull(n).cast("long")
                for unit, n in counts.items()
            }
            return named_struct({"text": new_text, **metrics})

        return bind_once(
            F.when(removed_positions.isNull(), text).otherwise(
                bind_once(chunks.of(text), join_retained)
            ),
            build_result,
        )

    return join_document_results(docs, removals, rewrite_text)


def _fingerprint(chunk: Column) -> Column:
    return F.when(chunk.rlike(_TWO_LINES), F.xxhash64(chunk))


def _find_duplicate_chunks(candidate_chunks: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each byte-identical ``chunk``.

    Chunks are deduplicated within salted groups first. Only the first row of each group carries its
    content into the global pass, so even a chunk found in a third of all documents causes no skew.
    """

    def keep_if_first(*partition_cols: Column) -> Column:
        window = Window.partitionBy("chunk", *partition_cols).orderBy(KEY, "at")
        return F.when(F.row_number().over(window) == 1, F.col("chunk"))

    salt = F.pmod(F.xxhash64(KEY), task_count(candidate_chunks.sparkSession))
    is_duplicate = F.col("chunk").isNull()
    return (
        candidate_chunks.withColumn("chunk", keep_if_first(salt))
        .withColumn("chunk", keep_if_first(F.when(is_duplicate, F.col(KEY))))
        .filter(is_duplicate)
    )


def _collect_positions_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(KEY).agg(F.collect_set("at").alias("places"))
