"""Vectorized word tokenization and hashing for batches of texts within a Spark task."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SUB_BATCH_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_table(lower_case: bool = False, separators: str = "") -> bytes:
    """Build a byte translation table that maps ASCII whitespace and ``separators`` to spaces."""
    delimiters = (string.whitespace + separators).encode()
    table = bytes.maketrans(delimiters, b" " * len(delimiters))
    return table.lower() if lower_case else table


DEFAULT_BYTE_TABLE = make_byte_table()


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` contains
    the words ``[first[t], first[t + 1])`` and starts at ``data[origins[t]]``.
    """

    def __init__(self, texts: pa.Array, table: bytes = DEFAULT_BYTE_TABLE):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that an eight-byte read at any word stays in bounds.
        padded = b" ".join([b"", *self.texts, b" " * 8]).translate(table)
        self.data = np.frombuffer(padded, np.uint8)
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        in_word = self.data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.origins = 1 + run_offsets([len(text) + 1 for text in self.texts])
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)
        self.hashes = self._hash_words()

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that fits within a single text."""
        end_text_idx = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_idx)] == end_text_idx)

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _hash_words(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = splitmix64(
            self._read(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offsets = 8 * chunk_idx + 8
        chunks = self._read(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, splitmix64(chunks ^ splitmix64(offsets)))
        return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective integer hash."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram at each position. Results are invalid where fewer than ``size`` values remain."""
    ngrams = hashes.copy()
    for offset in range(1, min(size, len(hashes))):
        ngrams *= _HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return ngrams


def find_repeats(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate hashes within each text and of their previous occurrences."""
    keys = hashes + text_idx.view(np.uint64) * _HASH_MULTIPLIER
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    # Only the few duplicated values need the slower stable sort.
    duplicate_idx = distinct(np.concatenate([order[ties], order[ties + 1]]))
    order = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[ties + 1], order[ties]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def run_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within the run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - run_offsets(counts)[run_idx]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def to_list_array(
    row_idx: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. The values must be sorted by ``row_idx``."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and values. Null lists are treated as empty."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten()


def batched_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF whose first argument is a string or binary column.

    Spark's batches are split into sub-batches of about 512 KiB of that column, so that working
    memory scales with the longest text rather than with the batch size.
    """

    def apply_in_sub_batches(*columns):
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        split_points = run_starts(run_offsets(sizes)[:-1] // _SUB_BATCH_BYTES)[1:]
        row_ranges = pairwise([0, *split_points.tolist(), len(sizes)])
        return pa.concat_arrays(
            [
                func(*(column[start:end] for column in columns))
                for start, end in row_ranges
            ]
        )

    return F.arrow_udf(apply_in_sub_batches, return_type)
