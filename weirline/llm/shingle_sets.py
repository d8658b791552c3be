"""Task-local shingle set operations: MinHash signatures and brute-force matching in small groups."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from weirline.llm.words import (
    TokenizedTexts,
    make_byte_table,
    distinct,
    ngram_hashes,
    splitmix64,
    run_offsets,
    ragged_indices,
    to_struct_array,
)

_LOWER_CASE = make_byte_table(lower_case=True)
_BLOCK_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words is hashed as a single shingle.
    """
    words = TokenizedTexts(texts, _LOWER_CASE)
    ngrams = ngram_hashes(words.hashes, width)
    return [
        (
            distinct(ngrams[start : start + count - width + 1])
            if count >= width
            else ngram_hashes(words.hashes[start : start + count], count)[:1]
        )
        for start, count in zip(
            words.first[:-1].tolist(), words.counts.tolist(), strict=True
        )
    ]


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return ``shingle_sets`` as an Arrow list array."""
    sets = [shingles.view(np.int64) for shingles in shingle_sets(texts, width)]
    return pa.array(sets, pa.list_(pa.int64()))


def minhash_sketches(texts: pa.Array, width: int, tokens: int, seed: int) -> pa.Array:
    """Return the ``size``, 128-bit ``digest`` and MinHash ``signature`` of each shingle set."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=(tokens, 1), dtype=np.uint32)
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(tokens, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _BLOCK_SIZE):
            np.minimum(
                min_hashes,
                (multipliers * values[start : start + _BLOCK_SIZE]).min(axis=1),
                out=min_hashes,
            )
        return (min_hashes >> 1).astype("<u2").tobytes()

    sets = shingle_sets(texts, width)
    return to_struct_array(
        size=pa.array(map(len, sets), pa.int64()),
        digest=pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
        ),
        signature=pa.array(map(compute_signature, sets), pa.binary()),
    )


def token_matrix(signatures: pa.Array, tokens: int) -> np.ndarray:
    """Decode binary signatures into a matrix with one row of MinHash tokens per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, tokens)


def expand_nodes(
    matrix: np.ndarray, row_ids: np.ndarray, nodes: np.ndarray, fan_out: float
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (token matrix row, node) pairs into (row, child node) pairs.

    Each node samples ``fan_out`` token positions on average, based only on its hash. A row is
    assigned to one child per position, shared with the node's rows that have the same token there.
    """
    num_tokens = np.uint64(matrix.shape[1])
    child_counts = (fan_out + splitmix64(nodes) / 2.0**64).astype(np.int64)
    parent = np.repeat(np.arange(len(nodes)), child_counts)
    child_idx = np.arange(len(parent)) - run_offsets(child_counts)[parent]
    branch_hash = splitmix64(nodes[parent] + splitmix64(child_idx + 1))
    return row_ids[parent], splitmix64(
        branch_hash
        + matrix[row_ids[parent], (branch_hash % num_tokens).astype(np.intp)]
    )


def find_connected_components(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> list[list[int]]:
    """Find the connected components with at least two nodes, using breadth-first search.

    ``is_adjacent(node, others)`` returns a mask of the node's neighbours in ``others``. Pairs
    already known to be connected are skipped, so a near-duplicate cluster takes about one pass.
    """
    components, unvisited = [], np.arange(num_nodes)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for node in component:
            if not len(unvisited):
                break
            adjacent_mask = is_adjacent(node, unvisited)
            component += unvisited[adjacent_mask].tolist()
            unvisited = unvisited[~adjacent_mask]
        if len(component) > 1:
            components.append(component)
    return components


def cluster_by_signature(matrix: np.ndarray, min_matches: int) -> list[list[int]]:
    """Cluster rows by linking signatures that match in at least ``min_matches`` positions."""
    return find_connected_components(
        len(matrix),
        lambda row, others: (matrix[others] == matrix[row]).sum(axis=1) >= min_matches,
    )


def cluster_by_jaccard(sets: list[np.ndarray], min_percent: int) -> list[list[int]]:
    """Cluster non-empty sets by linking pairs with at least ``min_percent`` Jaccard similarity."""
    index = IntersectionIndex(sets)

    def is_similar(set_id: int, others: np.ndarray) -> np.ndarray:
        intersection_sizes = index.of(set_id)[others]
        union_sizes = index.sizes[set_id] + index.sizes[others] - intersection_sizes
        return 100 * intersection_sizes >= min_percent * union_sizes

    return find_connected_components(len(sets), is_similar)


class IntersectionIndex:
    """Computes exact intersection sizes at a cost that scales with how much the sets differ.

    A shingle is *common* if more than half of the sets contain it. A set's *delta* is its symmetric
    difference from the common shingles. The intersection size of two sets is the number of common
    shingles, minus those missing from each set, plus the overlap of their deltas. Only the deltas
    are indexed, and they are small for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = 2 * doc_freq > len(sets)
        common_mask = is_common[codes]
        is_missing = np.ones((len(sets), is_common.sum()), bool)
        is_missing[
            set_ids[common_mask], np.cumsum(is_common)[codes[common_mask]] - 1
        ] = False
        self._usual = is_missing.shape[1]
        self._lacking = is_missing.sum(axis=1)

        missing_rows, missing_cols = np.nonzero(is_missing)
        extra_mask = ~common_mask & (doc_freq[codes] > 1)
        delta_set_ids = np.concatenate([missing_rows, set_ids[extra_mask]])
        delta_codes = np.concatenate(
            [np.flatnonzero(is_common)[missing_cols], codes[extra_mask]]
        )
        self._quirks = _Postings(delta_set_ids, delta_codes, len(sets))
        self._sharers = _Postings(delta_codes, delta_set_ids, len(doc_freq))

    def of(self, set_id: int) -> np.ndarray:
        """Return a set's intersection size with every other set. Its own entry is undefined."""
        matching_set_ids = self._sharers.of(self._quirks.of(np.array([set_id])))
        delta_overlap = np.bincount(matching_set_ids, minlength=len(self.sizes))
        return self._usual - self._lacking[set_id] - self._lacking + delta_overlap


class _Postings:
    """Posting lists for integer keys in ``range(size)``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, size: int):
        self._values = values[np.argsort(keys)]
        self._counts = np.bincount(keys, minlength=size)
        self._starts = run_offsets(self._counts)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for ``keys``."""
        key_idx, offsets = ragged_indices(self._counts[keys])
        return self._values[self._starts[keys][key_idx] + offsets]
