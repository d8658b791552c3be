"""Sliding-window SimHash fingerprints and multi-index Hamming search, as Spark expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import prevent_inlining, named_struct

# Bit-sliced counters: operands still to be summed, keyed by their power of two. Bit b of each
# belongs to the counter for fingerprint bit b, so one bitwise operation updates all 64 counters.
_BitCounts = dict[int, list[Column]]


def window_fingerprints(
    df: DataFrame, owner: Column, features: Column, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Compute the SimHash of windows over the hash array ``features``, at multiples of ``stride``.

    Returns ``owner``, ``start``, ``size`` and ``fingerprint``, in which a bit is set if it is set
    in more than half of the window's features. Each window size reuses the bit counts of the next
    smaller one. Counting is unrolled into plain bitwise expressions, which support Spark codegen,
    whereas a loop written with ``aggregate`` would be interpreted.
    """
    hashes, start = F.col("hashes"), F.col("start")
    starts = F.sequence(F.lit(0), F.size(hashes) - min(sizes), F.lit(stride))
    windows = (
        df.select(owner.alias("owner"), prevent_inlining(features).alias("hashes"))
        .filter(F.size(hashes) >= min(sizes))
        .withColumn("start", F.explode(starts))
    )
    passthrough_cols = list(windows.columns)
    counts: _BitCounts = {0: []}
    for prev_size, size in pairwise([0, *sorted(sizes)]):
        counts[0] += [
            F.coalesce(F.get(hashes, start + i), F.lit(0))
            for i in range(prev_size, size)
        ]
        while any(len(operands) > 1 for operands in counts.values()):
            windows, counts = _project_bit_counts(
                windows, passthrough_cols, _carry_save_add(counts)
            )
        windows = windows.withColumn(
            f"of_{size}", _bits_above_threshold(counts, size // 2)
        )
        passthrough_cols.append(f"of_{size}")

    def build_window_struct(size: int) -> Column:
        fields = {"owner": F.col("owner"), "start": start, "size": F.lit(size)}
        return named_struct(
            {**fields, "fingerprint": F.col(f"of_{size}"), "length": F.size(hashes)}
        )

    fingerprints = windows.select(F.inline(F.array(*map(build_window_struct, sizes))))
    return fingerprints.filter(start + F.col("size") <= F.col("length")).drop("length")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


@dataclass(frozen=True)
class HammingBlocks:
    """Generates join keys that match all fingerprint pairs within Hamming distance ``radius``.

    A fingerprint is split into ``blocks`` blocks. Two fingerprints within the radius differ in at
    most ``radius // blocks`` bits of some block. One side of the join is *widened* (multi-probe):
    it enumerates every value within that distance of each block, so the other side needs only one
    key per block. Fewer blocks mean a larger widened side but fewer false positives.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "radius must not be negative, and blocks must be from 2 to 64"
            )

    @property
    def widening(self) -> int:
        """The number of join keys per block on the widened side."""
        return len(self._flips())

    def with_keys(
        self, df: DataFrame, fingerprint: Column, namespace: Column, widened: bool
    ) -> DataFrame:
        """Explode to one row per join key, as ``block``. Widen exactly one side of the join.

        Keys only match within the same ``namespace``, a small integer.
        """
        df = df.withColumn(
            "block", F.explode(F.array(*self._keys(fingerprint, namespace)))
        )
        if not widened:
            return df
        df = df.withColumn("flip", F.explode(F.lit(self._flips())))
        return df.withColumn("block", F.col("block").bitwiseXOR(F.col("flip"))).drop(
            "flip"
        )

    @property
    def _widest(self) -> int:
        return -(-64 // self.blocks)

    def _keys(self, fingerprint: Column, namespace: Column) -> list[Column]:
        bounds = pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        prefix = F.shiftleft(
            namespace.cast("long"), self._widest + (self.blocks - 1).bit_length()
        )
        return [
            F.shiftrightunsigned(fingerprint, low)
            .bitwiseAND((1 << high - low) - 1)
            .bitwiseOR(prefix.bitwiseOR(block << self._widest))
            for block, (low, high) in enumerate(bounds)
        ]

    def _flips(self) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for num_flips in range(self.radius // self.blocks + 1)
            for bits in combinations(range(self._widest), num_flips)
        ]


def _carry_save_add(counts: _BitCounts) -> _BitCounts:
    """Apply one layer of carry-save adders, reducing every three operands to a sum and a carry.

    A pair goes through a half adder only when no further carry can reach its position.
    """
    reduced: _BitCounts = defaultdict(list)
    min_pending_power = min(
        power for power, operands in counts.items() if len(operands) > 1
    )
    for power, operands in sorted(counts.items()):
        for i in range(0, len(operands), 3):
            group = operands[i : i + 3]
            if len(group) < 3 and (power, len(operands)) != (min_pending_power, 2):
                reduced[power] += group
                continue
            total = group[0].bitwiseXOR(group[1])
            carry = group[0].bitwiseAND(group[1])
            for third in group[2:]:
                total, carry = total.bitwiseXOR(third), carry.bitwiseOR(
                    total.bitwiseAND(third)
                )
            reduced[power].append(total)
            reduced[power + 1].append(carry)
    return reduced


def _project_bit_counts(
    df: DataFrame, passthrough_cols: list[str], counts: _BitCounts
) -> tuple[DataFrame, _BitCounts]:
    """Project the operands as named columns so the next layer does not duplicate expressions."""
    names = {
        power: [f"n_{power}_{i}" for i in range(len(counts[power]))] for power in counts
    }
    columns = [
        operand.alias(name)
        for power in counts
        for operand, name in zip(counts[power], names[power], strict=True)
    ]
    column_refs = {power: [F.col(name) for name in names[power]] for power in counts}
    return df.select(*passthrough_cols, *columns), column_refs


def _bits_above_threshold(counts: _BitCounts, threshold: int) -> Column:
    """Return a mask of the bits whose fully reduced count exceeds ``threshold``.

    Counts are compared starting from the least significant digit.
    """
    mask = F.lit(0).cast("long")
    for power, (digit,) in sorted(counts.items()):
        mask = (
            digit.bitwiseAND(mask) if threshold >> power & 1 else digit.bitwiseOR(mask)
        )
    return mask
