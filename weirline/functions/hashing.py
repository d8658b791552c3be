"""Polynomial hashes: from ``h = 0``, ``h = h * seed + c`` for each character, modulo 2^bits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.numbers import long_array_sql

# Default seed and bit width for hashing visitor ids to slots.
SLOT_SEED = 3421
SLOT_BITS = 29

_MAX_LONG_DIGITS = 19


def text_hash_sql(text: str, seed: int, bits: int) -> str:
    """Return SQL for the unsigned hash of the string expression ``text``, by UTF-16 code unit."""
    mask = _mask(bits)
    if not 0 <= seed < 2**31:
        raise ValueError("the seed must be between 0 and 2^31 - 1")
    high_surrogate = "55296 + shiftright(c - 65536, 10)"
    low_surrogate = "56320 + (c & 1023)"
    return f"""
        aggregate(
            transform(split({text}, ''), character -> ascii(character)),
            0L,
            (h, c) -> {mask}L & if(
                c < 65536,
                h * {seed} + c,
                ({mask}L & (h * {seed} + {high_surrogate})) * {seed} + {low_surrogate}))
    """


def hash_code_sql(text: str, factor: int = 1) -> str:
    """Return SQL for Java's ``String.hashCode`` times ``factor``, wrapped to signed 32 bits."""
    if not -(2**31) <= factor < 2**31:
        raise ValueError("the factor must fit 32 bits")
    product = f"{text_hash_sql(text, seed=31, bits=32)} * {factor}"
    return f"CAST(shiftright(shiftleft({product}, 32), 32) AS INT)"


def text_slot(column: str, seed: int = SLOT_SEED, bits: int = SLOT_BITS) -> Column:
    """Return the hash slot of a string column."""
    return F.expr(text_hash_sql(f"`{column}`", seed, bits))


def integer_slot(column: str, seed: int = SLOT_SEED, bits: int = SLOT_BITS) -> Column:
    """Return the hash slot of an integer column's decimal string representation.

    Equivalent to :func:`text_slot` on that string, but several times faster. The hash is a
    weighted sum of character codes, so it can be computed from lookup tables: one lookup per
    digit pair, plus one for the sign and the ASCII ``'0'`` offset of all the digits.
    """
    mask = _mask(bits)
    value = f"CAST(`{column}` AS BIGINT)"
    weights = [pow(seed, place, mask + 1) for place in range(_MAX_LONG_DIGITS + 1)]

    def lookup_sql(table: Iterable[int], index: str) -> str:
        return f"get({long_array_sql([entry & mask for entry in table])}, int({index}))"

    def digit_pair_sql(place: int) -> str:
        ones_weight, tens_weight = weights[place : place + 2]
        table = (
            pair % 10 * ones_weight + pair // 10 * tens_weight for pair in range(100)
        )
        return lookup_sql(table, f"abs({value} div {10**place}L % 100)")

    offsets = [
        ord("0") * sum(weights[:num_digits])
        for num_digits in range(_MAX_LONG_DIGITS + 1)
    ]
    signed_offsets = (
        offset + ord("-") * weight
        for offset, weight in zip(offsets, weights, strict=True)
    )
    length = f"length(string({value}))"
    offset_term = f"if({value} < 0, {lookup_sql(signed_offsets, f'{length} - 1')}, {lookup_sql(offsets, length)})"
    pair_terms = " + ".join(
        digit_pair_sql(place) for place in range(0, _MAX_LONG_DIGITS, 2)
    )
    return F.expr(f"({pair_terms} + {offset_term}) & {mask}L")


def _mask(bits: int) -> int:
    if not 1 <= bits <= 32:
        raise ValueError("a hash has between 1 and 32 bits")
    return 2**bits - 1
