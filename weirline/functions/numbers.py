"""Strict numeric parsing and constant lookup tables.

Spark's casts are lenient: they accept padded integers, ``NaN``, hexadecimal and suffixed doubles.
These parsers return null for anything but plain decimal notation, and never raise.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def long_array_sql(values: Sequence[int | None]) -> str:
    """Return SQL for a constant array. A single JSON literal keeps planning cheap at any length."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<BIGINT>')"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed ASCII digits; return null if invalid or outside ``data_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Strings are returned unchanged."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    return text.try_cast(data_type)
