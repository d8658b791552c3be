"""Column expressions for splitting, measuring and formatting strings."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, separator: str, limit: int = -1) -> Column:
    """Split text on a literal separator, keeping empty fields."""
    return F.split(text, re.escape(separator), limit)


def split_tokens(text: Column, separator: str) -> Column:
    """Split like :func:`split_fields` on a single character, dropping trailing empty fields.

    An empty string yields one empty token; a string of only separators yields none.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    trimmed = F.rtrim(text, F.lit(separator))
    return F.when((trimmed == "") & (text != ""), F.array()).otherwise(
        split_fields(trimmed, separator)
    )


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units; characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def ends_with_any(text: Column, suffixes: Sequence[str]) -> Column:
    """Return whether the text ends with any of the suffixes (case-sensitive)."""
    return reduce(
        operator.or_, (text.endswith(suffix) for suffix in suffixes), F.lit(False)
    )


def fill_template(template: str, *values: Column) -> Column:
    """Replace each ``{}`` in the template with the next value, rendering nulls as ``null``."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [F.coalesce(value.cast("string"), F.lit("null")), F.lit(literal)]
    return F.concat(*parts)


def to_json_object(*columns: str) -> Column:
    """Serialize the columns as a compact JSON object, preserving order and omitting nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
