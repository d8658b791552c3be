"""Decode and validate JSON message payloads against a declared schema.

Spark's JSON parser is lenient: it accepts single quotes, ignores trailing content and coerces any
value to a string. Here a payload must be exactly one valid JSON object, and each schema field must
be null, missing or of its declared type. For duplicate keys, the last value is used.

Nearly all payloads are *plain*: they contain only schema fields with simple values. These take a
fast path that validates them with one regex; the rest go through slower, full validation. Large or
nested slow-path payloads are first shrunk in Python, because valid JSON can exceed parser limits.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from weirline.operators.columns import with_computed
from weirline.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    make_schema,
)
from weirline.sources.large_json import MAX_SAFE_LENGTH, shrink_payload
from weirline.sources.parsing import IS_VALID

POSITION_COLUMNS = ("partition_no", "msg_offset")
MESSAGES_SCHEMA = make_schema(
    partition_no=BIGINT, msg_offset=BIGINT, append_time=TIMESTAMP, payload=STRING
)
VERDICT = "verdict"

_IS_PLAIN = "_is_plain"
_IS_OBJECT = "_is_object"
_HAS_VALID_TYPES = "_is_typed"
_UNUSUAL = "_unusual"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


@dataclass(frozen=True)
class _JsonFieldType:
    """A type's fast-path regex and SQL type check, templated on ``kind`` and ``value``."""

    ordinary: str
    fits: str


_JSON_FIELD_TYPES = {
    STRING: _JsonFieldType(r'"[^"\\\x00-\x1f]*+"', "{kind} = 'STRING'"),
    BOOLEAN: _JsonFieldType("true|false", "{kind} = 'BOOLEAN'"),
    INT: _JsonFieldType(r"-?(?:0|[1-9]\d{0,8}+)", "{kind} = 'BIGINT'"),
    BIGINT: _JsonFieldType(r"-?(?:0|[1-9]\d{0,17}+)", "{kind} = 'BIGINT'"),
    DOUBLE: _JsonFieldType(
        r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,20}+)?",
        "{kind} NOT IN ('STRING', 'BOOLEAN') AND abs({value}) < double('inf')",
    ),
}


def decode(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``payload`` into one column per schema field and add ``IS_VALID``.

    Unknown fields are ignored. Only invalid messages keep their raw payload; their fields are null.
    """
    is_valid = f"{_IS_OBJECT} AND {_HAS_VALID_TYPES}"
    field_exprs = (
        f"if({is_valid}, `{name}`, NULL) AS `{name}`" for name in schema.names
    )
    passthrough_cols = (f"`{name}`" for name in df.columns if name != "payload")
    return _parse_and_check_payloads(df, schema).selectExpr(
        *passthrough_cols,
        f"if({is_valid}, NULL, payload) AS payload",
        f"{is_valid} AS {IS_VALID}",
        *field_exprs,
    )


def validate_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``VERDICT``: the first match among 'malformed', 'unknown_member', 'wrong_type', 'ok'."""
    field_names_sql = ", ".join(f"'{name}'" for name in schema.names)
    verdict_sql = f"""
        CASE
            WHEN {_IS_PLAIN} THEN 'ok'
            WHEN NOT {_IS_OBJECT} THEN 'malformed'
            WHEN size(array_except(json_object_keys({_UNUSUAL}), array({field_names_sql}))) > 0
                THEN 'unknown_member'
            WHEN NOT {_HAS_VALID_TYPES} THEN 'wrong_type'
            ELSE 'ok'
        END
    """
    return _parse_and_check_payloads(df, schema).select(
        *df.columns, F.expr(verdict_sql).alias(VERDICT)
    )


def _parse_and_check_payloads(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each payload once, adding its fields and validation flags as columns."""
    payload = F.col("payload")
    is_plain = F.col(_IS_PLAIN)
    matches_fast_path = payload.rlike(_plain_pattern(schema)).eqNullSafe(True)
    slow_path_payload = F.when(
        ~is_plain
        & payload.rlike(rf"(?s)\A{_WHITESPACE_PATTERN}\{{.*\}}{_WHITESPACE_PATTERN}\z"),
        payload,
    )
    needs_shrinking = (
        F.length(slow_path_payload) > MAX_SAFE_LENGTH
    ) | slow_path_payload.rlike(r"\{[^{]*+\{")
    safe_payload = F.coalesce(
        _make_shrink_udf(schema)(F.when(needs_shrinking, payload)),
        F.when(~needs_shrinking, payload),
    )
    result_df = with_computed(
        with_computed(df, {_IS_PLAIN: matches_fast_path}), {_UNUSUAL: safe_payload}
    )
    parsed_cols = {
        "_plain": F.from_json(F.when(is_plain, payload), schema),
        "_sealed": F.when(F.col(_UNUSUAL).isNotNull(), _parse_with_sentinels(schema)),
    }
    document = "get(_sealed.items, 1)"
    is_object = f"""
        {_IS_PLAIN} OR array_size(_sealed.items) <=> 3
            AND _sealed.error IS NULL AND {document} IS NOT NULL
            AND get(_sealed.items, 0)._seal <=> string(xxhash64(payload))
            AND get(_sealed.items, 2)._seal <=> string(xxhash64(payload))
    """
    variants = {name: f"{document}.`{name}`" for name in schema.names}
    field_cols = {
        field.name: _extract_typed_value(field, variants[field.name])
        for field in schema
    }
    has_valid_types = " AND ".join(
        f"(`{name}` IS NOT NULL OR {variant} IS NULL OR is_variant_null({variant}))"
        for name, variant in variants.items()
    )
    result_df = with_computed(
        result_df.withColumns(parsed_cols),
        {_IS_OBJECT: F.expr(is_object), **field_cols},
    )
    return with_computed(result_df, {_HAS_VALID_TYPES: F.expr(has_valid_types)})


def _make_shrink_udf(schema: StructType) -> Callable[[Column], Column]:
    def shrink(payloads: pa.Array) -> pa.Array:
        shrunk = [
            shrink_payload(payload, schema.names)
            for payload in payloads.drop_null().to_pylist()
        ]
        return pc.replace_with_mask(
            payloads, payloads.is_valid(), pa.array(shrunk, payloads.type)
        )

    return F.arrow_udf(shrink, STRING)


def _plain_pattern(schema: StructType) -> str:
    field_patterns = (
        rf'"{re.escape(field.name)}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_get_json_field_type(field).ordinary}|null)'
        for field in schema
    )
    any_field_pattern = (
        f"{_WHITESPACE_PATTERN}(?:{'|'.join(field_patterns)}){_WHITESPACE_PATTERN}"
    )
    return (
        rf"\A\{{{any_field_pattern}(?:,{any_field_pattern}){{0,{len(schema) - 1}}}\}}\z"
    )


def _parse_with_sentinels(schema: StructType) -> Column:
    """Parse the payload as an array item between two sentinels, reading its fields as variants.

    Both sentinels contain the payload's hash, which the payload cannot forge, so they keep their
    positions only if it is a single, complete value. Variants preserve the original JSON type.
    """
    sentinel = """concat('{"_seal":"', xxhash64(payload), '"}')"""
    wrapped = F.expr(
        f"""concat('{{"items":[', {sentinel}, ',', {_UNUSUAL}, ',', {sentinel}, ']}}')"""
    )
    fields_ddl = ", ".join(f"`{name}` VARIANT" for name in schema.names)
    wrapper_schema = f"items ARRAY<STRUCT<_seal STRING, {fields_ddl}>>, error STRING"
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _extract_typed_value(field: StructField, variant: str) -> Column:
    """Return the field's value if its JSON type matches the declared type, otherwise null."""
    value = f"try_cast({variant} AS {field.dataType.simpleString()})"
    type_matches = _get_json_field_type(field).fits.format(
        kind=f"schema_of_variant({variant})", value=value
    )
    return F.expr(
        f"CASE WHEN {_IS_PLAIN} THEN _plain.`{field.name}` WHEN {type_matches} THEN {value} END"
    )


def _get_json_field_type(field: StructField) -> _JsonFieldType:
    if field.dataType not in _JSON_FIELD_TYPES:
        raise ValueError(f"member {field.name} has an unsupported type")
    return _JSON_FIELD_TYPES[field.dataType]
