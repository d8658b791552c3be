"""Parse raw lines into typed columns.

Parsers never drop rows: each keeps its input, adds the parsed columns and flags whether the row is
valid in ``IS_VALID``.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.numbers import parse_as
from weirline.functions.text import split_fields
from weirline.functions.times import SECOND, epoch_ms, parse_log_time
from weirline.operators.columns import with_computed
from weirline.schemas import BIGINT, DOUBLE, INT, STRING, make_schema

IS_VALID = "is_valid"
REJECTED_LINES_SCHEMA = make_schema(seq=BIGINT, line=STRING)

# Patterns for the common values of each type. Any value that matches is valid.
_FAST_PATH_FIELD_PATTERNS = {
    STRING: "[^,]*+",
    INT: r"\d{1,9}+",
    BIGINT: r"\d{1,18}+",
    DOUBLE: r"-?\d{1,18}+(?:\.\d++)?",
}
_FAST_PATH_SECONDS_PATTERN = r"\d{1,11}+"
# Index of each request field in a space-delimited access log line.
_LOG_FIELD_INDEXES = {"ip": 0, "user_id": 1, "ts": 3, "http_method": 5, "url": 6}


def parse_delimited(
    lines_df: DataFrame, schema: StructType, seconds: str | None = None
) -> DataFrame:
    """Split ``line`` on commas into the schema's fields, without quote handling or trimming.

    A line is valid if every field is present and parses as its type. Extra fields are ignored. A
    fast-path regex validates nearly all lines; only the rest are checked field by field. The field
    named by ``seconds``, if any, must also be an epoch-seconds timestamp in the years 1 to 9999.
    """
    line = F.col("line")
    fields = split_fields(line, ",", len(schema) + 1)
    parsed_cols = {
        f.name: parse_as(F.get(fields, i), f.dataType) for i, f in enumerate(schema)
    }
    patterns = {
        field.name: _FAST_PATH_FIELD_PATTERNS.get(field.dataType) for field in schema
    }
    if seconds:
        parsed_cols[seconds], patterns[seconds] = (
            epoch_ms(parsed_cols[seconds], SECOND),
            _FAST_PATH_SECONDS_PATTERN,
        )
    is_valid = reduce(
        operator.and_, (value.isNotNull() for value in parsed_cols.values())
    )
    if all(patterns.values()):
        fast_path_pattern = ",".join(patterns.values())
        is_valid = F.when(
            line.rlike(rf"\A{fast_path_pattern}(?:,|\z)"), True
        ).otherwise(is_valid)
    field_cols = {
        field.name: F.when(
            F.col(IS_VALID), F.get("_fields", position).try_cast(field.dataType)
        )
        for position, field in enumerate(schema)
    }
    validated_df = with_computed(lines_df, {IS_VALID: is_valid})
    return with_computed(validated_df.withColumn("_fields", fields), field_cols).drop(
        "_fields"
    )


def parse_access_log(lines_df: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Split ``ip user - dd/MM/yyyy:HH:mm:ss zone method url`` lines on single spaces.

    ``ts`` is the timestamp in epoch milliseconds, parsed in ``timezone``; the zone in the line is
    ignored. A line is valid if it has a valid timestamp and a non-empty URL.
    """
    limit = max(_LOG_FIELD_INDEXES.values()) + 2
    lines_df = lines_df.withColumn("_fields", split_fields(F.col("line"), " ", limit))
    field_cols = {
        name: F.get("_fields", position)
        for name, position in _LOG_FIELD_INDEXES.items()
    }
    field_cols["ts"] = parse_log_time(field_cols["ts"], timezone)
    is_valid = F.expr("ts IS NOT NULL AND url IS NOT NULL AND url != ''")
    return (
        with_computed(lines_df, field_cols)
        .withColumn(IS_VALID, is_valid)
        .drop("_fields")
    )


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the validity flag and the raw line."""
    return parsed_df.filter(IS_VALID).drop(IS_VALID, "line")


def rejected(
    parsed_df: DataFrame, output_schema: StructType = REJECTED_LINES_SCHEMA
) -> DataFrame:
    """Return the raw input of the invalid rows, for quarantining."""
    return parsed_df.filter(f"NOT {IS_VALID}").select(*output_schema.names)


def count_keeping_invalid(
    parsed_df: DataFrame, condition: Column, keys: Mapping[str, Column], count_col: str
) -> DataFrame:
    """Count valid rows matching ``condition`` by ``keys``, keeping invalid lines in the result.

    The result is small enough to cache and works with :func:`filter_valid` and :func:`rejected`,
    so a job that quarantines invalid lines reads and parses its input only once.
    """
    is_valid = F.col(IS_VALID)
    rejected_cols = (
        F.when(~is_valid, F.col(name)).alias(name)
        for name in REJECTED_LINES_SCHEMA.names
    )
    key_cols = (column.alias(name) for name, column in keys.items())
    grouped = parsed_df.filter(~is_valid | condition).groupBy(
        IS_VALID, *rejected_cols, *key_cols
    )
    return grouped.agg(F.count("*").alias(count_col))


def fail_on_invalid(
    parsed_df: DataFrame, error_schema: StructType = REJECTED_LINES_SCHEMA
) -> DataFrame:
    """Strict mode: fail the job on the first invalid row and include it in the error message."""
    row_json = f"to_json(struct({', '.join(error_schema.names)}))"
    assertion_sql = (
        f"if({IS_VALID}, true, raise_error(concat('invalid input: ', {row_json})))"
    )
    return parsed_df.withColumn(IS_VALID, F.expr(assertion_sql))
