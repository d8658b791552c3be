"""Tests for column expressions and registered SQL functions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.functions.hashing import hash_code_sql, integer_slot, text_slot
from weirline.functions.numbers import parse_decimal, parse_integer
from weirline.functions.text import (
    ends_with_any,
    fill_template,
    split_tokens,
    utf16_length,
)
from weirline.functions.times import (
    SECOND,
    epoch_ms,
    floor_to,
    parse_log_time,
    format_time,
)
from weirline.plans.web.pages import STATIC_EXTENSIONS
from weirline.schemas import BIGINT, DOUBLE, STRING, make_schema
from weirline.sources.literals import from_records


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against ``{input: expected}`` cases."""

    def assert_expression(expression, cases, data_type=STRING):
        df = from_records(
            spark, [(value,) for value in cases], make_schema(x=data_type)
        )
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def polynomial_hash(text: str, seed: int, bits: int) -> int:
    code_units = memoryview(text.encode("utf-16-le")).cast("H")
    return (
        sum(unit * seed**power for power, unit in enumerate(reversed(code_units)))
        % 2**bits
    )


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(check):
    valid = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "٧",
        "+",
        "9223372036854775808",
        None,
    ]
    check(parse_integer(F.col("x")), valid | dict.fromkeys(invalid))
    check(
        parse_integer(F.col("x"), "int"), {"2147483647": 2**31 - 1, "2147483648": None}
    )


def test_parse_decimal_accepts_only_finite_decimal_numbers(check):
    valid = {" 36.5 ": 36.5, "-1E-2": -0.01, "+4.": 4.0, ".5": 0.5, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "38d",
        "38°C",
        "\t38",
        None,
    ]
    check(parse_decimal(F.col("x")), valid | dict.fromkeys(invalid))


def test_split_tokens_drops_only_trailing_empty_tokens(check):
    cases = {
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "  ": [],
        "a\t": ["a\t"],
        None: None,
    }
    check(split_tokens(F.col("x"), " "), cases)
    check(split_tokens(F.col("x"), "|"), {"a|b||": ["a", "b"]})


def test_utf16_length_counts_code_units(check):
    check(utf16_length(F.col("x")), {"": 0, "é冷": 2, "😀x": 3, None: None})


def test_static_extensions_require_exact_suffix_match(check):
    cases = {
        "/a.css": True,
        "/a.css?v=1": False,
        "/a.JS": False,
        "/a.json": False,
        "/ajs": False,
    }
    check(ends_with_any(F.col("x"), STATIC_EXTENSIONS), cases)


def test_fill_template_formats_doubles_as_shortest_decimal(check):
    rng = Random(1)
    values = [37.0, -18.25, 0.001, *(10 ** rng.uniform(-3, 7) for _ in range(2000))]
    cases = {value: f"<{value!r}>" for value in values} | {None: "<null>"}
    check(fill_template("<{}>", F.col("x")), cases, DOUBLE)


def test_hash_code_matches_jvm_integer_overflow(check):
    cases = {"1001": 19596512, "purchase": 1188380941, "": 0, None: None}
    for text in ("😀é", "x" * 300, "\0a"):
        cases[text] = (polynomial_hash(text, 31, 32) * 13 + 2**31) % 2**32 - 2**31
    check(F.expr(hash_code_sql("x", 13)), cases)


@pytest.mark.parametrize(("seed", "bits"), [(3421, 29), (2**31 - 1, 32), (7, 3)])
def test_slots_match_hash_of_decimal_string(check, seed, bits):
    numbers = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(10**n + offset for n in range(19) for offset in (-1, 0)),
    ]
    cases = {number: polynomial_hash(str(number), seed, bits) for number in numbers}
    check(integer_slot("x", seed, bits), cases | {None: None}, BIGINT)
    check(
        text_slot("x", seed, bits),
        {str(number): slot for number, slot in cases.items()},
    )


def test_epoch_ms_returns_null_for_out_of_range_values(check):
    check(
        epoch_ms("x", SECOND),
        {0: 0, -1: -1000, 2**63 - 1: None, -(2**63): None},
        BIGINT,
    )


def test_floor_to_rounds_pre_epoch_timestamps_down(check):
    check(floor_to(F.col("x"), 10, 3), {-8: -17, -7: -7, 2: -7, 3: 3}, BIGINT)


def test_parse_log_time_is_strict_and_uses_given_timezone(check):
    invalid = [
        "30/02/2024:00:00:00",
        "1/3/2024:00:00:00",
        "01/Mar/2024:00:00:00",
        "",
        None,
    ]
    invalid += ["01/03/2024:24:00:00", "01/03/2024:00:00:60", "01/03/2024:00:00:00\n"]
    check(
        parse_log_time(F.col("x")),
        {"29/02/2024:23:59:59": 1709251199000} | dict.fromkeys(invalid),
    )
    check(parse_log_time(F.col("x"), "Asia/Shanghai"), {"01/01/1970:08:00:01": 1000})


def test_format_time_uses_utc_regardless_of_session_timezone(check):
    check(
        format_time(F.col("x"), "yyyy-MM-dd HH:mm:ss.S"),
        {1000: "1970-01-01 00:00:01.0"},
        BIGINT,
    )


@pytest.mark.parametrize(
    "job",
    [
        "hash_code",
        "split_id",
        "avg_udaf",
        "accumulators_in_sql",
        "group_stats",
        "moving_stats",
    ],
)
def test_sql_variant_matches_expected_result(spark, awkward, job):
    assert_rows_equal(
        getattr(plans, job)(spark, awkward, sql=True),
        query_duckdb(awkward, f"FROM ${job}"),
    )


def test_registered_functions_stay_callable_with_their_parameters(spark, no_rows):
    plans.hash_code(spark, no_rows, factor=1)
    plans.split_id(spark, no_rows, position=3)
    plans.avg_udaf(spark, no_rows)
    assert_rows_equal(
        spark.sql("SELECT hash_code('a'), * FROM split_id('1001')"), [(97, "100", "1")]
    )
    mean = spark.sql("SELECT avg_temp(t) FROM VALUES (1D), (NULL), (4D) AS readings(t)")
    assert_rows_equal(mean, [(2.5,)])
