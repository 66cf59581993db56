"""Tests for column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.functions import dates, numbers, text
from tests.support import assert_rows, frame

NUMERATORS = [
    "0",
    "1",
    "-1",
    "1.005",
    "-0.015",
    "49999.9999",
    "99999999999999999999.9999",
]
DENOMINATORS = [1, -1, 3, 8, -200, 10_000_000]


def assert_function_results(spark, function, data_type, cases):
    df = frame(spark, [(value,) for value in cases], f"value {data_type}")
    assert_rows(df.select("value", function("value")), cases.items())


@pytest.mark.parametrize("places", [0, 2, 9])
def test_divide_and_round_uses_exact_quotient(spark, places):
    def divide_half_up(numerator, denominator):
        quotient = Fraction(numerator) / denominator
        unscaled = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
        return Fraction(unscaled if quotient > 0 else -unscaled, 10**places)

    pairs = [(Decimal(a), b) for a in NUMERATORS for b in DENOMINATORS]
    df = frame(spark, [*pairs, (Decimal(1), 0), (None, 1)], "a decimal(38,4), b bigint")
    expected = [(a, b, divide_half_up(a, b)) for a, b in pairs] + [
        (1, 0, None),
        (None, 1, None),
    ]
    assert_rows(df.select("*", numbers.divide_and_round("a", "b", places)), expected)


def test_divide_and_ceil_uses_exact_quotient(spark):
    pairs = [(Decimal(a), b) for a in NUMERATORS[:-1] for b in DENOMINATORS]
    df = frame(spark, [*pairs, (Decimal(1), 0)], "a decimal(38,4), b bigint")
    expected = [(a, b, math.ceil(Fraction(a) / b)) for a, b in pairs] + [(1, 0, None)]
    assert_rows(df.select("*", numbers.divide_and_ceil("a", "b")), expected)


def test_zero_digits_are_removed_from_integer_part(spark):
    cases = {
        Decimal("30500.75"): 35,
        Decimal("-105.9"): -15,
        Decimal("-0.5"): 0,
        None: None,
    }
    assert_function_results(spark, numbers.without_zero_digits, "decimal(10,2)", cases)


def test_only_the_first_character_is_capitalised(spark):
    cases = {
        "eL-BA": "El-ba",
        "ann LEE": "Ann lee",
        " Bo": " bo",
        "ßA": "SSa",
        "𐐨𐐀": "𐐀𐐨",
    }
    assert_function_results(
        spark, text.capitalised, "string", {**cases, "": "", None: None}
    )


def test_parent_path_is_null_for_root_and_malformed_paths(spark):
    cases = {"/1/3/": "/1/", "/12/": "/", "1/": "", "//é/": "//"}
    no_parent_cases = dict.fromkeys(["/", "", "/1", "/1//", "/1/\n", None])
    assert_function_results(spark, text.parent_path, "string", cases | no_parent_cases)


def test_starts_with_treats_regex_metacharacters_literally(spark):
    cases = {"A.(b) c": True, "ax(b) c": False, None: False}
    assert_function_results(
        spark, lambda value: text.starts_with(value, "a.(B) "), "string", cases
    )


def test_date_formats_match_between_column_api_and_sql(spark):
    dates.register_date_formats(spark)
    rows = [(datetime(2019, 7, 4, 23, 59, 59, 999_999), date(987, 1, 2)), (None, None)]
    df = frame(spark, rows, "at timestamp_ntz, day date")
    expected = [("07/04/2019", "09870102"), (None, None)]
    assert_rows(
        df.select(dates.format_date_us("at"), dates.format_date_compact("day")),
        expected,
    )
    assert_rows(
        df.selectExpr("format_date_us(at)", "format_date_compact(day)"), expected
    )
