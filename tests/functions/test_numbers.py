"""Tests for number parsing and formatting."""

from decimal import Decimal

import pytest

from sluicebox.functions import numbers
from tests.support.compare import assert_column_function

CASES = [
    (
        numbers.integer,
        {
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            " 1": None,
            "1.0": None,
        },
    ),
    (
        numbers.whole_number,
        {"7.00": 7, "7.5": None, "9007199254740993.0": 9007199254740993},
    ),
    (
        numbers.plain_decimal,
        {"1.50": 1.5, "1d": None, "1e3": None, "1.": None, "NaN": None},
    ),
    (numbers.number_or_zero, {None: 0.0, "n/a": 0.0, "-2": -2.0}),
    (
        numbers.money,
        {
            "R$ 1.234,56": 1234.56,
            "198.000": 198000.0,
            "2.100.000,00": 2100000.0,
            "123.56": 123.56,
            "1500.00": 150000.0,
            "1,234": 1234.0,
            "12,5": 12.5,
            "-7": 7.0,
            "1,2,3": 0.0,
            "free": 0.0,
            " ": None,
            None: None,
        },
    ),
    (
        numbers.money_is_suspect,
        {"1500.00": True, "150.00": False, "1500,00": False, None: False},
    ),
    (
        numbers.round_long_decimal,
        {
            "12.123456789": "12.123457",
            "56": "56",
            "1.500000": "1.500000",
            " 0.9999995 ": "1",
            "-0.0000004": "0",
            "-0.0000005": "-0.000001",
            "0100.0000000": "100",
            "x1.1234567": "x1.1234567",
            "9" * 50 + ".9999999": "1" + "0" * 50,
        },
    ),
]


@pytest.mark.parametrize(("rule", "cases"), CASES)
def test_number_functions(spark, rule, cases):
    assert_column_function(spark, rule, cases)


def test_rounds_doubles_by_decimal_representation(spark):
    cases = {2.675: Decimal("2.68"), -1.005: Decimal("-1.01"), float("inf"): 0, None: 0}
    assert_column_function(spark, numbers.two_decimals, cases, "double")
    percent_cases = {
        0.123: "12.30%",
        0.12345: "12.35%",
        -0.00001: "0.00%",
        None: "0.00%",
    }
    assert_column_function(spark, numbers.percent_text, percent_cases, "double")


def test_formats_doubles_without_scientific_notation(spark):
    cases = {
        1.5e10: "15000000000",
        1e-6: "0.000001",
        0.0: "0",
        -2.5: "-2.5",
        None: None,
    }
    assert_column_function(spark, numbers.decimal_text, cases, "double")


def test_micros_round_half_away_from_zero(spark):
    cases = {5_000: Decimal("0.01"), -5_000: Decimal("-0.01"), 4_999: 0, None: 0}
    assert_column_function(spark, numbers.micros_to_currency, cases, "bigint")
