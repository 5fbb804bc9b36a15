"""Tests for type inference and casting of string values."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from sluicebox.functions.patterns import read_as, value_pattern
from tests.support.compare import assert_column_function
from tests.support.plain import try_make_datetime

EXAMPLES = {
    "integer": ["123", "-0", str(2**63 - 1), str(-(2**63))],
    "numeric": ["123.4567890", "-" + "1" * 31 + ".1234567"],
    "float": ["1.5", "1.5e10", str(2**63), "1" * 32 + ".1234567", "1.123456"],
    "boolean": ["true", "FALSE"],
    "time": ["14:30:45", "9:05:00.25"],
    "timestamp": [
        "12/25/2023 14:30:45",
        "2023-12-25T14:30",
        "2023-99-99 9:99:99.1 -03:00",
    ],
    "date": ["2023-12-25", "25/12/2023", "12/25/2023", "1/2/1900"],
    "string": [
        "",
        "14:30",
        "24:00:00",
        "-03:00",
        "Sul/Norte",
        "monday",
        "3/1",
        "1,5",
        "+1",
        "١٢",
    ],
}


def test_detects_value_patterns(spark):
    assert_column_function(
        spark,
        value_pattern,
        {text: pattern for pattern, samples in EXAMPLES.items() for text in samples},
    )


def test_date_pattern_matches_only_valid_calendar_dates(spark):
    cases = {}
    for year in (1899, 1900, 1904, 2000, 2023, 2024, 2100, 2101):
        for month in range(14):
            for day in (0, 1, 13, 28, 29, 30, 31, 32):
                year_in_range = 1900 <= year <= 2100
                date_in_either_order = try_make_datetime(
                    year, month, day
                ) or try_make_datetime(year, day, month)
                cases[f"{year}-{month:02}-{day:02}"] = bool(
                    year_in_range and try_make_datetime(year, month, day)
                )
                cases[f"{day}/{month}/{year}"] = bool(
                    year_in_range and date_in_either_order
                )
    assert_column_function(spark, lambda column: value_pattern(column) == "date", cases)


@pytest.mark.parametrize(
    ("type_name", "text", "value"),
    [
        ("INT64", "-5", -5),
        ("NUMERIC", "0.123456789", Decimal("0.123456789")),
        ("FLOAT64", "1e3", 1000.0),
        ("BOOLEAN", "False", False),
        ("TIME", "9:05:00", "9:05:00"),
        ("DATE", "2024-02-29", date(2024, 2, 29)),
    ],
)
def test_casts_valid_values_and_returns_null_for_invalid(spark, type_name, text, value):
    assert_column_function(
        spark,
        partial(read_as, type_name=type_name),
        {text: value, "y": None, None: None},
    )
