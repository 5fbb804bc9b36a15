"""Assertion helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_equal = len(left) == len(right) and all(map(_values_equal, left, right))
        assert (
            is_equal
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; first difference:\n{left!r}\n{right!r}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    )[:3]


def assert_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [
        row[0] for row in collect_rows(input_df.select(function(F.col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _sort_key(row: tuple) -> list[str]:
    def normalize(value: object) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.6g}"
        return repr(
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        )

    return [normalize(value) for value in row]
