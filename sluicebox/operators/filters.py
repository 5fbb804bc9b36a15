"""Filter predicates for source extraction rules. All support Parquet predicate pushdown."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column


def has_id(id_column: ColumnLike) -> Column:
    """Check whether a numeric ID is present. Sources send 0 for a missing ID."""
    return as_column(id_column) != 0


def on_or_after_or_null(day: ColumnLike, cutoff: date) -> Column:
    """Check whether ``day`` is on or after ``cutoff``. Null (unparseable) dates also pass."""
    day = as_column(day)
    return day.isNull() | (day >= cutoff)


def within_days(timestamp: ColumnLike, first: date, last: date) -> Column:
    """Check whether a timestamp's UTC date is between ``first`` and ``last``, inclusive."""
    start, end = (
        datetime.combine(day, time(), UTC) for day in (first, last + timedelta(1))
    )
    timestamp = as_column(timestamp)
    return (timestamp >= start) & (timestamp < end)


def within_last_months(
    timestamp: ColumnLike, months: int, today: date, zone: str = "Z"
) -> Column:
    """Check whether a timestamp is after ``zone`` midnight, ``months`` months before ``today``."""
    first_day = F.add_months(F.lit(today), -months).cast("string")
    return as_column(timestamp) > F.concat(first_day, F.lit(f"T00:00:00{zone}")).cast(
        "timestamp"
    )
