"""Split date ranges into the days and windows used to fetch source data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def find_missing_days(
    df: DataFrame, keys: list[str], day: str, start: date, end: date
) -> DataFrame:
    """For each key in ``df``, return the dates from ``start`` through ``end`` that have no rows."""
    day_in_range = F.when(F.col(day).between(start, end), F.col(day)).alias(day)
    # Each collected set is bounded by the number of days in the range.
    seen = (
        df.select(*keys, day_in_range)
        .distinct()
        .groupBy(*keys)
        .agg(F.collect_set(day).alias(day))
    )
    calendar = F.sequence(F.lit(start), F.lit(max(start, end)))
    missing = seen.select(*keys, F.explode(F.array_except(calendar, day)).alias(day))
    return missing.filter(F.col(day) <= end)


def day_windows(spark: SparkSession, start: date, end: date, days: int) -> DataFrame:
    """Build tumbling windows of ``days`` days from ``start``, truncating the last at ``end``."""
    offsets = spark.range(0, (end - start).days + 1, days, numPartitions=1)
    window_start = F.date_add(F.lit(start), F.col("id").cast("int"))
    window_end = F.least(F.date_add(window_start, days - 1), F.lit(end))
    return offsets.select(
        window_start.alias("window_start"), window_end.alias("window_end")
    )


def day_window_start(day: ColumnLike, start: date, end: date, days: int) -> Column:
    """Return the start of the :func:`day_windows` window for ``day``, or null if out of range."""
    offset_in_window = F.datediff(day, F.lit(start)) % days
    return F.when(as_column(day).between(start, end), F.date_sub(day, offset_in_window))


def month_windows(df: DataFrame, start_col: str, end: date, months: int) -> DataFrame:
    """Explode each row into consecutive windows from its ``start_col`` date through ``end``.

    A window ends ``months`` calendar months after its own start, and the next starts a day later.
    Adds ``window_no`` (1-based), ``window_start`` and ``window_end``.
    """
    started = df.filter(F.col(start_col) <= end)
    max_index = (F.months_between(F.lit(end), start_col) / months).cast("int")

    def append_next_start(acc: Column, _: Column) -> Column:
        next_start = F.date_add(F.add_months(F.element_at(acc, -1), months), 1)
        return F.array_append(acc, next_start)

    starts = F.aggregate(
        F.sequence(F.lit(0), max_index), F.array(start_col), append_next_start
    )
    windows = started.select(
        "*", F.posexplode(starts).alias("window_no", "window_start")
    )
    return windows.filter(F.col("window_start") <= end).withColumns(
        {
            "window_no": F.col("window_no") + 1,
            "window_end": F.least(F.add_months("window_start", months), F.lit(end)),
        }
    )
