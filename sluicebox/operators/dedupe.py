"""Deduplicate rows by key.

These use aggregations rather than window functions to benefit from map-side partial aggregation:
even a hot key covering a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, named


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    null_is_key: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first.

    Rows with a null key are dropped, unless ``null_is_key`` is set to treat null as a regular key.
    ``count_as`` names an extra column holding each key's row count before deduplication.
    """
    return _deduplicate(F.min_by, df, keys, order_by, null_is_key, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    null_is_key: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row for each key. Otherwise the same as :func:`keep_first`."""
    return _deduplicate(F.max_by, df, keys, order_by, null_is_key, count_as)


def distinct_then_select(df: DataFrame, *columns: str) -> DataFrame:
    """Like ``df.distinct().select(*columns)``, but shuffle only ``columns`` and a row SHA-256."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return df.select(*columns, digest).distinct().select(*columns)


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    null_is_key: bool,
    count_as: str | None,
) -> DataFrame:
    rows = df if null_is_key else df.dropna(subset=list(keys))
    payload = F.struct(*(named(name) for name in df.columns if name not in keys))
    aggregates = {"_kept": agg_func(payload, F.struct(*order_by))}
    if count_as:
        aggregates[count_as] = F.count("*")
    deduped = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return (
        deduped.select("*", "_kept.*")
        .select(*map(named, df.columns), *aggregates)
        .drop("_kept")
    )
