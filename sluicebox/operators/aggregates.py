"""Deterministic, skew-tolerant implementations of order-dependent aggregations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, literal_map

# Strings are first concatenated in chunks of 2 ** CHUNK_BITS consecutive sort column values.
CHUNK_BITS = 20
# Minimum row count that justifies a separate task. A key with more rows is a hot key.
MIN_TASK_ROWS = 10_000


def first_non_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Aggregate function: return the first non-null value in ``order_by`` order."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def collect_ordered(value: ColumnLike, *order_by: ColumnLike) -> Column:
    """Aggregate function: collect values in order. The caller must bound the group size."""
    entry = F.struct(*order_by, as_column(value).alias("_value"))
    return F.sort_array(F.collect_list(entry))["_value"]


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key using sums, means and first non-null values.

    Rows with a null key are dropped.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *(F.try_sum(name).alias(name) for name in sums),
            *(F.avg(name).alias(name) for name in means),
            *(first_non_null(name, order_by).alias(name) for name in firsts),
        )
    )


def profile_daily_keys(
    df: DataFrame, keys: Sequence[str], day: str
) -> tuple[dict[date, int], set[date]]:
    """Return row counts for days with few duplicates, and days with many duplicates or a hot key.

    Only the key columns are read, and only their hashes are shuffled.
    """
    key_counts = df.dropna(subset=list(keys)).groupBy(day, F.xxhash64(*keys)).count()
    has_many_duplicates = (F.avg("count") >= 2) | (F.max("count") > MIN_TASK_ROWS)
    daily_stats = (
        key_counts.groupBy(day).agg(F.sum("count"), has_many_duplicates).collect()
    )
    sizes = {
        value: count
        for value, count, duplicated in sorted(daily_stats)
        if not duplicated
    }
    return sizes, {value for value, _, duplicated in daily_stats if duplicated}


def rollup_by_day(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    day: str,
    sizes: Mapping[date, int],
    **columns: Sequence[str],
) -> DataFrame:
    """Run :func:`rollup` and cluster the rows by the key column ``day`` in a single shuffle.

    Cumulative row counts from ``sizes`` define equal-sized partitions, so a large day spans many.
    ``repartitionByRange`` would evaluate ``df`` twice to do this. There is no map-side aggregation,
    so use the plain rollup for days where :func:`profile_daily_keys` finds many duplicates.
    """
    total_rows = sum(sizes.values())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(MIN_TASK_ROWS, math.ceil(total_rows / num_partitions))
    day_counts = {value.isoformat(): count for value, count in sizes.items()}
    day_offsets = dict(zip(day_counts, accumulate(day_counts.values(), initial=0)))

    iso_day = F.col(day).cast("string")
    offset_in_day = F.pmod(
        F.xxhash64(*keys), literal_map(day_counts, "bigint")[iso_day]
    )
    position = literal_map(day_offsets, "bigint")[iso_day] + offset_in_day
    partitioned = (
        df.dropna(subset=list(keys))
        .withColumn("_task", (position / rows_per_task).cast("int"))
        .repartitionById(math.ceil(total_rows / rows_per_task) or 1, "_task")
    )
    # Grouping by day first lets a day-partitioned write reuse the aggregation's sort order.
    group_keys = [day, *(key for key in keys if key != day), "_task"]
    return rollup(partitioned, group_keys, order_by, **columns).drop("_task")


def ordered_string_agg(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    texts: Mapping[str, ColumnLike],
    separator: str,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per key, concatenate each of ``texts`` in order and count rows matching each of ``counts``.

    The first sort column must be an integer. Its ranges split each group into chunks, which are
    sorted and concatenated in parallel. The final stage only merges those chunks, so a single task
    receives no more of a group than its output value. ``texts`` must not contain nulls.
    """
    counts = counts or {}
    chunk_id = F.shiftright(order_by[0], CHUNK_BITS).alias("_piece")
    values = F.struct(*(as_column(text).alias(name) for name, text in texts.items()))
    chunks = df.groupBy(*keys, chunk_id).agg(
        *_concat_fields(collect_ordered(values, *order_by), texts, separator),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    return chunks.groupBy(*keys).agg(
        *_concat_fields(collect_ordered(F.struct(*texts), "_piece"), texts, separator),
        *(F.sum(name).alias(name) for name in counts),
    )


def max_array_length(df: DataFrame, array: ColumnLike) -> int:
    """Return an array column's maximum length, which is the number of columns it flattens to."""
    return df.agg(F.max(F.array_size(array))).first()[0] or 0


def _concat_fields(
    structs: Column, names: Sequence[str], separator: str
) -> list[Column]:
    return [F.array_join(structs[name], separator).alias(name) for name in names]
