"""Lookups and joins that tolerate skewed join keys.

Broadcast hints are never applied to inputs that grow with the data. Spark broadcasts a materialized
table if it is small enough, and otherwise uses a sort-merge join and splits skewed partitions. It
cannot split them when the other side is an aggregation's direct output; use :func:`salted_join`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, fill_null

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000


def lookup_join(
    df: DataFrame,
    key: ColumnLike,
    dimension: DataFrame,
    dimension_key: ColumnLike,
    columns: Mapping[str, ColumnLike],
    null_safe: bool = False,
) -> DataFrame:
    """Left join ``dimension`` on ``key`` to add ``columns``, which are null for unmatched rows.

    A null key matches nothing, unless ``null_safe`` lets it match the dimension's null key.
    """
    projection = (as_column(value).alias(name) for name, value in columns.items())
    lookup = dimension.select(
        as_column(dimension_key).alias("_lookup_key"), *projection
    )
    left_key = as_column(key)
    right_key = F.col("_lookup_key")
    condition = left_key.eqNullSafe(right_key) if null_safe else left_key == right_key
    return df.join(lookup, condition, "left").drop("_lookup_key")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join with salting to spread the left side's hot keys, including null, across tasks.

    The left side is read twice, so it should be materialized. Its hot keys are salted with a hash
    of ``salt_by``, which is deterministic across task retries, and only right rows with those keys
    are replicated. The broadcast table holds at most MAX_HOT_KEYS pairs of integers; any key beyond
    that limit has at most 1 / MAX_HOT_KEYS of the rows and is joined unsalted. The result is always
    the same as a regular join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched right rows: {how!r}")
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    salts_per_key = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)
    ).cast("int")
    hot_keys = F.broadcast(
        left.groupBy(key_hash)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", salts_per_key.alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: ColumnLike) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_key_hash", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salt_count = fill_null("_salts", 1)
    salted_left = with_salt(left, F.pmod(F.hash(*salt_by), salt_count))
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
