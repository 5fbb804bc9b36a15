"""Data quality profiling for tables of string columns, per group and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.base import named, fill_null
from sluicebox.functions.numbers import finite_or_null, floating, percent
from sluicebox.functions.text import is_filled, trim_cell
from sluicebox.operators.columns import unpivot_to_cells
from sluicebox.operators.ranking import add_running_aggregates, top_n_per_key
from sluicebox.storage import checkpoint, materialize

# Minimum fill rates, in percent, for the 'good' and 'warn' bands.
GOOD_FILL_PERCENT = 90
WARN_FILL_PERCENT = 70
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def cell_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each ``cell`` value, including null, per group and column."""
    cells = unpivot_to_cells(df, columns, by)
    return cells.groupBy(*by, "column_name", "cell").agg(F.count("*").alias("rows"))


def column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute fill rate, band and rank, exact distinct and duplicate counts, and an empty flag."""
    has_value = F.col("cell").isNotNull()
    counts = cell_counts(df, columns, by)
    totals = counts.groupBy(*by, "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(has_value, F.col("rows")).otherwise(0)).alias("filled"),
        F.count("cell").alias("distinct_values"),
        F.bool_and(~is_filled("cell")).alias("is_empty"),
    )
    non_null_count = F.col("filled")
    row_count = F.col("rows")
    band = (
        F.when(non_null_count * 100 >= row_count * GOOD_FILL_PERCENT, "good")
        .when(non_null_count * 100 >= row_count * WARN_FILL_PERCENT, "warn")
        .otherwise("poor")
    )
    rank_window = Window.partitionBy(*by).orderBy(non_null_count.desc(), "column_name")
    return totals.select(
        *by,
        "column_name",
        "filled",
        percent(non_null_count, row_count).alias("fill_percent"),
        band.alias("band"),
        F.row_number().over(rank_window).alias("place"),
        "distinct_values",
        (row_count - F.col("distinct_values")).alias("duplicates"),
        "is_empty",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], n: int
) -> DataFrame:
    """Return each column's ``n`` most frequent values, with ``place``, ``rows`` and ``share``.

    Nulls are not ranked, but count toward the denominator of ``share``.
    """
    counts = cell_counts(df, columns, by).dropna(subset="cell")
    top_values = top_n_per_key(
        counts, [*by, "column_name"], [F.desc("rows"), "cell"], n, "place"
    )
    with_totals = top_values.join(df.groupBy(*by).count(), list(by))
    return with_totals.withColumn("share", percent("rows", "count")).drop("count")


def numeric_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the count, share, mean, exact median, min, max and sum of finite numeric values."""
    keys = [*by, "column_name"]
    cells = unpivot_to_cells(df, columns, by).withColumn("cell", trim_cell("cell"))
    parsed = cells.withColumn("number", floating("cell"))
    histogram = checkpoint(
        parsed.groupBy(*keys, finite_or_null("number").alias("number")).count()
    )
    weight = F.when(F.col("number").isNotNull(), F.col("count"))
    totals = materialize(
        histogram.groupBy(*keys).agg(
            F.sum("count").alias("rows"),
            fill_null(F.sum(weight), 0).alias("numbers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.sum(F.col("number") * weight).alias("total"),
        )
    )
    medians = _medians(histogram.dropna(subset="number"), totals, keys)
    return totals.join(medians, keys, "left").select(
        *keys,
        "numbers",
        percent("numbers", "rows").alias("share"),
        F.try_divide("total", "numbers").alias("mean_value"),
        "median_value",
        "min_value",
        "max_value",
        "total",
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null and approximate distinct counts per column without shuffling input rows."""

    def build_column_stats(name: str) -> Column:
        cell = named(name)
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(cell.isNotNull(), F.xxhash64(cell)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(cell).alias("filled"),
            F.least(F.hll_sketch_estimate(sketch), F.count(cell)).alias(
                "distinct_estimate"
            ),
        )

    return df.agg(F.array(*map(build_column_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def _medians(histogram: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact median by averaging the one or two values at its middle ranks."""
    ranked = add_running_aggregates(
        histogram, keys, ["number"], sums={"last_rank": "count"}
    )
    last_rank = F.col("last_rank")
    group_size = F.col("numbers")
    first_rank = last_rank - F.col("count") + 1
    is_middle = (last_rank * 2 >= group_size) & (first_rank * 2 <= group_size + 2)
    middle_values = ranked.join(totals.select(*keys, "numbers"), list(keys)).filter(
        is_middle
    )
    return middle_values.groupBy(*keys).agg(F.avg("number").alias("median_value"))
