"""Infer warehouse types for string columns from a full scan rather than a sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.numbers import percent
from sluicebox.functions.patterns import value_pattern, warehouse_type
from sluicebox.functions.text import MISSING_TOKENS, is_one_of, trim_cell
from sluicebox.operators.aggregates import collect_ordered
from sluicebox.operators.columns import with_pushdown_barrier, unpivot_to_cells
from sluicebox.operators.ranking import top_n_per_key

NULL_PATTERN = "null"
SAMPLE_SIZE = 20


def classify_cells(
    cells: DataFrame, detector: Callable[[Column], Column] = value_pattern
) -> DataFrame:
    """Add the trimmed ``value`` (null if missing) and detected ``pattern`` of each ``cell``."""
    value = F.col("value")
    cleaned_value = F.when(~is_one_of("cell", MISSING_TOKENS), trim_cell("cell"))
    pattern = F.when(value.isNull(), NULL_PATTERN).otherwise(detector(value))
    return cells.withColumn("value", cleaned_value).withColumn("pattern", pattern)


def loaded_pattern(value: Column) -> Column:
    """Return a value's pattern after loading. Long decimals are truncated, so count as floats."""
    return value_pattern(value, tell_numeric=False)


def infer_types(
    cells: DataFrame, by: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Infer each column's dominant ``pattern`` and type from rows of ``column_name`` and ``cell``.

    ``suggested_type`` is based on the most frequent pattern, with ties broken by first occurrence
    in ``order_by``. ``final_type`` is that type if no cell is ``inconsistent``, otherwise STRING.
    """
    pattern_counts = (
        classify_cells(cells, loaded_pattern)
        .groupBy(*by, "column_name", "pattern")
        .agg(
            F.count("*").alias("cells"), F.min(order_by or F.lit(0)).alias("first_seen")
        )
    )
    non_null_count = F.when(F.col("pattern") != NULL_PATTERN, F.col("cells"))
    rank = F.when(
        non_null_count.isNotNull(), F.struct(-non_null_count, "first_seen", "pattern")
    )
    column_stats = pattern_counts.groupBy(*by, "column_name").agg(
        F.sum("cells").alias("total"),
        fill_null(F.sum(non_null_count), 0).alias("non_null"),
        fill_null(F.max(non_null_count), 0).alias("dominant"),
        F.min(rank)["pattern"].alias("pattern"),
    )
    suggested_type = warehouse_type("pattern")
    mismatch_count = F.col("non_null") - F.col("dominant")
    return column_stats.select(
        *by,
        "column_name",
        "total",
        "non_null",
        "pattern",
        suggested_type.alias("suggested_type"),
        mismatch_count.alias("inconsistent"),
        fill_null(percent("dominant", "non_null"), 0.0).alias("confidence"),
        F.when(mismatch_count == 0, suggested_type)
        .otherwise("STRING")
        .alias("final_type"),
    )


def infer_schema(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the inferred warehouse type of each column, in the order given."""
    types = infer_types(unpivot_to_cells(df, columns).dropna(subset="cell"))
    type_by_column = dict(types.select("column_name", "final_type").collect())
    return {name: type_by_column.get(name, "STRING") for name in columns}


def schemas(types: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Collect each group's column names and final types into ``fields``, in the order given."""
    field = F.struct(
        F.col("column_name").alias("name"), F.col("final_type").alias("type")
    )
    position = F.array_position(F.lit(list(columns)), F.col("column_name"))
    return types.groupBy(*by).agg(collect_ordered(field, position).alias("fields"))


def with_mismatch_samples(
    types: DataFrame, cells: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Add an array of the first mismatched values to a materialized :func:`infer_types` result."""
    keys = [*by, "column_name"]
    mixed = types.filter(F.col("inconsistent") > 0).select(
        *keys, F.col("pattern").alias("expected")
    )
    # Join first so that only cells in mixed-type columns are reclassified.
    candidates = cells.filter(~is_one_of("cell", MISSING_TOKENS)).join(mixed, keys)
    values = with_pushdown_barrier(candidates, "value", trim_cell("cell"))
    mismatches = values.filter(loaded_pattern(F.col("value")) != F.col("expected"))
    first_mismatches = top_n_per_key(mismatches, keys, [order_by], SAMPLE_SIZE, "_nth")
    samples = first_mismatches.groupBy(*keys).agg(
        collect_ordered("value", "_nth").alias("samples")
    )
    return types.join(samples, keys, "left").withColumn(
        "samples", F.coalesce("samples", F.array())
    )
