"""Infer data types for the listings' string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators import inference
from sluicebox.operators.aggregates import collect_ordered
from sluicebox.operators.columns import unpivot_to_cells
from sluicebox.plans.listings.table import read_listings, get_source_columns
from sluicebox.sinks.output import Output

# Report a column if at least one in this many non-null values is inconsistent.
REPORT_THRESHOLD_DENOMINATOR = 10_000
TOP_N_AFFECTED_TYPES = 3


def value_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every string value by pattern, and count the patterns per column.

    Use this before choosing types to see what prevents a column from being strictly typed.
    """
    listings = read_listings(spark, data_dir)
    cells = inference.classify_cells(
        unpivot_to_cells(listings, get_source_columns(listings))
    )
    return cells.groupBy("column_name", "pattern").agg(F.count("*").alias("cells"))


def column_type_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each tenant's column types, with confidence and samples of mismatched values.

    A single mismatch makes a column fall back to STRING, so loads do not fail on it. Writes the
    results to ``column_types`` and each tenant's schema to ``schemas``.
    """
    out = Output.open(spark, output_dir)
    listings = read_listings(spark, data_dir)
    columns = get_source_columns(listings)
    cells = unpivot_to_cells(listings, columns, ["tenant", "row_seq"])
    types_df = out.table(
        inference.infer_types(cells, ["tenant"], "row_seq"), "column_types"
    )
    out.table(inference.schemas(types_df, columns, ["tenant"]), "schemas")
    return inference.with_mismatch_samples(types_df, cells, ["tenant"], "row_seq").drop(
        "pattern"
    )


def type_inconsistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns per tenant that were strictly typed or fell back to STRING.

    ``most_affected`` lists the types with the most affected columns, to help prioritize cleanup.
    """
    listings = read_listings(spark, data_dir)
    cells = unpivot_to_cells(
        listings, get_source_columns(listings), ["tenant", "row_seq"]
    )
    types_df = inference.infer_types(cells, ["tenant"], "row_seq")
    mismatch_count = F.col("inconsistent")
    is_affected = (mismatch_count > 0) & (
        mismatch_count * REPORT_THRESHOLD_DENOMINATOR >= F.col("non_null")
    )
    aggregations = {
        "optimized_columns": F.count_if(mismatch_count == 0),
        "safe_columns": F.count_if(mismatch_count > 0),
        "string_columns": F.count_if(F.col("final_type") == "STRING"),
        "affected_columns": F.count_if(is_affected),
        "inconsistent_cells": F.sum(F.when(is_affected, mismatch_count).otherwise(0)),
    }
    type_stats = types_df.groupBy("tenant", "suggested_type").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    affected_count = F.col("affected_columns")
    type_label = F.when(
        affected_count > 0, F.format_string("%s (%d)", "suggested_type", affected_count)
    )
    most_affected = F.slice(
        collect_ordered(type_label, -affected_count, "suggested_type"),
        1,
        TOP_N_AFFECTED_TYPES,
    )
    return type_stats.groupBy("tenant").agg(
        *(F.sum(name).alias(name) for name in aggregations),
        F.array_join(most_affected, ", ").alias("most_affected"),
    )
