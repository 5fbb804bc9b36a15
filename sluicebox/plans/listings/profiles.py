"""Profile the value distributions and completeness of tenants' listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators import profiling
from sluicebox.plans.listings.table import read_listings, get_source_columns
from sluicebox.sources.tables import read_table

CATEGORY_COLUMNS = ("categoria", "situacao", "cidade", "uf")
MEASURE_COLUMNS = ("valor_locacao", "area", "dormitorios")


def listing_value_counts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    top: int = 10,
) -> DataFrame:
    """Return each tenant's most frequent categories, statuses, cities and states, with their share.

    Values are compared exactly, so variants such as 'Casa ' are counted separately.
    """
    listings = read_table(spark, data_dir, "listings")
    return profiling.frequent_values(listings, columns, ["tenant"], top).select(
        "tenant",
        "column_name",
        "place",
        F.col("cell").alias("column_value"),
        F.col("rows").alias("listings"),
        "share",
    )


def listing_numeric_summary(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the mean, exact median, min, max and sum of rent, area and bedrooms per tenant.

    Non-numeric values are excluded; ``share`` is the proportion of rows used in the statistics.
    """
    return profiling.numeric_summary(
        read_table(spark, data_dir, "listings"), columns, ["tenant"]
    )


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column per tenant: fill rate, quality band, distinct values and duplicates."""
    listings = read_listings(spark, data_dir)
    return profiling.column_profile(listings, get_source_columns(listings), ["tenant"])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column, across all tenants.

    Use this when the exact counts in ``listing_column_profile`` would shuffle too much data.
    """
    listings = read_table(spark, data_dir, "listings")
    return profiling.estimate_cardinality(listings, get_source_columns(listings))
