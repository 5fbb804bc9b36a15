"""Read the listings export: ingestion order, tenant, and any number of string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.columns import columns_except
from sluicebox.sources.tables import read_table, repartition_if_small


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings, repartitioning small inputs to parallelize per-cell processing."""
    return repartition_if_small(read_table(spark, data_dir, "listings"), "row_seq")


def get_source_columns(listings: DataFrame) -> list[str]:
    """Return the source column names in their original order."""
    return columns_except(listings, "row_seq", "tenant")
