"""Deduplicate listings across overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.text import trim_to_null, words_to_null
from sluicebox.operators.dedupe import keep_first
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table


def unique_listing_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_column: str = "codigo",
) -> DataFrame:
    """Export listings deduplicated by tenant and code, keeping the first row.

    A listing that is both for sale and for rent appears in several exports; ``copies`` holds its
    original row count. Rows without a code cannot be matched and are all retained. Writes the
    ``listings`` table and reports the number of rows removed.
    """
    output = Output.open(spark, output_dir)
    listings = read_table(spark, data_dir, "listings")
    keyed = listings.withColumn(
        "_code", trim_to_null(words_to_null(code_column))
    ).withColumn("_unmatched", F.when(F.col("_code").isNull(), F.col("row_seq")))
    dedupe_keys = ["_code", "_unmatched", "tenant"]
    deduplicated = keep_first(
        keyed, dedupe_keys, ["row_seq"], null_is_key=True, count_as="copies"
    )
    table = output.table(deduplicated.drop("_code", "_unmatched"), "listings")
    totals = table.agg(
        F.count("*").alias("rows"),
        fill_null(F.sum(F.col("copies") - 1), 0).alias("removed_rows"),
    )
    output.report("listings", **totals.first().asDict())
    return table
