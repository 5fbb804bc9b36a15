"""Publish the listings as a typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import literal_map, named, fill_null
from sluicebox.operators import repair
from sluicebox.operators.inference import infer_schema
from sluicebox.plans.listings.table import read_listings, get_source_columns
from sluicebox.sinks.output import Output, gold_table_name, raw_table_name


def typed_gold_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "realty",
) -> DataFrame:
    """Infer the listings' schema, repair values, and publish a typed raw table and its gold copy.

    Rows that do not match the schema are quarantined in ``bad_rows``; tenants with more than ten
    are rejected entirely. Returns each column's type and non-null count, with table-level totals.
    """
    out = Output.open(spark, output_dir)
    listings = read_listings(spark, data_dir)
    schema = infer_schema(listings, get_source_columns(listings))
    out.schema("listings", schema)

    bad_rows_df = out.table(
        repair.bad_rows(listings, schema, keep=["row_seq", "tenant"]), "bad_rows"
    )
    bad_counts_df = out.table(
        bad_rows_df.groupBy("tenant").count(), "bad_rows_per_tenant"
    )
    is_rejected = F.col("count") > repair.MAX_BAD_RECORDS
    bad_row_count, rejected_tenant_count = bad_counts_df.agg(
        fill_null(F.sum("count"), 0), F.count_if(is_rejected)
    ).first()
    out.report(
        "listings", bad_rows=bad_row_count, refused_tenants=rejected_tenant_count
    )

    accepted_df = listings.join(
        bad_counts_df.filter(is_rejected), "tenant", "left_anti"
    )
    typed_df = repair.repair_and_cast(accepted_df, schema).select(
        *map(named, listings.columns)
    )
    raw_df = out.publish(typed_df, raw_table_name(tool, "listings"))
    gold_df = out.publish(raw_df, gold_table_name(tool, "listings"))
    return _count_populated_cells(gold_df, list(schema)).select(
        "column_name",
        literal_map(schema)[F.col("column_name")].alias("final_type"),
        F.lit(bad_row_count).cast("bigint").alias("bad_rows"),
        F.lit(rejected_tenant_count).cast("bigint").alias("refused_tenants"),
        "gold_rows",
        "filled",
    )


def _count_populated_cells(gold_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_counts = F.map_from_arrays(
        F.lit(columns), F.array(*(F.count(named(name)) for name in columns))
    )
    totals = gold_df.agg(
        F.count("*").alias("gold_rows"), non_null_counts.alias("counts")
    )
    return totals.select(
        "gold_rows", F.explode("counts").alias("column_name", "filled")
    )
