"""Load the same endpoints for every tenant, keeping each tenant's load isolated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.base import fill_null
from sluicebox.functions.text import matches
from sluicebox.operators import wide
from sluicebox.operators.columns import union_tagged
from sluicebox.session import map_concurrently
from sluicebox.sinks.incremental import replace_partitions
from sluicebox.sinks.output import FAILED, SUCCEEDED, Output
from sluicebox.sources import pages
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from sluicebox.storage import cached, checkpoint

TENANT_ENDPOINTS = ("pedidos", "clientes")

_LINEAGE_COLUMNS = ["tenant", "page_id", "pos"]
_STORED_SCHEMA = """
    tenant string, page_id bigint, pos int, fields map<string, string>, tenant_folder string"""


def tenant_endpoint_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoints: Sequence[str] = TENANT_ENDPOINTS,
    tenants: Sequence[str] = (),
) -> DataFrame:
    """Load the same endpoints for every tenant, into one partition per tenant.

    If ``tenants`` is given, only those tenants are reloaded and other rows are unchanged. Flattened
    fields are stored as a map, so a new field for one tenant does not affect the others' schemas;
    :func:`read_tenant_table` returns the wide format. Returns one row per endpoint and tenant,
    including those with no pages.
    """
    output = Output.open(spark, output_dir)
    codes = CodeLookup.read(spark, data_dir)
    tenant_filter = F.col("tenant").isin(*tenants) if tenants else F.lit(True)

    def load_endpoint(endpoint: str) -> DataFrame:
        pages_df = pages.read_pages(spark, data_dir, endpoint)
        return _load_by_tenant(pages_df, tenant_filter, endpoint, output)

    results_df = union_tagged(
        dict(zip(endpoints, map_concurrently(spark, load_endpoint, endpoints))),
        "endpoint",
    )
    page_tenants_df = read_table(spark, data_dir, "api_pages").select("tenant")
    tenants_df = (
        page_tenants_df.union(codes.of("tenant").select("code"))
        .filter(tenant_filter)
        .distinct()
    )
    tenant_endpoints_df = codes.attach(
        tenants_df, "tenant", "tenant", label="label"
    ).withColumn("endpoint", F.explode(F.lit(list(endpoints))))
    return tenant_endpoints_df.join(results_df, ["endpoint", "tenant"], "left").select(
        "endpoint",
        "tenant",
        F.coalesce("label", F.translate("tenant", ",", "_")).alias("tenant_name"),
        fill_null("pages", 0).alias("pages"),
        fill_null("records", 0).alias("records"),
        F.when(F.col("failed"), FAILED).otherwise(SUCCEEDED).alias("status"),
    )


def read_tenant_table(output: Output, endpoint: str, tenant: str) -> DataFrame:
    """Read one tenant's stored records for an endpoint, with one column per field."""
    tenant_df = _read_stored_records(output, endpoint).filter(
        F.col("tenant_folder") == _folder(F.lit(tenant))
    )
    return wide.pivot_map(tenant_df, "fields", keep=_LINEAGE_COLUMNS)


def _load_by_tenant(
    pages_df: DataFrame, tenant_filter: Column, endpoint: str, output: Output
) -> DataFrame:
    """Overwrite each selected tenant's partition unless its load failed; return the outcomes."""
    pages_df = pages_df.filter(tenant_filter)
    tenant_folder = _folder(F.col("tenant"))
    with cached(
        pages.flatten_pages(pages_df).select("tenant", "page_id", "flat")
    ) as flattened_df:
        records_df = pages.explode_flat_records(flattened_df).select(
            *_LINEAGE_COLUMNS,
            cells.cells_to_map().alias("fields"),
            tenant_folder.alias("tenant_folder"),
        )
        failed_partitions = replace_partitions(
            records_df, output.path(endpoint), "tenant_folder"
        )
        has_failed = (F.count("flat") == 0) | tenant_folder.isin(failed_partitions)
        outcomes_df = checkpoint(
            flattened_df.groupBy("tenant").agg(
                F.count("*").alias("pages"),
                has_failed.alias("failed"),
                F.bool_or(pages.count_records("flat") > 0).alias("has_records"),
            )
        )

    # The write above only replaces partitions that get rows, so clear tenants that now have none.
    partitions_df = (
        _read_stored_records(output, endpoint)
        .filter(tenant_filter)
        .select("tenant", "tenant_folder")
        .distinct()
    )
    stale_partitions_df = partitions_df.join(
        outcomes_df.filter("failed or has_records"), "tenant", "left_anti"
    )
    empty_df = records_df.drop("tenant_folder").limit(0)
    for row in stale_partitions_df.collect():
        partition_path = f"{output.path(endpoint)}/tenant_folder={row.tenant_folder}"
        empty_df.write.parquet(partition_path, mode="overwrite")
    output.report(
        endpoint, success=not failed_partitions, unwritten_tenants=failed_partitions
    )
    record_counts_df = (
        _read_stored_records(output, endpoint)
        .groupBy("tenant")
        .agg(F.count("*").alias("records"))
    )
    return outcomes_df.join(record_counts_df, "tenant", "left")


def _read_stored_records(output: Output, endpoint: str) -> DataFrame:
    return output.spark.read.schema(_STORED_SCHEMA).parquet(output.path(endpoint))


def _folder(tenant: Column) -> Column:
    """Return a unique, path-safe folder name for a tenant."""
    return F.when(matches(tenant, "[a-z0-9_]{1,60}"), tenant).otherwise(
        F.sha2(tenant, 256)
    )
