"""Extraction audits for completeness, duplicates and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.base import literal_map, fill_null
from sluicebox.functions.numbers import percent
from sluicebox.functions.text import empty_to_null
from sluicebox.functions.variants import json_type
from sluicebox.operators.aggregates import collect_ordered
from sluicebox.operators.documents import ANY, INTEGER, TEXT, MapOf, decode, with_json
from sluicebox.operators.nested import explode_with_position
from sluicebox.sources import pages
from sluicebox.storage import checkpoint

# Endpoints whose pages report ``totalCount`` and ``limit`` alongside their ``data``.
COUNTED_ENDPOINTS = (
    "payments",
    "subscriptions",
    "subscription_payments",
    "transactions",
)
# Maps each parent endpoint to the child endpoint that is fetched for each parent record id.
CHILD_ENDPOINTS = {
    "subscriptions": "subscription_payments",
    "teams": "spaces",
    "spaces": "folders",
    "folders": "lists",
    "lists": "tasks",
}
# Page numbers are compared in blocks of this size to distribute a long run across tasks.
PAGES_PER_BLOCK = 10_000

_ID_SCHEMA = {"id": TEXT}
_COUNTED_PAGE_SCHEMA = {"totalCount": INTEGER, "limit": INTEGER, "data": [_ID_SCHEMA]}
_RUN_TOTALS = ("pages", "bad_pages", "records", "elapsed_ms")


def page_completeness_audit(
    spark: SparkSession, data_dir: str, endpoints: Sequence[str] = COUNTED_ENDPOINTS
) -> DataFrame:
    """Reconcile each run's fetched records against the total reported by its first valid page.

    Returns one row per run, with the page numbers to refetch and the missing record count.
    """
    raw_pages = pages.read_pages(spark, data_dir, *endpoints)
    parsed_pages = with_json(
        raw_pages, "page", pages.successful_response_body(), _COUNTED_PAGE_SCHEMA
    )
    ids = F.array_compact("page.data")["id"].alias("ids")
    page_summaries = checkpoint(
        parsed_pages.select(
            "run_id", "page_id", "page_no", "page.totalCount", "page.limit", ids
        )
    )

    valid_page_id = F.when(F.col("ids").isNotNull(), F.col("page_id"))
    total, limit = (F.min_by(name, valid_page_id) for name in ("totalCount", "limit"))
    has_valid_pagination = (total >= 0) & (limit >= 1)
    runs = page_summaries.groupBy("run_id").agg(
        F.when(has_valid_pagination, total).alias("announced_records"),
        F.when(has_valid_pagination, _ceil_div(total, limit)).alias("expected_pages"),
        fill_null(F.sum(F.array_size("ids")), 0).alias("records"),
    )
    distinct_ids = (
        page_summaries.select("run_id", F.explode("ids").alias("id"))
        .groupBy("run_id")
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )
    missing_pages = _find_missing_pages(runs, page_summaries.dropna(subset="ids"))

    shortfall = F.col("announced_records") - F.col("records")
    missing_records = F.when(shortfall < 0, 0).otherwise(shortfall)
    return (
        runs.join(missing_pages, "run_id", "left")
        .join(distinct_ids, "run_id", "left")
        .select(
            "run_id",
            "announced_records",
            "expected_pages",
            F.coalesce("missing_pages", F.array()).alias("missing_pages"),
            "records",
            fill_null("distinct_ids", 0).alias("distinct_ids"),
            missing_records.alias("missing_records"),
            (missing_records.eqNullSafe(0) & F.col("missing_pages").isNull()).alias(
                "complete"
            ),
        )
    )


def run_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise extraction per endpoint: pages, records, time, failed runs and affected tenants.

    A run fails if any of its pages never returned a valid response, including on retry.
    """
    parsed_pages = pages.parse_pages(pages.read_pages(spark, data_dir), shape={})
    sum_exprs = [F.sum(name).alias(name) for name in _RUN_TOTALS]
    page_stats = parsed_pages.groupBy("endpoint", "tenant", "run_id", "page_no").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("elements").isNull()).alias("bad_pages"),
        F.sum(pages.count_records("elements")).alias("records"),
        F.sum(fill_null("elapsed_ms", 0)).alias("elapsed_ms"),
    )
    run_stats = page_stats.groupBy("endpoint", "tenant", "run_id").agg(
        F.bool_or(F.col("pages") == F.col("bad_pages")).alias("failed"), *sum_exprs
    )
    tenant_stats = run_stats.groupBy("endpoint", "tenant").agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        *sum_exprs,
    )
    count_columns = ("runs", "failed_runs", "pages", "bad_pages", "records")
    failed_tenants = F.collect_list(F.when(F.col("failed_runs") > 0, F.col("tenant")))
    return tenant_stats.groupBy("endpoint").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        (F.sum("elapsed_ms") / 1000).alias("total_seconds"),
        F.count("*").alias("tenants"),
        F.sort_array(failed_tenants).alias("failed_tenants"),
        (F.sum("failed_runs") == 0).alias("success"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's record fields, with their JSON types and first and last seen times.

    A field that is added, is dropped or becomes ``mixed`` is an early warning for the typed loads.
    """
    parsed_pages = pages.parse_pages(pages.read_pages(spark, data_dir), MapOf(ANY))
    fields = explode_with_position(parsed_pages, "elements", "record").select(
        "endpoint",
        "fetched_at",
        F.posexplode_outer("record").alias("nth", "member_key", "value"),
    )
    field_stats = checkpoint(
        fields.groupBy(
            "endpoint", "member_key", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            # Count each record once: at its first field, or at the null row of an empty record.
            F.count_if(fill_null("nth", 0) == 0).alias("opened"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    # Safe to broadcast: at most one row per known endpoint.
    totals = F.broadcast(
        field_stats.groupBy("endpoint").agg(F.sum("opened").alias("total"))
    )
    field_window = Window.partitionBy("endpoint", "member_key")
    return (
        field_stats.dropna(subset="member_key")
        .join(totals, "endpoint")
        .select(
            "endpoint",
            "member_key",
            "json_type",
            "records",
            percent("records", "total").alias("share"),
            "first_seen",
            "last_seen",
            (F.count_if(F.col("json_type") != "null").over(field_window) > 1).alias(
                "mixed"
            ),
        )
    )


def record_id_audit(
    spark: SparkSession, data_dir: str, endpoints: Sequence[str] = COUNTED_ENDPOINTS
) -> DataFrame:
    """Count missing and duplicate record ids per endpoint and tenant.

    Sources return duplicates when records shift between pages during a fetch. ``surplus_records``
    is the number of rows that deduplicating by id would remove.
    """
    raw_pages = pages.read_pages(spark, data_dir, *endpoints)
    id_counts = (
        pages.records(raw_pages, endpoints, _ID_SCHEMA)
        .groupBy("endpoint", "tenant", empty_to_null("record.id").alias("id"))
        .agg(F.count("*").alias("copies"))
    )
    id_occurrences = F.when(F.col("id").isNotNull(), F.col("copies")).otherwise(0)
    return id_counts.groupBy("endpoint", "tenant").agg(
        F.sum("copies").alias("records"),
        (F.sum("copies") - F.sum(id_occurrences)).alias("without_id"),
        F.count("id").alias("distinct_ids"),
        F.count_if(id_occurrences > 1).alias("repeated_ids"),
        (F.sum(id_occurrences) - F.count("id")).alias("surplus_records"),
    )


def child_fetch_backlog(
    spark: SparkSession, data_dir: str, children: Mapping[str, str] = CHILD_ENDPOINTS
) -> DataFrame:
    """List the parent ids whose child endpoint has not returned a valid page yet.

    This is the backlog for the next extraction. ``failed_pages`` is 0 for a parent whose children
    were never requested. ``children`` maps each parent endpoint to its child endpoint.
    """
    envelopes = pages.resolve_envelopes(*children, *children.values())
    parsed_pages = pages.parse_pages(
        pages.read_pages(spark, data_dir, *envelopes), _ID_SCHEMA, envelopes
    )

    def build_parent_ref(endpoint: Column, ids: Column, role: Column) -> Column:
        return F.struct(
            endpoint.alias("endpoint"), ids.alias("ids"), role.alias("role")
        )

    # A page gives its parent's fetch status and lists new parents, so one pass covers all levels.
    endpoint = F.col("endpoint")
    fetch_status = F.when(F.col("elements").isNull(), "failed").otherwise("fetched")
    listed_ids = decode(F.col("elements"), [_ID_SCHEMA])["id"]
    parent_refs = F.array(
        build_parent_ref(endpoint, F.array("parent_id"), fetch_status),
        build_parent_ref(literal_map(children)[endpoint], listed_ids, F.lit("listed")),
    )
    role = F.col("role")
    return (
        parsed_pages.select("tenant", F.inline(parent_refs))
        .withColumn("parent_id", F.explode("ids"))
        .filter(endpoint.isNotNull() & (F.col("parent_id") != ""))
        .groupBy("tenant", "endpoint", "parent_id")
        .agg(
            (F.bool_or(role == "listed") & ~F.bool_or(role == "fetched")).alias(
                "is_pending"
            ),
            F.count_if(role == "failed").alias("failed_pages"),
        )
        .filter("is_pending")
        .drop("is_pending")
    )


def _find_missing_pages(runs: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Return each run's expected page numbers with no valid page, omitting runs without gaps."""
    expected_pages = F.col("expected_pages")
    block_start = F.col("block_start")
    block_starts = F.sequence(F.lit(1), expected_pages, F.lit(PAGES_PER_BLOCK))
    blocks = runs.filter(expected_pages > 0).withColumn(
        "block_start", F.explode(block_starts)
    )
    page_no = F.col("page_no").cast("bigint")
    received_pages = (
        valid_pages.withColumn(
            "block_start", page_no - F.pmod(page_no - 1, PAGES_PER_BLOCK)
        )
        .groupBy("run_id", "block_start")
        .agg(F.collect_set(page_no).alias("arrived"))
    )
    expected_range = F.sequence(
        block_start, F.least(block_start + PAGES_PER_BLOCK - 1, expected_pages)
    )
    return (
        blocks.join(received_pages, ["run_id", "block_start"], "left")
        .withColumn(
            "missing", F.array_except(expected_range, F.coalesce("arrived", F.array()))
        )
        .filter(F.array_size("missing") > 0)
        .groupBy("run_id")
        .agg(
            F.flatten(collect_ordered("missing", block_start))
            .cast("array<int>")
            .alias("missing_pages")
        )
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    """Exact integer division that rounds up."""
    return F.call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "int"
    )
