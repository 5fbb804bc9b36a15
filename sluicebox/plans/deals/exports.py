"""Deal tables for reporting, with codes resolved to names and arrays expanded into columns."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import fill_null
from sluicebox.functions.text import export_text
from sluicebox.operators import columns, nested
from sluicebox.operators.aggregates import max_array_length
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.filters import has_id, within_last_months
from sluicebox.operators.joins import salted_join
from sluicebox.plans.deals.audits import find_orphan_codes
from sluicebox.plans.deals.versions import current_deals
from sluicebox.session import run_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.files import QUOTE_ALL
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

log = logging.getLogger(__name__)

# Portuguese deal status labels used in reports.
STATUS_NAMES = {
    "open": "aberto",
    "won": "ganho",
    "lost": "perdido",
    "deleted": "excluido",
}
MAX_RESULT_PRODUCTS = 5
MAX_RESULT_TAGS = 3
BUSINESS_TIMEZONE = "-03:00"

_PRODUCT_COLUMNS = {
    "product_name": "name",
    "product_quantity": "quantity",
    "product_price": "item_price",
}


def deal_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each deal row with its funnel, stage, translated status and first five products.

    Writes the CSV tables ``deals``, ``deal_products``, ``funnels`` and ``stages``, and logs a
    warning if any stage codes are missing from the lookup.
    """
    out = Output.open(spark, output_dir)
    deals = read_table(spark, data_dir, "deals")
    codes = CodeLookup.read(spark, data_dir)
    cleaned = deals.withColumn(
        "products", F.when(F.col("products_count") > 0, F.col("products"))
    )
    labelled = codes.attach(
        cleaned, "funnel", "funnel_id", funnel_name="label", funnel_order="order_nr"
    )
    labelled = codes.attach(
        labelled, "stage", "stage_id", stage_name="label", stage_order="order_nr"
    )
    enriched = labelled.replace(STATUS_NAMES, subset="status").select(
        "row_seq",
        "deal_id",
        "tenant",
        "title",
        "amount",
        "status",
        "funnel_name",
        "funnel_order",
        F.coalesce("stage_name", "stage_id").alias("stage_name"),
        "stage_order",
        *arrays.expand_to_columns("products", _PRODUCT_COLUMNS, MAX_RESULT_PRODUCTS),
    )

    def report_unknown_stages() -> None:
        unknown_stages = out.table(
            find_orphan_codes(deals, codes, {"stage_id": "stage"}), "unknown_stages"
        )
        if count := unknown_stages.count():
            log.warning(
                "%d stage codes are unknown; see %s", count, out.path("unknown_stages")
            )

    run_concurrently(
        spark,
        lambda: out.csv(enriched, "deals"),
        lambda: out.csv(
            cleaned.select("row_seq", "deal_id", F.inline("products")), "deal_products"
        ),
        lambda: out.csv(codes.of("funnel"), "funnels"),
        lambda: out.csv(codes.of("stage"), "stages"),
        report_unknown_stages,
    )
    return enriched


def deal_tags_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deal rows with origin, origin group, lost reason and their contact's tags.

    The CSV table ``deal_tags`` has a column for every tag; the returned DataFrame has the first
    three tags and the total tag count.
    """
    codes = CodeLookup.read(spark, data_dir)
    contact_keys = ["tenant", "contact_id"]
    contact_tags = read_table(spark, data_dir, "contacts").select(
        *contact_keys, "row_seq", F.array_compact("tags").alias("tags")
    )
    contacts = keep_first(contact_tags, contact_keys, ["row_seq"]).drop("row_seq")
    deals = read_table(spark, data_dir, "deals")
    deals = salted_join(deals, contacts, contact_keys, ["row_seq"], "left")
    deals = codes.attach(
        deals, "origin", "origin_id", origin_name="label", group_id="parent_code"
    )
    deals = codes.attach(deals, "origin_group", "group_id", group_name="label")
    deals = codes.attach(deals, "lost_reason", "lost_reason_id", lost_reason="label")

    base_columns = [
        "row_seq",
        "deal_id",
        "contact_id",
        "origin_name",
        "group_name",
        "lost_reason",
    ]
    tagged = checkpoint(deals.select(*base_columns, "tags"))

    def with_tag_columns(num_tags: int) -> DataFrame:
        tag_columns = arrays.expand_to_columns("tags", {"tag": None}, num_tags)
        return tagged.select(
            *base_columns, *tag_columns, arrays.length("tags").alias("tag_count")
        )

    export = with_tag_columns(max_array_length(tagged, "tags")).drop("tag_count")
    Output.open(spark, output_dir).csv(export, "deal_tags")
    return with_tag_columns(MAX_RESULT_TAGS)


def deal_products_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated deals in wide format, with a set of columns per product.

    The longest product array sets the width of the CSV table ``deal_products``. Returns the same
    data in long format, with one row per deal and product. Deals without products get a single row
    with ``product_no`` 0.
    """
    deals = read_table(spark, data_dir, "deals").select(
        "deal_id", "row_seq", "title", "products"
    )
    products = F.transform(
        "products",
        lambda product: F.struct(
            product["product_id"].alias("product_id"),
            export_text(product["name"]).alias("product_name"),
            product["quantity"].alias("product_quantity"),
            product["item_price"].alias("product_price"),
        ),
    )
    deduped = checkpoint(
        keep_first(deals.filter(has_id("deal_id")), ["deal_id"], ["row_seq"]).select(
            "deal_id",
            export_text("title").alias("deal_name"),
            products.alias("products"),
        )
    )
    product_fields = {name: name for name in ("product_id", *_PRODUCT_COLUMNS)}
    product_columns = arrays.expand_to_columns(
        "products", product_fields, max_array_length(deduped, "products")
    )
    table = deduped.select("deal_id", "deal_name", *product_columns)
    Output.open(spark, output_dir).csv(table, "deal_products")
    return deduped.select(
        "*", F.posexplode_outer("products").alias("index", "product")
    ).select(
        "deal_id",
        fill_null(F.col("index") + 1, 0).alias("product_no"),
        "deal_name",
        "product.*",
        F.lit(len(table.columns)).alias("table_columns"),
    )


def deal_flat_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unwanted: str = "sdr|row_seq",
    zero_filled: str = "",
) -> DataFrame:
    """Export the current deals as a flat table, with all nested arrays expanded into columns.

    Drops columns that are empty or match ``unwanted``, and casts whole-number columns to integers.
    For consumers without nullable integers, nulls are replaced with 0 in the integer columns that
    match ``zero_filled`` (e.g. '_id$').
    """
    latest = current_deals(read_table(spark, data_dir, "deals"))
    deals = checkpoint(
        nested.rename_fields(columns.drop_matching_columns(latest, unwanted))
    )
    flattened = columns.drop_empty_columns(nested.flatten(deals))
    table = columns.narrow_to_integers(flattened, zero_filled)
    return Output.open(spark, output_dir).table(table, "deals_flat")


def recent_deals_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = date(2025, 4, 1),
    months: int = 6,
) -> DataFrame:
    """Export the deal rows added in the last ``months`` months, with codes resolved to names.

    Unresolved owners and stages, including inactive users, fall back to the raw code. The funnel is
    derived from the stage. Writes the fully quoted CSV table ``recent_deals``.
    """
    codes = CodeLookup.read(spark, data_dir)
    deals = read_table(spark, data_dir, "deals")
    deals = deals.filter(
        within_last_months("add_time", months, today, BUSINESS_TIMEZONE)
    )
    deals = codes.active().attach(deals, "user", "owner_id", owner_name="label")
    deals = codes.attach(
        deals, "stage", "stage_id", stage_name="label", funnel_code="parent_code"
    )
    deals = codes.attach(deals, "funnel", "funnel_code", funnel_name="label")
    export = deals.select(
        "row_seq",
        "deal_id",
        "tenant",
        "add_time",
        F.coalesce("owner_name", "owner_id").alias("owner_name"),
        F.coalesce("stage_name", "stage_id").alias("stage_name"),
        fill_null("funnel_code", "").alias("funnel_code"),
        fill_null("funnel_name", "").alias("funnel_name"),
    )
    Output.open(spark, output_dir).csv(export, "recent_deals", QUOTE_ALL)
    return export
