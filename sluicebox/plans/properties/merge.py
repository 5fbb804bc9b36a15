"""Merge deal fragments into complete records.

Properties are last-write-wins, ordered by arrival and then array position, even when the latest
value is null. Properties absent from a fragment are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import case_when, fill_null
from sluicebox.functions.text import first_non_blank, is_filled
from sluicebox.operators import wide
from sluicebox.sinks.output import Output
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

MAIN_PROPERTIES = (
    "dealname",
    "amount",
    "createdate",
    "dealstage",
    "owner_id",
    "utm_source",
)
# Properties that may hold a deal's stage, in order of precedence.
STAGE_PROPERTIES = ("deal_stage_id", "dealstage", "funnel_stage")
UNKNOWN_STAGE = {
    "stage_label": "Unknown Stage",
    "funnel_id": "Unknown",
    "funnel_name": "Unknown Pipeline",
}
STAGE_DEFAULTS = {"display_order": 0, "is_closed": False, "probability": 0.0}


def deal_property_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the fragments into one row per deal.

    The source limits the properties per request, so a deal arrives in fragments. Writes ``deals``
    with one column per property, and returns the main properties with fragment and property counts.
    """
    deals = checkpoint(
        merge_deal_fragments(read_table(spark, data_dir, "deal_fragments"))
    )
    pivoted = wide.pivot_map(deals, "properties", keep=["object_id", "tenant"])
    Output.open(spark, output_dir).table(pivoted, "deals")
    main_columns = {name: F.col("properties")[name] for name in MAIN_PROPERTIES}
    return deals.withColumns(main_columns).drop("properties")


def deal_stage_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich merged deals with stage and funnel attributes, and fill blank ``dealstage`` values.

    Tenants store the stage in one of three properties; the first non-blank value is used. Writes
    ``deals`` with the tenant and all properties, and ``stages`` with their funnel columns.
    """
    output = Output.open(spark, output_dir)
    stages = output.table(
        get_stages_with_funnels(CodeLookup.read(spark, data_dir)), "stages"
    )
    stage_source = case_when(
        ((is_filled(name), name) for name in STAGE_PROPERTIES), "No Source"
    )
    deals = (
        merge_deal_fragments(read_table(spark, data_dir, "deal_fragments"))
        .withColumns({name: F.col("properties")[name] for name in STAGE_PROPERTIES})
        .withColumn(
            "stage_id", fill_null(first_non_blank(*STAGE_PROPERTIES), "No Stage")
        )
    )

    def lookup_or_default(column: str, default: Column | str) -> Column:
        return F.when(F.col("stage_code").isNotNull(), F.col(column)).otherwise(default)

    label_or_id = lookup_or_default("stage_label", F.col("stage_id"))
    enriched = deals.join(
        stages, F.col("stage_id") == F.col("stage_code"), "left"
    ).select(
        "object_id",
        "stage_id",
        stage_source.alias("stage_source"),
        *(
            lookup_or_default(name, default).alias(name)
            for name, default in UNKNOWN_STAGE.items()
        ),
        *(
            fill_null(name, default).alias(name)
            for name, default in STAGE_DEFAULTS.items()
        ),
        F.when(is_filled("dealstage"), F.col("dealstage"))
        .otherwise(label_or_id)
        .alias("dealstage"),
        "tenant",
        "properties",
    )
    return output.whole_records(enriched, "deals", "properties").drop("tenant")


def explode_properties(fragments: DataFrame) -> DataFrame:
    """Explode ``props`` into ``position``, ``name`` and ``value``, all null for empty fragments."""
    entries = fragments.select(
        "*", F.posexplode_outer("props").alias("position", "entry")
    )
    return entries.select("*", "entry.*").drop("props", "entry")


def merge_deal_fragments(fragments: DataFrame) -> DataFrame:
    """Return each deal's latest tenant, fragment and property counts, and ``properties`` map."""
    entries = explode_properties(fragments)
    latest_entry = F.max(F.struct("row_seq", "position", "tenant", "value"))
    properties = entries.groupBy("object_id", "name").agg(
        latest_entry.alias("last"),
        F.count_if(fill_null("position", 0) == 0).alias("fragments"),
    )
    map_entry = F.when(F.col("name").isNotNull(), F.struct("name", "last.value"))
    return properties.groupBy("object_id").agg(
        F.max_by("last.tenant", "last.row_seq").alias("tenant"),
        F.sum("fragments").alias("fragments"),
        F.count("name").alias("property_count"),
        F.map_from_entries(F.collect_list(map_entry)).alias("properties"),
    )


def merge_selected_properties(fragments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each deal's latest tenant and the named properties, without exploding ``props``."""

    def get_last_entry(name: str) -> Column:
        return arrays.last_where("props", lambda entry: entry["name"] == name).alias(
            name
        )

    def get_latest_value(name: str) -> Column:
        entry_seq = F.when(F.col(name).isNotNull(), F.col("row_seq"))
        return F.max_by(F.col(name)["value"], entry_seq).alias(name)

    return (
        fragments.select("object_id", "tenant", "row_seq", *map(get_last_entry, names))
        .groupBy("object_id")
        .agg(
            F.max_by("tenant", "row_seq").alias("tenant"), *map(get_latest_value, names)
        )
    )


def resolve_deal_stages(fragments: DataFrame) -> DataFrame:
    """Return each deal's STAGE_PROPERTIES and ``stage_id``, the first non-blank one or null."""
    merged = merge_selected_properties(fragments, STAGE_PROPERTIES)
    return merged.withColumn("stage_id", first_non_blank(*STAGE_PROPERTIES))


def get_stages_with_funnels(codes: CodeLookup) -> DataFrame:
    """Return all stages, including inactive ones, with their funnel's name and order."""
    stages = codes.of("stage").select(
        F.col("code").alias("stage_code"),
        F.col("label").alias("stage_label"),
        F.col("parent_code").alias("funnel_id"),
        F.col("order_nr").alias("display_order"),
        "is_closed",
        "probability",
    )
    return codes.attach(
        stages, "funnel", "funnel_id", funnel_name="label", funnel_order="order_nr"
    )
