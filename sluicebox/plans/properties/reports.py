"""Completeness and creation date reports for merged deals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.dates import utc_date, zoned_timestamp
from sluicebox.functions.numbers import percent
from sluicebox.functions.text import empty_to_null, is_filled
from sluicebox.operators.aggregates import collect_ordered
from sluicebox.operators.calendars import day_window_start, day_windows
from sluicebox.operators.columns import with_pushdown_barrier
from sluicebox.operators.ranking import top_n_per_key
from sluicebox.plans.properties.merge import (
    resolve_deal_stages,
    merge_selected_properties,
    explode_properties,
)
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

STAGE_ALERT_PERCENT = 80
TOP_N_STAGES = 5
TRACKING_PREFIX = "utm_"
# Properties requested from the source during extraction.
REQUESTED_PROPERTIES = (
    "amount",
    "closedate",
    "createdate",
    "dealname",
    "dealstage",
    "utm_campaign",
    "utm_medium",
    "utm_source",
)


def stage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage and label coverage per tenant, along with the most frequent stages.

    Sets ``alert`` when under 80% of deals have a stage, since funnel charts are then misleading.
    """
    stage_counts = (
        resolve_deal_stages(read_table(spark, data_dir, "deal_fragments"))
        .groupBy("tenant", "stage_id")
        .agg(
            F.count("*").alias("deals"),
            F.count_if(~is_filled("dealstage")).alias("blank"),
        )
    )
    codes = CodeLookup.read(spark, data_dir)
    stages = checkpoint(
        codes.attach(stage_counts, "stage", "stage_id", label=empty_to_null("label"))
    )

    def sum_if_not_null(count_column: str, required_column: str) -> Column:
        return F.sum(
            F.when(F.col(required_column).isNotNull(), F.col(count_column)).otherwise(0)
        )

    totals = stages.groupBy("tenant").agg(
        F.sum("deals").alias("deals"),
        sum_if_not_null("deals", "stage_id").alias("with_stage"),
        sum_if_not_null("deals", "label").alias("with_label"),
        F.count("stage_id").alias("distinct_stages"),
        sum_if_not_null("blank", "label").alias("filled_from_empty"),
    )
    labelled = stages.dropna(subset="label")
    label_counts = labelled.groupBy("tenant", "label").agg(
        F.sum("deals").alias("deals")
    )
    top_stages = (
        top_n_per_key(
            label_counts, ["tenant"], [F.desc("deals"), "label"], TOP_N_STAGES, "place"
        )
        .groupBy("tenant")
        .agg(collect_ordered("label", "place").alias("top_stages"))
    )
    return (
        totals.withColumn(
            "alert", F.col("with_stage") * 100 < F.col("deals") * STAGE_ALERT_PERCENT
        )
        .join(top_stages, "tenant", "left")
        .withColumn("top_stages", F.coalesce("top_stages", F.array()))
    )


def property_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report UTM tracking coverage and unavailable properties per tenant.

    A requested property that the source never returns does not exist in that tenant's account.
    """
    fragments = read_table(spark, data_dir, "deal_fragments")
    utm_properties = F.filter(
        "props", lambda entry: entry["name"].startswith(TRACKING_PREFIX)
    )
    latest_is_set = F.max_by(F.col("value") != "", F.struct("row_seq", "position"))
    utm_counts = (
        explode_properties(fragments.withColumn("props", utm_properties))
        .groupBy("tenant", "object_id", "name")
        .agg(latest_is_set.alias("is_set"))
        .groupBy("tenant", "object_id")
        .agg(F.bool_or("is_set").alias("is_tracked"))
        .groupBy("tenant")
        .agg(F.count("*").alias("objects"), F.count_if("is_tracked").alias("with_utm"))
    )
    received_properties = (
        fragments.select("tenant", F.explode("props.name").alias("name"))
        .filter(F.col("name").isin(*REQUESTED_PROPERTIES))
        .groupBy("tenant")
        .agg(F.collect_set("name").alias("available"))
    )
    available = F.sort_array(F.coalesce("available", F.array()))
    return utm_counts.join(received_properties, "tenant", "left").select(
        "tenant",
        "objects",
        "with_utm",
        percent("with_utm", "objects").alias("utm_percent"),
        available.alias("available"),
        F.array_except(F.lit(sorted(REQUESTED_PROPERTIES)), available).alias(
            "unavailable"
        ),
    )


def deal_date_windows(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 3, 31),
    days: int = 16,
) -> DataFrame:
    """Split a date range into extraction windows and count the deals created in each.

    Empty windows are included. Deals with a missing or unparseable creation time are excluded.
    """
    deals = merge_selected_properties(
        read_table(spark, data_dir, "deal_fragments"), ["createdate"]
    )
    window_start = day_window_start(utc_date("created"), start, end, days)
    counts = (
        with_pushdown_barrier(deals, "created", zoned_timestamp("createdate"))
        .groupBy(window_start.alias("window_start"))
        .agg(
            F.count("*").alias("objects"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )
    windows = day_windows(spark, start, end, days).join(counts, "window_start", "left")
    return windows.withColumn("objects", fill_null("objects", 0))
