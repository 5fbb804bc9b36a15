"""Daily search ad exports by keyword and by location."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.numbers import micros_to_currency, percent_text, two_decimals
from sluicebox.functions.places import PLACE_PARTS, UNKNOWN_PLACE, parse_place_parts
from sluicebox.functions.text import split_comma_list, empty_to_null, last_segment
from sluicebox.operators.joins import salted_join
from sluicebox.sinks.incremental import DailyTable
from sluicebox.sinks.output import Output
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.files import SEMICOLON
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

SEARCH_CHANNEL = "SEARCH"
NO_KEYWORDS = "NO_KEYWORDS"
PHYSICAL_LOCATION = "LOCATION_OF_PRESENCE"

_AD_GROUP_DAY_KEYS = ["account_id", "ad_group_id", "report_date"]


def search_keyword_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export search ad groups per keyword, with its top search term, plus non-search campaigns.

    Ad group metrics are repeated in full on each keyword row, not split across keywords. Writes one
    CSV partition of ``search_keywords`` per day, skipping days that were already exported.
    """
    rows = read_table(spark, data_dir, "search_ad_rows")
    return _export_by_day(
        rows, _build_keyword_export, Output.open(spark, output_dir), "search_keywords"
    )


def search_location_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export search ad metrics by users' physical location (city, state and country).

    Each location part is resolved from the city code, falling back to the region code. Writes one
    CSV partition of ``search_locations`` per day, skipping days that were already exported.
    """
    rows = read_table(spark, data_dir, "search_ad_rows")
    build_export = partial(
        _build_location_export, places=CodeLookup.read(spark, data_dir).active()
    )
    return _export_by_day(
        rows, build_export, Output.open(spark, output_dir), "search_locations"
    )


def _build_keyword_export(rows: DataFrame) -> DataFrame:
    report = F.col("report")
    channel = F.col("channel_type")
    totals = rows.drop("keyword", "search_term")
    campaigns = totals.filter((report == "campaign") & (channel != SEARCH_CHANNEL))
    ad_groups = totals.filter((report == "ad_group") & (channel == SEARCH_CHANNEL))
    joined = salted_join(
        ad_groups,
        _get_keywords_with_top_term(rows),
        _AD_GROUP_DAY_KEYS,
        ["row_seq"],
        "left",
    )
    per_keyword = joined.withColumns(
        {
            "keyword": fill_null("keyword", NO_KEYWORDS),
            "campaign_status": F.lit("ACTIVE"),
        }
    )
    return per_keyword.unionByName(campaigns, allowMissingColumns=True).select(
        "row_seq",
        "report_date",
        "account_id",
        "campaign_id",
        "campaign_name",
        "campaign_status",
        "channel_type",
        "ad_group_id",
        "ad_group_name",
        F.col("keyword").alias("keyword_text"),
        "search_term",
        fill_null("impressions", 0).alias("impressions"),
        fill_null("clicks", 0).alias("clicks"),
        micros_to_currency("cost_micros").alias("spend"),
        two_decimals("conversions").alias("conversions"),
        percent_text("ctr").alias("ctr"),
    )


def _build_location_export(rows: DataFrame, places: CodeLookup) -> DataFrame:
    rows = rows.filter(
        (F.col("report") == "geographic_view")
        & (F.col("location_type") == PHYSICAL_LOCATION)
    )
    for column in ("geo_city", "geo_region"):
        place_name = F.coalesce(
            empty_to_null("label"), empty_to_null(column), F.lit(UNKNOWN_PLACE)
        )
        rows = (
            places.attach(rows, "geo", last_segment(column, "/"), label="label")
            .withColumn(column, split_comma_list(place_name))
            .withColumn(column, parse_place_parts(column))
            .drop("label")
        )
    location_columns = {
        part: F.coalesce(
            F.nullif(f"geo_city.{part}", F.lit(UNKNOWN_PLACE)), f"geo_region.{part}"
        )
        for part in PLACE_PARTS
    }
    return rows.withColumns(location_columns).select(
        "row_seq",
        "report_date",
        "account_id",
        "campaign_name",
        "ad_group_name",
        *location_columns,
        fill_null("impressions", 0).alias("impressions"),
        fill_null("clicks", 0).alias("clicks"),
        micros_to_currency("cost_micros").alias("spend"),
    )


def _get_keywords_with_top_term(rows: DataFrame) -> DataFrame:
    """Return the keywords per ad group and day, each with its top search term by impressions."""
    is_keyword = F.col("report") == "keyword_view"
    # Rank by impressions, breaking ties by the lowest row_seq.
    rank_key = F.struct(fill_null("impressions", 0), F.bitwise_not("row_seq"))
    top_term = F.max_by("search_term", F.when(~is_keyword, rank_key))
    return (
        rows.filter(is_keyword | (F.col("report") == "search_term_view"))
        .dropna(subset=[*_AD_GROUP_DAY_KEYS, "keyword"])
        .groupBy(*_AD_GROUP_DAY_KEYS, "keyword")
        .agg(F.bool_or(is_keyword).alias("is_booked"), top_term.alias("search_term"))
        .filter("is_booked")
        .drop("is_booked")
    )


def _export_by_day(
    rows: DataFrame,
    build_export: Callable[[DataFrame], DataFrame],
    out: Output,
    table_name: str,
) -> DataFrame:
    """Incrementally write one CSV partition per day that has rows and is not yet exported.

    Pending dates are collected first and used to filter the scan, so only new days are processed.
    Returns the export for all days; previously exported days are recomputed only if it is read.
    """
    daily_table = DailyTable(out.spark, out.path(table_name), "report_date", SEMICOLON)
    done_days = daily_table.done_days()
    day = F.col("report_date")
    new_rows = checkpoint(
        build_export(
            rows.filter(day.isin(list(_collect_report_dates(rows) - done_days)))
            if done_days
            else rows
        )
    )
    pending_days = _collect_report_dates(new_rows)
    failed_days = daily_table.load(new_rows, pending_days)
    out.report(
        table_name,
        success=not failed_days,
        days=len(pending_days),
        failed_days=failed_days,
    )
    return (
        new_rows.unionByName(build_export(rows.filter(day.isin(list(done_days)))))
        if done_days
        else new_rows
    )


def _collect_report_dates(rows: DataFrame) -> set[date]:
    return {row.report_date for row in rows.select("report_date").distinct().collect()}
