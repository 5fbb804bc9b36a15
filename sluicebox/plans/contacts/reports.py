"""Counts of contacts by name and by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.dates import written_day
from sluicebox.functions.numbers import percent
from sluicebox.functions.text import trim
from sluicebox.operators.columns import with_pushdown_barrier
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.filters import on_or_after_or_null
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.sources.tables import read_table


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's duplicate contact names by number of occurrences.

    ``distinct_contacts`` distinguishes a contact entered twice from one fetched twice.
    """
    duplicates = (
        read_table(spark, data_dir, "contacts")
        .dropna(subset="full_name")
        .groupBy("tenant", "full_name")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("contact_id").alias("distinct_contacts"),
        )
        .filter(F.col("occurrences") > 1)
    )
    return add_row_numbers(
        duplicates, ["tenant"], [F.desc("occurrences"), "full_name"], "place"
    )


def name_prefix_buckets(
    spark: SparkSession, data_dir: str, result_limit: int = 10_000
) -> DataFrame:
    """Count contacts per tenant and two-character name prefix, flagging buckets over the limit.

    Contacts are fetched by prefix search, and the source truncates results at ``result_limit``.
    Names that match no prefix search are counted under 'other'.
    """
    prefix = F.upper(F.regexp_substr(trim("full_name"), F.lit(r"\A[A-Za-z0-9]{2}")))
    rows = read_table(spark, data_dir, "contacts").select(
        "contact_id",
        "row_seq",
        "tenant",
        fill_null(prefix, "other").alias("name_bucket"),
    )
    buckets = (
        keep_first(rows, ["contact_id"], ["row_seq"])
        .groupBy("tenant", "name_bucket")
        .agg(F.count("*").alias("contacts"))
    )
    # Window partitions stay small: a tenant has at most 36 * 36 + 1 buckets.
    tenant_total = F.sum("contacts").over(Window.partitionBy("tenant"))
    return buckets.withColumns(
        {
            "share": percent("contacts", tenant_total),
            "over_limit": F.col("contacts") > result_limit,
        }
    )


def contacts_daily_running_total(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Count contact rows added on or after ``since`` per tenant and day, with a running total.

    Rows without a parseable date may be recent, so they are kept as 'unknown' and ordered last.
    """
    contacts = read_table(spark, data_dir, "contacts")
    with_day = with_pushdown_barrier(contacts, "day", written_day("date_added"))
    daily_counts = (
        with_day.filter(on_or_after_or_null("day", since))
        .groupBy("tenant", "day")
        .count()
    )
    # The windows run over daily aggregates rather than individual contact rows.
    tenant_window = Window.partitionBy("tenant")
    return daily_counts.select(
        "tenant",
        fill_null(F.col("day").cast("string"), "unknown").alias("added_day"),
        F.col("count").alias("contacts"),
        F.sum("count")
        .over(tenant_window.orderBy(F.asc_nulls_last("day")))
        .alias("running_total"),
        F.min("day").over(tenant_window).alias("first_day"),
        F.max("day").over(tenant_window).alias("last_day"),
    )
