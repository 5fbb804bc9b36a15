"""Pagination and backfill planning for fetching or exporting each tenant's deals in batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.dates import utc_date
from sluicebox.operators.calendars import month_windows
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize


def deal_keyset_pages(
    spark: SparkSession, data_dir: str, page_size: int = 200
) -> DataFrame:
    """Split each tenant's distinct deal ids into ordered pages for keyset pagination.

    Each page's ``after_id`` cursor is the last id of the previous page. Unlike an offset, it stays
    valid when deals are added or removed during an export.
    """
    ids = (
        read_table(spark, data_dir, "deals")
        .select("tenant", "deal_id")
        .dropna()
        .distinct()
    )
    ranked = add_row_numbers(ids, ["tenant"], ["deal_id"], "rank")
    assigned_page = F.floor((F.col("rank") - 1) / page_size) + 1
    # Also emit each page's last id as the next page's cursor, avoiding a per-tenant window.
    page_numbers = F.sequence(assigned_page, F.floor(F.col("rank") / page_size) + 1)
    in_page_id = F.when(F.col("page_no") == assigned_page, F.col("deal_id"))
    return (
        ranked.withColumn("page_no", F.explode(page_numbers))
        .groupBy("tenant", "page_no")
        .agg(
            F.max(F.when(in_page_id.isNull(), F.col("deal_id"))).alias("after_id"),
            F.min(in_page_id).alias("first_id"),
            F.max(in_page_id).alias("last_id"),
            F.count(in_page_id).alias("id_count"),
        )
        .filter(F.col("id_count") > 0)
    )


def month_window_backfill(
    spark: SparkSession, data_dir: str, end: date = date(2025, 3, 31), months: int = 3
) -> DataFrame:
    """Plan each tenant's backfill as consecutive date windows, starting from its first deal.

    The source limits the date range per request. Each window includes its distinct deal count.
    """
    deal_dates = read_table(spark, data_dir, "deals").select(
        "tenant", "deal_id", utc_date("add_time").alias("day")
    )
    first_days = deal_dates.groupBy("tenant").agg(F.min("day").alias("first_day"))
    windows = month_windows(first_days, "first_day", end, months).drop("first_day")

    # Explode each window into the months it overlaps to turn the range join into an equi-join.
    window_months = F.sequence(
        F.trunc("window_start", "month"), "window_end", F.expr("INTERVAL 1 MONTH")
    )
    windows_by_month = materialize(
        windows.withColumn("month", F.explode(window_months))
    )
    deal_counts = (
        deal_dates.withColumn("month", F.trunc("day", "month"))
        .join(windows_by_month, ["tenant", "month"])
        .filter(F.col("day").between(F.col("window_start"), F.col("window_end")))
        .groupBy("tenant", "window_no")
        .agg(F.count_distinct("deal_id").alias("deals"))
    )
    unique_windows = windows_by_month.filter(
        F.col("month") <= F.col("window_start")
    ).drop("month")
    return unique_windows.join(deal_counts, ["tenant", "window_no"], "left").fillna(
        {"deals": 0}
    )
