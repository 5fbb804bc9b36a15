"""Incremental daily loads of ad results and detection of missing days."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.functions.text import prefixed_ids
from sluicebox.operators.aggregates import profile_daily_keys
from sluicebox.operators.calendars import date_range, find_missing_days
from sluicebox.operators.columns import union_tagged
from sluicebox.operators.joins import salted_join
from sluicebox.plans.ads.social import (
    DAILY_KEYS,
    DAILY_TABLE_TYPES,
    build_daily_ad_rows,
)
from sluicebox.sinks.incremental import BatchTable, DailyTable
from sluicebox.sinks.output import Output, gold_table_name
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

FIRST_AD_DAY = date(2025, 1, 1)
DEFAULT_TODAY = date(2025, 4, 3)
# The ad platform displays account ids with this prefix; user input may include or omit it.
ACCOUNT_PREFIX = "act_"

_ACCOUNT_DAY_KEYS = ["account_id", "date_start"]


def ad_day_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_AD_DAY,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """List the missing days for each ad account, from ``start`` through yesterday.

    This is the backlog for the next fetch. Today is excluded because its data is incomplete.
    """
    social = read_table(spark, data_dir, "ad_insights").select(
        "account_id", "date_start"
    )
    search = read_table(spark, data_dir, "search_ad_rows").select(
        "account_id", "report_date"
    )
    columns = ["account_id", "pending_date"]
    channels = {"social": social.toDF(*columns), "search": search.toDF(*columns)}
    days = union_tagged(channels, "channel")
    yesterday = today - timedelta(1)
    return find_missing_days(
        days, ["channel", "account_id"], "pending_date", start, yesterday
    )


def ad_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FIRST_AD_DAY,
    today: date = DEFAULT_TODAY,
    accounts: str = "",
) -> DataFrame:
    """Append missing days through yesterday to the daily ads table and publish the gold table.

    This is the job to schedule. An account-day only counts as loaded once it has rows in the table,
    so the next run backfills late-arriving days and the history of new accounts. Loaded days are
    never rewritten. ``accounts`` limits the run to a comma-separated list of ids. Returns source
    row counts and spend per day and account.
    """
    output = Output.open(spark, output_dir)
    table = BatchTable(spark, output.path("ads_by_account_day"))
    insights = read_table(spark, data_dir, "ad_insights")
    insights = insights.filter(F.col("date_start").between(start, today - timedelta(1)))
    if accounts:
        prefixed_id = F.concat(F.lit(ACCOUNT_PREFIX), "account_id")
        requested_ids = prefixed_ids(F.lit(accounts), ACCOUNT_PREFIX)
        insights = insights.filter(F.array_contains(requested_ids, prefixed_id))

    loaded = table.read(_build_daily_schema()).select(_ACCOUNT_DAY_KEYS).distinct()
    pending = materialize(
        insights.select(_ACCOUNT_DAY_KEYS)
        .distinct()
        .join(loaded, _ACCOUNT_DAY_KEYS, "anti")
    )
    if days := [
        row.date_start for row in pending.select("date_start").distinct().collect()
    ]:
        run_no = len(table.batches()) + 1
        candidates = insights.filter(F.col("date_start").isin(days))
        new_insights = salted_join(
            candidates, pending, _ACCOUNT_DAY_KEYS, ["row_seq"], "left_semi"
        )
        daily_df = build_daily_ad_rows(new_insights, CodeLookup.read(spark, data_dir))
        table.append(daily_df.withColumn("run_no", F.lit(run_no)), run_no)
    output.report(
        "ads_by_account_day", runs=len(table.batches()), loaded_days=sorted(days)
    )
    return _aggregate_daily_totals(
        output.publish(
            table.read(_build_daily_schema()), gold_table_name("ads", "daily")
        )
    )


def ad_incremental_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FIRST_AD_DAY,
    first_run_through: date = date(2025, 2, 14),
    through: date = date(2025, 3, 31),
) -> DataFrame:
    """Rebuild the daily ads table by replaying two incremental runs, then publish it.

    The first run only sees rows ingested before the first row dated after ``first_run_through``.
    The second sees all rows but skips completed days, so their late-arriving rows are excluded.
    The job is idempotent: rerunning it on the same ``output_dir`` only resumes an interrupted load.
    Returns source row counts and spend per day and account.
    """
    insights = read_table(spark, data_dir, "ad_insights")
    later_insights = insights.filter(F.col("date_start") > first_run_through)
    (cutoff,) = later_insights.agg(F.min("row_seq")).first()
    first_run_insights = (
        insights if cutoff is None else insights.filter(F.col("row_seq") < cutoff)
    )

    table = DailyAdsTable(
        Output.open(spark, output_dir), CodeLookup.read(spark, data_dir)
    )
    table.load(first_run_insights, start, first_run_through, run_no=1)
    table.load(insights, start, through, run_no=2)
    return _aggregate_daily_totals(table.publish())


class DailyAdsTable:
    """The typed ``ads_daily`` table, partitioned by day, with each row tagged by its load run."""

    def __init__(self, output: Output, codes: CodeLookup):
        self._out, self._codes = output, codes
        self._table = DailyTable(output.spark, output.path("ads_daily"), "date_start")

    def load(
        self, insights: DataFrame, start: date, through: date, run_no: int
    ) -> None:
        """Load the pending days in the date range. Days with no rows are also marked complete.

        The rollup and the write share one shuffle. Only days with many duplicates or a hot key use
        two, because map-side aggregation is then worth the extra shuffle.
        """
        pending_days = self._table.pending(date_range(start, through))
        new_insights = insights.filter(F.col("date_start").isin(pending_days))
        sizes, preaggregate_days = profile_daily_keys(
            new_insights, DAILY_KEYS, "date_start"
        )
        failed_days = self._write(
            insights, set(pending_days) - preaggregate_days, run_no, sizes
        )
        if preaggregate_days:
            failed_days = sorted(
                failed_days + self._write(insights, preaggregate_days, run_no)
            )
        self._out.report(
            "ads_daily", success=not failed_days, run_no=run_no, failed_days=failed_days
        )

    def publish(self) -> DataFrame:
        """Overwrite the gold table with all completed days."""
        completed_df = self._table.read(_build_daily_schema())
        return self._out.publish(completed_df, gold_table_name("ads", "daily_rebuilt"))

    def _write(
        self,
        insights: DataFrame,
        days: set[date],
        run_no: int,
        sizes: Mapping[date, int] | None = None,
    ) -> list[date]:
        df = build_daily_ad_rows(insights, self._codes, sizes).withColumn(
            "run_no", F.lit(run_no)
        )
        return self._table.load(df, days, rebalance=not sizes)


def _build_daily_schema() -> StructType:
    types = {**DAILY_TABLE_TYPES, "run_no": "int"}
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def _aggregate_daily_totals(gold_df: DataFrame) -> DataFrame:
    return gold_df.groupBy("date_start", "account_id", "run_no").agg(
        F.sum("source_rows").alias("source_rows"), F.sum("totalcost").alias("totalcost")
    )
