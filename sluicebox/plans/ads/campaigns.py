"""Campaign cost per lead and revenue attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.numbers import MICROS_PER_UNIT, plain_decimal
from sluicebox.operators.columns import with_pushdown_barrier, union_tagged
from sluicebox.operators.dedupe import distinct_then_select
from sluicebox.operators.timeline import aggregate_events_as_of
from sluicebox.plans.contacts.identity import email_key
from sluicebox.plans.deals.versions import current_deals
from sluicebox.plans.webhooks.events import event_day
from sluicebox.session import map_concurrently
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

ACTION_LISTS = ("actions", "action_values", "cost_per_action_type")


def campaign_cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly social and search spend, converted leads and cost per lead by campaign.

    Campaign name is the only key the sources share. Refetched ad rows and redelivered events are
    deduplicated.
    """

    def read_campaign_rows(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table).drop("row_seq")
        return df.filter(F.col("campaign_name") != "")

    insights = read_campaign_rows("ad_insights").withColumns(
        {name: _normalize_actions(name) for name in ACTION_LISTS}
    )
    social = distinct_then_select(insights, "campaign_name", "date_start", "spend")
    search = (
        read_campaign_rows("search_ad_rows")
        .filter(F.col("report") == "campaign")
        .distinct()
    )
    leads = read_campaign_rows("webhook_events").filter(
        F.col("event_type") == "converted"
    )
    sources = {
        "social": social.select(
            "campaign_name",
            F.col("date_start").alias("day"),
            plain_decimal("spend").alias("spend"),
        ),
        "search": search.select(
            "campaign_name",
            F.col("report_date").alias("day"),
            F.col("cost_micros").cast("double"),
        ),
        "leads": leads.select(
            "campaign_name", event_day().alias("day"), "event_id"
        ).distinct(),
    }
    monthly_totals = (
        union_tagged(sources, "side")
        .groupBy("campaign_name", F.trunc("day", "month").alias("month_start"))
        .agg(
            fill_null(F.sum("spend"), 0.0).alias("social_spend"),
            fill_null(F.sum("cost_micros") / MICROS_PER_UNIT, 0.0).alias(
                "search_spend"
            ),
            F.count("event_id").alias("leads"),
        )
    )
    total_spend = F.col("social_spend") + F.col("search_spend")
    return monthly_totals.withColumn(
        "cost_per_lead", F.try_divide(total_spend, "leads")
    )


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each won deal to a campaign, using last-touch attribution as of its close time.

    A touchpoint is an event in the deal's tenant that has a campaign name and matches one of the
    contact's emails. Deals with no touchpoint are kept, so the amounts sum to total won revenue.
    """
    inputs = [
        _get_won_deals(read_table(spark, data_dir, "deals")),
        _extract_contact_emails(read_table(spark, data_dir, "contacts")),
        _extract_touchpoints(read_table(spark, data_dir, "webhook_events")),
    ]
    won_deals, emails, touchpoints = map_concurrently(spark, materialize, inputs)
    close_times = won_deals.select(
        "tenant", "contact_id", "close_time", "deal_id"
    ).dropna()
    attributions = aggregate_events_as_of(
        probes=close_times.toDF("scope", "owner", "at", "probe"),
        links=emails.toDF("scope", "owner", "address"),
        events=touchpoints.toDF("scope", "address", "at", "event"),
    )
    return won_deals.join(
        attributions, F.col("deal_id") == F.col("probe"), "left"
    ).select(
        "deal_id",
        "tenant",
        "amount",
        "latest.*",
        fill_null("events", 0).alias("touches"),
    )


def _normalize_actions(column: str) -> Column:
    """Normalize an actions array so that null and empty arrays compare equal."""
    field_arrays = (F.col(column)[field] for field in ("action_type", "value"))
    return F.array(*(F.coalesce(values, F.array()) for values in field_arrays))


def _get_won_deals(deals: DataFrame) -> DataFrame:
    current = current_deals(
        deals, "tenant", "status", "amount", "contact_id", "close_time"
    )
    return current.filter(F.col("status") == "won")


def _extract_contact_emails(contacts: DataFrame) -> DataFrame:
    emails = F.explode(F.transform("emails", email_key)).alias("email")
    return contacts.select("tenant", "contact_id", emails).dropna().distinct()


def _extract_touchpoints(events: DataFrame) -> DataFrame:
    eligible = events.filter(F.col("campaign_name") != "").dropna(
        subset=["email", "occurred_at"]
    )
    touchpoint = F.struct("event_id", "campaign_name").alias("touch")
    normalized = with_pushdown_barrier(eligible, "email", email_key("email")).dropna(
        subset="email"
    )
    return normalized.select("tenant", "email", "occurred_at", touchpoint).distinct()
