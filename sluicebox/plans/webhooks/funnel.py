"""Lead funnel analysis, from first conversion through opportunity to sale."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.dates import utc_date
from sluicebox.operators.joins import salted_join
from sluicebox.plans.contacts.identity import email_key
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

# Event types in funnel order.
FUNNEL_STEPS = ("converted", "opportunity", "sale")

_LEAD_KEYS = ["tenant", "email"]
_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def lead_funnel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts, sale rate and mean days to sale per tenant and monthly cohort.

    Leads are keyed by tenant and email, and assigned to a cohort by their first conversion. Each
    step uses the earliest matching event at or after the previous step, with no time limit.
    """
    events = read_table(spark, data_dir, "webhook_events").select(
        "tenant",
        email_key("email").alias("email"),
        "event_type",
        F.unix_micros(F.coalesce("occurred_at", "received_at")).alias("time"),
    )
    leads = _compute_step_timestamps(events.dropna(subset="email"))
    cohort_month = F.trunc(utc_date(F.timestamp_micros("converted")), "month").alias(
        "cohort_month"
    )
    days_to_sale = (F.col("sale") - F.col("converted")) / _MICROS_PER_DAY
    return leads.groupBy("tenant", cohort_month).agg(
        F.count("*").alias("leads"),
        F.count("opportunity").alias("opportunities"),
        F.count("sale").alias("sales"),
        (100 * F.count("sale") / F.count("*")).alias("sale_percent"),
        F.avg(days_to_sale).alias("mean_days_to_sale"),
    )


def _compute_step_timestamps(events: DataFrame) -> DataFrame:
    """Return one row per lead with the time each funnel step was reached, or null if it was not.

    Each step uses a join and a min aggregate to avoid collecting a hot key's events into an array.
    """
    event_type = F.col("event_type")
    first_step = FUNNEL_STEPS[0]
    leads = (
        events.filter(event_type == first_step)
        .groupBy(_LEAD_KEYS)
        .agg(F.min("time").alias(first_step))
    )
    for previous_step, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:]):
        leads = materialize(leads)
        step_times = (
            salted_join(events.filter(event_type == step), leads, _LEAD_KEYS, ["time"])
            .filter(F.col("time") >= F.col(previous_step))
            .groupBy(_LEAD_KEYS)
            .agg(F.min("time").alias(step))
        )
        leads = leads.join(step_times, _LEAD_KEYS, "left")
    return leads
