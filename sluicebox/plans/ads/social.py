"""Social ad metrics by ad, day, age and gender."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.numbers import number_or_zero, plain_decimal
from sluicebox.functions.text import last_segment
from sluicebox.operators.aggregates import rollup, rollup_by_day
from sluicebox.operators.columns import conform_to_schema
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table, repartition_if_small

AUDIENCE_KEYS = ("ad_id", "date_start", "age", "gender")
DAILY_KEYS = (*AUDIENCE_KEYS, "account_id")
CUSTOM_CONVERSION_PREFIX = "offsite_conversion.custom."
# The action types that get a count and a unit cost column in the daily table.
REPORTED_ACTIONS = (
    "lead",
    "offsite_conversion.fb_pixel_lead",
    "onsite_conversion.lead_grouped",
    "onsite_conversion.messaging_conversation_started_7d",
    "post_engagement",
    "post_reaction",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_ATTRIBUTES = ("account_name", "ad_name", "adset_name", "campaign_name", "objective")
_ACTION_SUFFIXES = {
    action_type.replace(".", "_"): action_type for action_type in REPORTED_ACTIONS
}
_ACTION_COUNTS = tuple(f"actions_{suffix}" for suffix in _ACTION_SUFFIXES)
_ACTION_COSTS = tuple(f"cost_per_action_type_{suffix}" for suffix in _ACTION_SUFFIXES)
_COUNTS = (
    "source_rows",
    "clicks",
    "impressions",
    "reach",
    *_ACTION_COUNTS,
    "conversion_count",
)
_AMOUNTS = ("totalcost", "conversion_value")
_RATIOS = ("ctr", "frequency", *_ACTION_COSTS)

DAILY_TABLE_TYPES = {
    "date_start": "date",
    "account_id": "bigint",
    "ad_id": "bigint",
    **dict.fromkeys(("age", "gender", *_ATTRIBUTES, "conversion_name"), "string"),
    **dict.fromkeys(_COUNTS, "bigint"),
    **dict.fromkeys((*_AMOUNTS, *_RATIOS), "double"),
}


def ad_demographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed daily ads table: one row per account, ad, day, age and gender.

    Counts and spend are summed, ratios and unit costs are averaged, and names come from the first
    row that has them. Missing or non-numeric metrics are treated as 0.
    """
    insights = repartition_if_small(read_table(spark, data_dir, "ad_insights"), "ad_id")
    return build_daily_ad_rows(insights, CodeLookup.read(spark, data_dir))


def ad_custom_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate custom conversions by ad, day, age and gender, and look up their names.

    Only the first custom conversion in each row is counted, and rows without one are excluded.
    Conversions without a label are named 'custom_<code>'.
    """
    insights = read_table(spark, data_dir, "ad_insights")
    conversion_rows = insights.filter(F.exists("actions", _is_custom_conversion))
    totals = rollup(
        conversion_rows.withColumns(_extract_conversion_fields()).withColumns(
            _parse_conversion_metrics()
        ),
        AUDIENCE_KEYS,
        order_by="row_seq",
        sums=["conversion_count", "conversion_value"],
        firsts=["conversion_code"],
    )
    return _conform_to_daily_schema(totals, CodeLookup.read(spark, data_dir)).select(
        *AUDIENCE_KEYS, "conversion_name", "conversion_count", "conversion_value"
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of row-level spend per ad account.

    Each task reduces its rows to a small quantile sketch, avoiding a full sort of large accounts.
    """
    insights = read_table(spark, data_dir, "ad_insights").withColumn(
        "spend", plain_decimal("spend")
    )
    quantiles = F.percentile_approx(
        "spend", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = insights.groupBy("account_id").agg(
        F.count("spend").alias("numbers"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        *(F.get(quantiles, index).alias(name) for index, name in enumerate(QUANTILES)),
    )
    return summary.filter(F.col("numbers") > 0)


def build_daily_ad_rows(
    insights: DataFrame, codes: CodeLookup, sizes: Mapping[date, int] | None = None
) -> DataFrame:
    """Aggregate raw insights to the DAILY_TABLE_TYPES schema.

    Rows with no ad, age or gender are dropped. If per-day ``sizes`` are given, the output is
    clustered by day, ready for a date-partitioned write.
    """
    action_columns = {
        f"{array_column}_{suffix}": _get_action_value(array_column, action_type)
        for array_column in ("actions", "cost_per_action_type")
        for suffix, action_type in _ACTION_SUFFIXES.items()
    }
    metrics = (
        *action_columns,
        "totalcost",
        "clicks",
        "impressions",
        "reach",
        "ctr",
        "frequency",
    )
    parsed_metrics = {name: number_or_zero(name) for name in metrics}
    rows = (
        insights.withColumnRenamed("spend", "totalcost")
        .withColumns(action_columns | _extract_conversion_fields())
        .withColumns(
            parsed_metrics | _parse_conversion_metrics() | {"source_rows": F.lit(1)}
        )
    )
    rollup_fn = (
        partial(rollup_by_day, day="date_start", sizes=sizes) if sizes else rollup
    )
    totals = rollup_fn(
        rows,
        DAILY_KEYS,
        order_by="row_seq",
        sums=[*_COUNTS, *_AMOUNTS],
        means=_RATIOS,
        firsts=[*_ATTRIBUTES, "conversion_code"],
    )
    return _conform_to_daily_schema(totals, codes)


def _conform_to_daily_schema(totals: DataFrame, codes: CodeLookup) -> DataFrame:
    labelled = codes.attach(totals, "conversion", "conversion_code", label="label")
    conversion_name = F.coalesce("label", F.concat(F.lit("custom_"), "conversion_code"))
    enriched = labelled.withColumn("conversion_name", conversion_name)
    return conform_to_schema(
        enriched,
        DAILY_TABLE_TYPES,
        zero_filled=["conversion_count", "conversion_value"],
    )


def _extract_conversion_fields() -> dict[str, Column]:
    """Return expressions for the code, count and value of a row's first custom conversion."""
    conversion = arrays.first_where("actions", _is_custom_conversion)
    return {
        "conversion_code": last_segment(conversion["action_type"], "."),
        "conversion_count": conversion["value"],
        "conversion_value": _get_action_value(
            "action_values", conversion["action_type"]
        ),
    }


def _parse_conversion_metrics() -> dict[str, Column]:
    # Sum counts as decimals: a floating-point sum could be off by one when truncated to an integer.
    return {
        "conversion_count": plain_decimal("conversion_count", "decimal(38,18)"),
        "conversion_value": plain_decimal("conversion_value"),
    }


def _is_custom_conversion(action: Column) -> Column:
    return action["action_type"].startswith(CUSTOM_CONVERSION_PREFIX)


def _get_action_value(array_column: str, action_type: Column | str) -> Column:
    return arrays.find_by_field(array_column, "action_type", action_type)["value"]
