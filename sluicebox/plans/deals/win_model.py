"""A scorecard model for deal win probability.

Each feature value adds a weight to the base log-odds: the difference between its own log-odds and
the base. Each win rate is shrunk toward the base rate, with the prior strength estimated per
feature from the variance between its values' rates beyond sampling noise (empirical Bayes), so
uninformative features get weights near zero. Training is one aggregation over integer counts: it
needs no iterations and produces the same model regardless of partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import fill_null
from sluicebox.functions.numbers import finite_or_null
from sluicebox.operators.columns import create_literal_df, unpivot_to_cells
from sluicebox.operators.joins import lookup_join
from sluicebox.plans.deals.versions import current_deals
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

FEATURES = (
    "origin_id",
    "owner_id",
    "funnel_id",
    "channel",
    "amount_band",
    "product_band",
)
INTERCEPT = "intercept"
HOLDOUT_MODULUS = 5
# Bounds on the prior strength, expressed as a pseudo-count of deals at the base win rate.
MIN_REGULARIZATION = 2.0
MAX_REGULARIZATION = 200.0
ROC_BINS = 10_000


def deal_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a win probability model on closed deals, and score all won, lost and open deals.

    Every fifth closed deal is held out. Saves the model as a table and reports its test metrics.
    """
    out = Output.open(spark, output_dir)
    status = F.col("status")
    split = (
        F.when(status == "open", "score")
        .when(F.col("deal_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    featurized = with_features(read_table(spark, data_dir, "deals"))
    eligible = current_deals(featurized, "status", *FEATURES).filter(
        status.isin("won", "lost", "open")
    )
    deals = checkpoint(
        eligible.withColumns({"data_split": split, "won": status == "won"})
    )
    model = out.table(train(deals.filter(F.col("data_split") == "train")), "win_model")
    scored = score(deals, model).select(
        "deal_id", "status", "data_split", "win_probability"
    )
    scores = out.table(scored, "win_scores")
    test_scores = scores.filter(F.col("data_split") == "test")
    out.report(
        "win_model",
        **area_under_roc(test_scores, F.col("win_probability"), status == "won"),
    )
    return scores


def with_features(deals: DataFrame) -> DataFrame:
    """Add the binned features: the amount in log2 bins, and the product count capped at 5."""
    return deals.withColumns(
        {
            "amount_band": F.floor(F.log2(finite_or_null("amount"))).cast("string"),
            "product_band": F.least(arrays.length("products"), F.lit(5)).cast("string"),
        }
    )


def train(closed_deals: DataFrame) -> DataFrame:
    """Fit on deals with FEATURES and a boolean ``won``, returning (feature, value, weight) rows."""
    total_deals, total_wins = closed_deals.agg(F.count("*"), F.count_if("won")).first()
    base_rate = (total_wins + 1) / (total_deals + 2)
    noise_variance = base_rate * (1 - base_rate)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    counts = (
        unpivot_to_cells(closed_deals, FEATURES, ["won"])
        .groupBy(F.col("column_name").alias("feature"), F.col("cell").alias("value"))
        .agg(F.count("*").alias("deals"), F.count_if("won").alias("wins"))
    )
    deal_count = F.col("deals")
    win_count = F.col("wins")
    # Sum as decimals for determinism, because floating-point addition is order-dependent.
    excess_variance = (
        (win_count - deal_count * base_rate) ** 2 / deal_count - noise_variance
    ).cast("decimal(28,9)")
    prior_variance = F.sum(excess_variance).cast("double") / F.sum(deal_count)
    prior_strength = noise_variance / F.greatest(
        prior_variance, F.lit(noise_variance / MAX_REGULARIZATION)
    )
    prior_strengths = counts.groupBy("feature").agg(
        F.greatest(prior_strength, F.lit(MIN_REGULARIZATION)).alias("pull")
    )

    smoothed_rate = (win_count + F.col("pull") * base_rate) / (
        deal_count + F.col("pull")
    )
    weights = counts.join(F.broadcast(prior_strengths), "feature").select(
        "feature",
        "value",
        (F.log(smoothed_rate / (1 - smoothed_rate)) - base_log_odds).alias("weight"),
    )
    schema = "feature string, value string, weight double"
    return weights.union(
        create_literal_df(
            closed_deals.sparkSession, [(INTERCEPT, None, base_log_odds)], schema
        )
    )


def score(deals: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``win_probability`` using a stored model. Unseen feature values get zero weight."""
    log_odds = F.lit(model.filter(F.col("feature") == INTERCEPT).first()["weight"])
    weighted = deals
    for feature in FEATURES:
        weights = model.filter(F.col("feature") == feature)
        weight_column = f"{feature}_weight"
        weighted = lookup_join(
            weighted,
            feature,
            weights,
            "value",
            {weight_column: "weight"},
            null_safe=True,
        )
        log_odds += fill_null(weight_column, 0.0)
    return weighted.select(
        *deals.columns, (1 / (1 + F.exp(-log_odds))).alias("win_probability")
    )


def area_under_roc(
    scored: DataFrame, probability: Column, label: Column
) -> dict[str, float | None]:
    """Return the row count and the ROC AUC, which is None unless both classes are present.

    The AUC is approximate: probabilities in the same one of ROC_BINS bins are treated as ties.
    """
    bins = scored.groupBy(F.floor(probability * ROC_BINS).alias("bin")).agg(
        F.count_if(label).cast("double").alias("wins"),
        F.count_if(~label).alias("losses"),
    )
    wins, losses = F.col("wins"), F.col("losses")
    # The unpartitioned window runs over the aggregated bins, not the input rows.
    losses_below = F.sum(losses).over(Window.orderBy("bin")) - losses / 2
    auc = F.try_divide(F.sum(wins * F.col("outranked")), F.sum(wins) * F.sum(losses))
    metrics = bins.withColumn("outranked", losses_below).agg(
        fill_null(F.sum(wins + losses), 0).cast("bigint").alias("rows"),
        auc.alias("auc_estimate"),
    )
    return metrics.first().asDict()
