"""A linear classifier over term features, trained on probabilistic labels."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named
from sluicebox.llm.text import sanitize_text
from sluicebox.llm.toxicity.terms import match_terms
from sluicebox.storage import cached

# Thresholds for features pooled over all terms, so rare terms benefit from the others' signal:
# at least N matching words, and multiple matches with a density of at least one per N words.
MATCH_STEPS = (1, 2, 3, 5)
DENSITY_STEPS = (1000, 300, 100)
# L2 penalty weight, in units of training rows.
REGULARIZATION_STRENGTH = 0.3
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityClassifier:
    """A JSON-serializable linear model: one weight per term, then one per pooled feature.

    A score depends only on the text. Null or empty text scores the same as text with no matches.
    """

    terms: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def scores(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``is_toxic`` for each input row."""
        scored = self._scored(docs, named(id_column).alias("doc_id"), text_column)
        return scored.withColumn("is_toxic", F.col("score") >= THRESHOLD)

    def drop_toxic(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out toxic rows without a shuffle, preserving all columns and duplicates."""
        scored = self._scored(docs, F.struct("*").alias("row"), text_column)
        return scored.filter(F.col("score") < THRESHOLD).select("row.*")

    def _scored(
        self, docs: DataFrame, passthrough: Column, text_column: str
    ) -> DataFrame:
        matches = match_terms(sanitize_text(named(text_column)), self.terms)
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        features = _feature_indices(F.col("matches"), len(self.terms))
        log_odds = F.aggregate(
            features, F.lit(self.intercept), lambda acc, idx: acc + weights[idx]
        )
        matched = docs.select(passthrough, matches.alias("matches"))
        return matched.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("matches")


def fit_classifier(examples: DataFrame, terms: Sequence[str]) -> ToxicityClassifier:
    """Fit logistic regression on a bounded table of ``text``, ``label`` (0 to 1) and ``weight``."""
    num_features = len(terms) + len(MATCH_STEPS) + len(DENSITY_STEPS)
    toxic_weight = F.sum(F.col("weight") * F.col("label"))
    clean_weight = F.sum(F.expr("weight * (1 - label)"))
    if not terms:
        positive, negative = (
            total or 0 for total in examples.agg(toxic_weight, clean_weight).first()
        )
        return ToxicityClassifier(
            [], [0.0] * num_features, math.log((positive + 1) / (negative + 9))
        )

    matched = examples.withColumn("matches", match_terms(F.col("text"), terms))
    active_features = F.sort_array(_feature_indices(F.col("matches"), len(terms))).cast(
        "array<string>"
    )
    # A row with label p counts as toxic with weight p and as clean with weight 1 - p. The sample
    # has few distinct feature sets, and a single sorted partition makes the fit deterministic.
    training_rows = (
        matched.groupBy(active_features.alias("present"))
        .agg(
            F.array(F.round(clean_weight, 6), F.round(toxic_weight, 6)).alias("weights")
        )
        .select("present", F.posexplode("weights").alias("label", "weight"))
        .repartition(1)
        .sortWithinPartitions("present", "label")
    )
    vocabulary = [str(idx) for idx in range(num_features)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "present", "features"
    ).transform(training_rows)
    with cached(vectors):
        (total,) = vectors.agg(F.sum("weight")).first()
        model = LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION_STRENGTH / total,
            standardization=False,
            maxIter=40,
        ).fit(vectors)
    return ToxicityClassifier(
        list(terms), model.coefficients.toArray().tolist(), model.intercept
    )


def _feature_indices(matches: Column, num_terms: int) -> Column:
    """Return the indices of a text's active features."""
    num_matches = F.size(matches["terms"])
    conditions = [num_matches >= step for step in MATCH_STEPS]
    conditions += [
        (num_matches > 1) & (num_matches >= matches["words"] / step)
        for step in DENSITY_STEPS
    ]
    pooled_indices = F.array(
        *(F.when(cond, idx) for idx, cond in enumerate(conditions, num_terms))
    )
    return F.array_union(matches["terms"], F.array_compact(pooled_indices))
