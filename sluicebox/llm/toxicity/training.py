"""Train a toxicity classifier with weak supervision.

1. Build voters (labelling functions) from the predefined lexicons and patterns, plus terms learned
   from the labelled documents.
2. Apply all voters to every document and fit a label model to the vote pattern counts.
3. Label the corpus with the model's posteriors and train a linear classifier on those labels.
   Through co-occurrence, the classifier also learns terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named
from sluicebox.llm.text import SPACES, sanitize_text
from sluicebox.llm.toxicity.classifier import ToxicityClassifier, fit_classifier
from sluicebox.llm.toxicity.label_model import LabelModel, fit_label_model
from sluicebox.llm.toxicity.terms import select_discriminative_terms
from sluicebox.llm.toxicity.voters import PATTERNS, voter_names, with_votes
from sluicebox.storage import materialize

# Bottom-k MinHash sketch over word shingles. An example is a near-duplicate if at least half of
# the hashes in its sketch also appear in the sketches of earlier examples.
SKETCH_SIZE = 8
SKETCH_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the voter names and the label model fitted to their votes."""

    classifier: ToxicityClassifier
    voters: list[str]
    label_model: LabelModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    patterns: Mapping[str, str] = PATTERNS,
    examples_per_class: int = 10_000,
    max_terms: int = 5_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on ``docs`` and optional ``labels`` (an id, and 1 for toxic or 0 for clean).

    Voting and the label model use every document. Terms and weights are fitted on a hash-based
    sample of at most ``examples_per_class`` rows per class. Up to ``max_terms`` terms are selected
    from the labels, and up to ``max_terms`` more from the posteriors. Only this bounded data and
    the vote pattern counts are collected to the driver.

    Labels with a null value or id are ignored, and an id with conflicting labels is treated as
    toxic. Exact and near-duplicate texts count as one example. If there is no training signal,
    the model gives every text the same low score.
    """
    doc_id = named(id_column).alias("doc_id")
    texts = docs.select(doc_id, sanitize_text(named(text_column)).alias("text"))
    if labels is None:
        labels = docs.select(named(id_column), F.lit(0).alias(label_column)).limit(0)
    is_toxic = named(label_column).cast("double") >= 0.5
    gold_labels = labels.select(doc_id, is_toxic.cast("double").alias("label")).dropna()
    gold_labels = gold_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    gold_labels = materialize(
        gold_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    learned_terms = select_discriminative_terms(
        _sample_examples(texts, gold_labels, "doc_id", examples_per_class), max_terms
    )

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    votes = (
        with_votes(hashed, patterns, learned_terms)
        .drop("text")
        .join(gold_labels, "doc_id", "left")
    )
    # Deduplicate by text so that heavily repeated documents do not dominate the vote counts.
    votes = materialize(
        votes.groupBy("text_hash", "votes").agg(F.max("label").alias("label"))
    )
    voters = voter_names(patterns)
    label_model, posteriors = _compute_posteriors(votes, len(voters))
    training_labels = votes.join(F.broadcast(posteriors), "votes").select(
        "text_hash", F.coalesce("label", "posterior").alias("label")
    )

    examples = _sample_examples(
        hashed, training_labels, "text_hash", examples_per_class
    )
    terms = list(
        dict.fromkeys(
            [*select_discriminative_terms(examples, max_terms), *learned_terms]
        )
    )
    return ToxicityModel(fit_classifier(examples, terms), voters, label_model)


def _compute_posteriors(
    votes: DataFrame, voter_count: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed vote pattern."""
    label = F.col("label")
    count_exprs = (
        F.count_if(condition) for condition in (label == 0, label == 1, label.isNull())
    )
    pattern_counts = votes.groupBy("votes").agg(*count_exprs).toArrow().sort_by("votes")
    patterns, clean, toxic, unlabelled = (
        column.to_numpy() for column in pattern_counts.columns
    )

    bits = patterns[:, None] >> np.arange(voter_count) & 1
    labelled = np.array([clean, toxic])
    model = fit_label_model(bits, labelled, unlabelled)
    posteriors = pa.table(
        {"votes": patterns, "posterior": model.posterior(bits, labelled)}
    )
    return model, votes.sparkSession.createDataFrame(posteriors)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, key: str, per_class: int
) -> DataFrame:
    """Return a bounded stratified sample of ``text`` and ``label`` with a sampling ``weight``."""
    is_toxic = F.col("label") >= 0.5
    class_counts = dict(labels.groupBy(is_toxic).count().collect())
    toxic, clean = (
        _sample_by_hash(
            labels.filter(is_toxic == label), key, per_class, class_counts.get(label, 0)
        )
        for label in (True, False)
    )
    joined = texts.select(key, "text").join(
        F.broadcast(materialize(toxic.union(clean))), key
    )
    sample = joined.groupBy(key, "label", "weight").agg(F.max("text").alias("text"))
    return _drop_near_duplicates(
        materialize(sample.withColumn("draw", F.xxhash64(key)))
    )


def _sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows by key hash; ``weight`` is the inverse sampling rate."""
    weight = max(1.0, total_rows / sample_size)
    key_hash = F.xxhash64(key)
    # Prefilter to about twice the sample size, or every task would send its own top N to the limit.
    candidates = df.filter(key_hash / 2.0**64 + 0.5 <= 2 / weight)
    return (
        candidates.orderBy(key_hash, key)
        .limit(sample_size)
        .withColumn("weight", F.lit(weight))
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group, so shared words do not appear discriminative."""
    words = F.col("words")
    shingles = F.transform(
        words, lambda _, i: F.xxhash64(F.slice(words, i + 1, SKETCH_WORDS))
    )
    sketches = sample.select(
        "draw", F.split("text", f"[{SPACES}]+").alias("words")
    ).select(
        "draw",
        F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH_SIZE).alias(
            "sketch"
        ),
    )
    owner = F.struct("draw", F.size("sketch").alias("size")).alias("owner")
    representatives = (
        sketches.select(owner, F.explode_outer("sketch").alias("run"))
        .groupBy("run")
        .agg(F.min("owner").alias("owner"))
        .groupBy("owner")
        .count()
        .filter(2 * F.col("count") > F.col("owner.size"))
    )
    return sample.join(
        F.broadcast(materialize(representatives.select("owner.draw"))), "draw"
    )
