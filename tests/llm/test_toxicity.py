"""Test the label model on simulated labeling functions and the classifier on held-out rows.

All toxic texts are synthetic test data.
"""

import json
import random
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicebox.llm.toxicity.classifier import ToxicityClassifier
from sluicebox.llm.toxicity.label_model import fit_label_model
from sluicebox.llm.toxicity.terms import match_terms, select_discriminative_terms
from sluicebox.llm.toxicity.training import train_toxicity
from sluicebox.llm.toxicity.voters import with_votes
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text
from tests.support.compare import assert_column_function, assert_rows_equal

LABELS_SCHEMA = "doc_id long, toxic int"
KNOWN_INSULTS = ["idiot", "Moron!", "loser,", "pathetic", "scum", "trash"]
NEW_INSULTS = ["grokle", "snarfblat", "zlotwit", "quib", "wrumple", "xandrip"]


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(10, 200)).split() + rng.choices(
        insults, k=4
    )
    rng.shuffle(words)
    return " ".join(words)


def count_vote_patterns(votes, labels):
    """Return the distinct vote patterns, their per-label counts and their unlabeled (-1) counts."""
    patterns, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    *labeled_counts, unlabeled_counts = (
        np.bincount(pattern_ids, labels == label) for label in (0, 1, -1)
    )
    return patterns, np.array(labeled_counts), unlabeled_counts


@pytest.fixture(scope="module")
def classifier(spark):
    """Train a classifier on data where a third of the rows are near-duplicates of one toxic text."""
    texts = [
        (
            generate_toxic_text(n, NEW_INSULTS)
            if n % 8 == 0
            else generate_text(n, 20 + n % 150)
        )
        for n in range(800)
    ]
    texts += [f"{texts[0]} harmless weather {n}" for n in range(400)]
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(0, 1200, 3)]
    labels += [(None, 1), (1, None), (0, 0), (5000, 1)]
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return train_toxicity(docs, labels_df, examples_per_class=300).classifier


def test_label_model_recovers_accuracies_and_detects_correlated_labeling_function():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(60_000) < 0.2).astype(int)
    rates = np.array(
        [[0.02, 0.05, 0.01, 0.03, 0.02, 0.3], [0.7, 0.6, 0.5, 0.8, 0.6, 0.3]]
    )
    votes = (rng.random((len(true_labels), 6)) < rates[true_labels]).astype(int)
    correlated_votes = np.where(rng.random(len(true_labels)) < 0.97, votes[:, 1], 0)
    labels = np.where(rng.random(len(true_labels)) < 0.05, true_labels, -1)

    model = fit_label_model(
        *count_vote_patterns(np.column_stack([votes, correlated_votes]), labels)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert np.allclose(model.rates[:, :6], rates, atol=0.03)
    assert model.parents[6] == 1 or model.parents[1] == 6
    p_correlated, p_independent = model.posterior(
        np.array([[0, 1, 0, 0, 0, 0, 1], [1, 1, 0, 1, 0, 0, 1]])
    )
    assert p_correlated < 0.2 and p_independent > 0.9


def test_unlabeled_rows_do_not_override_labels_of_low_coverage_group():
    rng = np.random.default_rng(1)
    # Row order: clean, clean with false-positive votes, toxic and flagged by many labeling
    # functions, then toxic and flagged by only a few.
    false_positives = [[0, 0, 0, 0, 0, 0, 1, 0, 0]] * 1200 + [
        [0, 0, 0, 0, 0, 0, 1, 1, 0]
    ] * 200
    high_coverage = rng.random((20_000, 9)) < [0.7] * 7 + [1, 1]
    low_coverage = [[0, 0, 0, 0, 0, 0, 1, 1, 1]] * 3000
    votes = np.vstack(
        [np.zeros((200_000, 9), int), false_positives, high_coverage, low_coverage]
    )
    labels = np.where(
        rng.random(len(votes)) < 0.02, np.arange(len(votes)) >= 201_400, -1
    )

    patterns, labeled_counts, unlabeled_counts = count_vote_patterns(votes, labels)
    posteriors = fit_label_model(patterns, labeled_counts, unlabeled_counts).posterior(
        patterns, labeled_counts
    )
    by_pattern = dict(zip(map(tuple, patterns), posteriors))
    assert (
        by_pattern[tuple(low_coverage[0])] > 0.95
        and by_pattern[tuple(false_positives[0])] < 0.05
    )


def test_classifier_generalizes_without_overfitting_to_near_duplicates(
    spark, classifier
):
    texts = [generate_toxic_text(n, NEW_INSULTS) for n in range(2000, 2100)]
    texts += [
        f"{generate_text(n, n % 900)} harmless weather" for n in range(3000, 3100)
    ]
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    restored = ToxicityClassifier(**json.loads(json.dumps(asdict(classifier))))
    expected = [(doc_id, doc_id < 100) for doc_id in range(200)]
    assert_rows_equal(restored.scores(docs).drop("score"), expected)


def test_edge_case_rows_score_low_and_are_retained(docs, rows, classifier):
    low_score_flags = classifier.scores(docs).select(
        "doc_id", F.col("score").between(0, 0.1)
    )
    assert_rows_equal(low_score_flags, [(row[0], True) for row in rows])
    assert_rows_equal(
        classifier.drop_toxic(docs), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )


def test_learns_new_terms_from_cooccurrence_without_labels(spark):
    texts = [generate_text(n, 80) for n in range(600)]
    texts += [
        f"{generate_toxic_text(n, KNOWN_INSULTS)} {NEW_INSULTS[n % 3]}"
        for n in range(600, 680)
    ]
    model = train_toxicity(documents(spark, [(None, text, None) for text in texts]))
    unseen_df = documents(
        spark,
        [
            (1, generate_toxic_text(1, NEW_INSULTS[:3]), None),
            (2, generate_text(9999, 80), None),
        ],
    )
    assert_rows_equal(
        model.classifier.scores(unseen_df).drop("score"), [(1, True), (2, False)]
    )
    false_positive_rate, recall = model.label_model.rates[
        :, model.voters.index("stupidity")
    ]
    assert false_positive_rate < 0.01 and recall > 0.6


def test_predicts_non_toxic_without_positive_examples(spark, docs, rows):
    model = train_toxicity(docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA))
    assert_rows_equal(
        model.classifier.scores(docs).drop("score"), [(row[0], False) for row in rows]
    )


def test_term_selection_handles_partitions_with_few_or_no_words(spark):
    rows = [("Quib quib quib!", 1.0)] * 6 + [
        ("", 0.0),
        (" ... ", 0.0),
        ("fine.", 0.0),
    ] * 4
    examples_df = spark.createDataFrame(rows, ["text", "label"]).repartition(8, "text")
    assert select_discriminative_terms(examples_df, 10) == ["quib", "quib*"]


def test_each_pattern_has_its_own_vote_bit_and_regex_flags(spark):
    patterns = {"any_case": r"(?i)\bquib\b", "capitals": "^[A-Z]{4}|!!"}
    cases = {"a Quib": 1, "QUIB": 3, "LOUD": 2, "so!!": 2, "loud quibble": 0, "": 0}
    df = spark.createDataFrame([(text,) for text in cases], ["text"])
    assert_rows_equal(with_votes(df, patterns, []), cases.items())
    assert_rows_equal(with_votes(df, {}, []), [(text, 0) for text in cases])


def test_match_terms_returns_first_matching_term_per_word(spark):
    cases = {
        "«Grokle», GROKLES—grok  gro": {"terms": [0, 1, 1], "words": 4},
        "Übel!übel": {"terms": [2, 2], "words": 2},
        " ... ": {"terms": [], "words": 0},
    }
    assert_column_function(
        spark, lambda text: match_terms(text, ["grokle", "grok*", "übel"]), cases
    )
