"""Test that source mixes meet their token targets and subset-sum solutions are optimal."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from sluicebox.llm import mixing
from sluicebox.llm.mixing import SourceMix
from sluicebox.llm.queries import SOURCE_MIX
from sluicebox.llm.subset_sum import fit_budget
from sluicebox.llm.text import word_count
from tests.llm.corpus import physical_plan
from tests.support.compare import assert_rows_equal


def allocate_capped_targets(sizes, weights, budget, max_epochs):
    """Allocate targets by repeatedly capping over-limit sources and redistributing the remainder."""
    capped = {}
    while True:
        uncapped = {name: weights.get(name, 0) for name in sizes if name not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_limit = [
            name
            for name in uncapped
            if uncapped[name] * scale > max_epochs * sizes[name]
        ]
        if not over_limit:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= {name: max_epochs * sizes[name] for name in over_limit}


def test_computes_sizes_targets_and_copies_for_edge_case_rows(docs, rows):
    word_counts = [len((text or "").encode().split()) for _, text, _ in rows]
    sizes = Counter()
    for row, size in zip(rows, word_counts):
        sizes[row[2]] += size
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = allocate_capped_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5 * sum(word_counts), 2
    )

    counts = SOURCE_MIX.counts(docs, word_count("text")).collect()
    expected = [
        (i, s, size, sizes[s], targets[s]) for (i, _, s), size in zip(rows, word_counts)
    ]
    assert_rows_equal([row[:5] for row in counts], expected)
    assert all(0 <= row.copies <= 2 for row in counts)

    mixed_df = SOURCE_MIX.apply(docs, word_count("text"))
    assert mixed_df.columns == docs.columns and "Exchange hash" not in physical_plan(
        mixed_df
    )
    repeated_rows = [
        (row.doc_id, row.size) for row in counts for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", word_count("text")), repeated_rows)


def test_meets_exact_token_targets_with_or_without_broadcast(
    spark, cluster_like, monkeypatch
):
    rng = random.Random(2)
    sources = ["hot", "a", None, "b"]
    rows = [(doc_id, "hot", 50) for doc_id in range(2000)]
    rows += [(-n, rng.choice(sources), rng.randint(0, 900)) for n in range(1, 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    mix = SourceMix({"hot": 1, "a": 2.5, None: 40}, total_share=1.2, max_epochs=3)

    counts = mix.counts(docs, "tokens").collect()
    sampled_tokens = Counter()
    for row in counts:
        sampled_tokens[row.source, round(row.target)] += row.size * row.copies
    assert all(tokens == target for (_, target), tokens in sampled_tokens.items())
    assert ("b", 0) in sampled_tokens and {
        row.copies for row in counts if row.source is None
    } == {3}
    assert sampled_tokens.total() == pytest.approx(
        1.2 * sum(row[2] for row in rows), abs=2
    )

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert_rows_equal(mix.counts(docs.repartition(3), "tokens"), counts)


@pytest.mark.parametrize("shared_id", [7, None])
def test_budget_cutoff_can_split_rows_with_duplicate_ids(
    spark, cluster_like, shared_id
):
    rows = [(shared_id, "repeats", 10, "the same")] * 600
    rows += [(shared_id, "one id", 10, f"text {number}") for number in range(600)]
    rows += [(100 + number, "plain", 10, f"text {number}") for number in range(600)]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, tokens int, text string"
    )
    mix = SourceMix([1], total_share=1.5, max_epochs=2)

    mixed_rows = mix.apply(docs, "tokens").collect()
    assert Counter(row.source for row in mixed_rows) == {
        "repeats": 900,
        "one id": 900,
        "plain": 900,
    }
    assert_rows_equal(mix.apply(docs.repartition(3, "text"), "tokens"), mixed_rows)
    copies_df = mix.counts(docs, "tokens").groupBy("source", "copies").count()
    assert_rows_equal(copies_df, product(["repeats", "one id", "plain"], [1, 2], [300]))


@example_settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_matches_brute_force_optimum(histogram, example_data):
    lengths, counts = np.array(list(histogram.items())).T
    budget = example_data.draw(st.integers(0, int(lengths @ counts)))
    selected = fit_budget(lengths, counts, budget, seed=1)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ x - budget) for x in candidates
    )


@pytest.mark.parametrize("seed", range(5))
def test_fit_budget_finds_exact_solution_for_few_long_documents(seed):
    selected = fit_budget(np.array([90_000, 100_000]), np.array([2, 1]), 180_000, seed)
    assert selected.tolist() == [2, 0]


def test_fit_budget_is_optimal_for_long_documents():
    rng = random.Random(3)
    for seed in range(300):
        lengths = np.array(rng.sample(range(200_000), rng.randint(1, 5)))
        counts = np.array([rng.randint(1, 9) for _ in lengths])
        totals = {0}
        for length in np.repeat(lengths, counts).tolist():
            totals |= {total + length for total in totals}
        for budget in (rng.choice(sorted(totals)), rng.randint(0, max(totals))):
            selected = fit_budget(lengths, counts, budget, seed)
            assert ((0 <= selected) & (selected <= counts)).all()
            assert abs(lengths @ selected - budget) == min(
                abs(total - budget) for total in totals
            )


def test_fit_budget_meets_large_budget_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected == budget and np.allclose(
        selected / counts, 1 / 3, atol=1e-3
    )


def test_weights_must_not_be_negative():
    with pytest.raises(ValueError, match="negative"):
        SourceMix([1, -1])
