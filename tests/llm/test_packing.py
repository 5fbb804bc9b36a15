"""Test that packing assigns each token once, respects sequence lengths and needs little padding."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from sluicebox.llm import packing
from sluicebox.llm.packing import pack_best_fit, pack_sequences, sequence_costs
from sluicebox.llm.text import word_count
from tests.support.compare import assert_rows_equal, collect_rows

COSTS = sequence_costs((16, 32, 64, 128), overhead=4, attention_scale=1024)


def assert_valid_packing(chunks, sizes, costs):
    """Assert that documents and sequences have no gaps or overlaps, and capacities are minimal."""
    by_sequence = defaultdict(list)
    expected = Counter()
    for doc_id, size in sizes:
        starts = range(0, max(size, 1), max(costs))
        expected.update(
            (doc_id, start, min(size - start, max(costs))) for start in starts
        )
    assert (
        Counter((chunk.doc_id, chunk.start, chunk.length) for chunk in chunks)
        == expected
    )
    for chunk in chunks:
        assert (chunk.sequence_id is None) == (chunk.length == 0)
        by_sequence[chunk.sequence_id].append(chunk)
    by_sequence.pop(None, None)
    for sequence in by_sequence.values():
        end = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk.offset):
            assert chunk.offset == end
            end += chunk.length
        assert {chunk.capacity for chunk in sequence} == {
            min(n for n in costs if n >= end)
        }
    return by_sequence


def test_packs_all_tokens_of_edge_case_rows(docs, rows):
    chunks = pack_sequences(docs, word_count("text"), COSTS, shard_pieces=300).collect()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert_valid_packing(chunks, sizes, COSTS)


def test_skewed_duplicates_are_sharded_and_packing_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(packing, "COPIES_PER_RUN", 64)
    rng = random.Random(1)
    sizes = [(doc_id, rng.randint(1, 90)) for doc_id in range(2000)] + [
        (None, 7)
    ] * 1000
    docs = spark.createDataFrame(sizes, "doc_id long, tokens int")
    packed_df = pack_sequences(docs, "tokens", COSTS, shard_pieces=500)
    sequences = assert_valid_packing(packed_df.collect(), sizes, COSTS)

    chunks = [chunk for sequence in sequences.values() for chunk in sequence]
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 600
    assert sorted(chunk.copy for chunk in chunks if chunk.doc_id is None) == list(
        range(1000)
    )
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    assert sum(size for _, size in sizes) > 0.97 * total_capacity
    repacked_df = pack_sequences(docs.repartition(5), "tokens", COSTS, shard_pieces=500)
    assert_rows_equal(repacked_df, collect_rows(packed_df))


def test_best_fit_selects_cheapest_capacity_and_shrinks_last_sequence():
    costs = {4: 6.0, 8: 8.0, 16: 20.0}
    assert pack_best_fit([12, 6, 6, 3, 3, 2], costs) == (
        [0, 1, 2, 0, 3, 2],
        [0, 0, 0, 12, 0, 6],
        [16, 8, 8, 4],
    )


@example_settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_single_capacity_matches_standard_best_fit(lengths):
    free_capacities = []
    for length in lengths:
        free_capacity = min(
            (free for free in free_capacities if free >= length), default=64
        )
        if free_capacity < 64:
            free_capacities.remove(free_capacity)
        free_capacities.append(free_capacity - length)
    tokens_by_sequence = Counter()
    for sequence_id, length in zip(pack_best_fit(lengths, {64: 1.0})[0], lengths):
        tokens_by_sequence[sequence_id] += length
    assert sorted(64 - tokens for tokens in tokens_by_sequence.values()) == sorted(
        free_capacities
    )


def test_lengths_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(spark.range(1), "id", {0: 1.0}, id_column="id")
