"""Test SimHash grouping and vantage-point search against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from sluicebox.llm.simhash import SimHashDedup
from sluicebox.llm.vantage_tree import find_spanning_edges
from sluicebox.storage import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows


def fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(num_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def find_near_duplicate_pairs(fingerprints, max_distance):
    points = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


def brute_force(rows):
    """Yield (ID, unsigned fingerprint, smallest ID in the group, group size) for each row."""
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = connected_components(len(rows), find_near_duplicate_pairs(fingerprints, 3))
    for row, simhash, group in zip(rows, fingerprints, groups):
        ids = [
            other_row[0]
            for other_row, other_group in zip(rows, groups)
            if other_group == group
        ]
        yield row[0], simhash, min(
            (x for x in ids if x is not None), default=None
        ), len(ids)


def collect_unsigned_rows(groups_df):
    return [
        (doc_id, simhash % 2**64, *rest)
        for doc_id, simhash, *rest in collect_rows(groups_df)
    ]


def test_groups_and_deduplicates_edge_case_rows(docs, rows):
    expected = list(brute_force(rows))
    assert_rows_equal(collect_unsigned_rows(SimHashDedup().groups(docs)), expected)
    canonical_rows = {
        (*row, *CONFLICTING_COLUMNS)
        for row, group in zip(rows, expected)
        if group[0] == group[2]
    }
    assert_rows_equal(SimHashDedup().drop_near_copies(docs), canonical_rows)


def test_groups_near_duplicates_transitively(spark, cluster_like):
    words = generate_text(1, 3000).split()
    rows = [(90 - step, " ".join(words[step * 6 :]), None) for step in range(80)]
    expected = list(brute_force(rows))
    assert (
        max(size for *_, size in expected) > 40
        and len({row[1] for row in expected}) > 10
    )
    assert_rows_equal(
        collect_unsigned_rows(
            SimHashDedup(shard_points=8).groups(documents(spark, rows))
        ),
        expected,
    )


@pytest.mark.parametrize("max_distance, shard_points", [(3, 700), (1, 2000), (6, 2000)])
def test_spanning_edges_match_brute_force_components(spark, max_distance, shard_points):
    rng = np.random.default_rng(max_distance)
    random_points = rng.integers(0, 2**64, 1200, np.uint64)

    def flip_random_bits(points, num_flips, num_bits):
        positions = rng.integers(0, num_bits, (num_flips, len(points)), np.uint64)
        return points ^ np.bitwise_xor.reduce(np.uint64(1) << positions)

    # These points share their upper 32 bits, so no vantage point on that half can partition them.
    dense_cluster = flip_random_bits(random_points[:1].repeat(1500), 4, 30)
    neighbors = [
        flip_random_bits(random_points[:600], num_flips, 64)
        for num_flips in (max_distance, max_distance + 1)
    ]
    points = np.unique(np.concatenate([random_points, dense_cluster, *neighbors]))

    df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)}))
    )
    edges = np.array(
        collect_rows(find_spanning_edges(df, max_distance, shard_points))
    ).view(np.uint64)
    actual = connected_components(len(points), np.searchsorted(points, edges).tolist())
    assert actual == connected_components(
        len(points), find_near_duplicate_pairs(points, max_distance)
    )
