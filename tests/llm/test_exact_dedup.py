"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluicebox.llm.exact_dedup import ExactDedup
from sluicebox.llm.text import ascii_lower
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support.compare import assert_rows_equal


def brute_force(rows, normalise, select_id):
    groups = defaultdict(list)
    for row in rows:
        groups[normalise((row[1] or "").encode())].append(row)
    for content, members in groups.items():
        keep_id = select_id(
            (row[0] for row in members if row[0] is not None), default=None
        )
        for row in members:
            yield row, (
                row[0],
                keep_id,
                len(members),
                row[0] == keep_id,
                sha256(content).digest(),
            )


def colliding_digest(content):
    return (F.length(content) % 3).cast("string").cast("binary")


def test_groups_and_deduplicated_rows_match_brute_force(docs, rows):
    dedup = ExactDedup(normalise=ascii_lower, keep="largest")
    expected = list(brute_force(rows, bytes.lower, max))
    assert_rows_equal(dedup.groups(docs), [group_info for _, group_info in expected])
    retained_rows = {
        (*row, *CONFLICTING_COLUMNS) for row, group_info in expected if group_info[3]
    }
    assert_rows_equal(dedup.drop_copies(docs), retained_rows)


def test_hash_collisions_do_not_merge_different_texts(spark, cluster_like):
    docs = documents(spark, make_edge_case_rows())
    dedup = ExactDedup(digest=colliding_digest)
    expected = list(brute_force(make_edge_case_rows(), bytes, min))
    assert_rows_equal(
        dedup.groups(docs).drop("digest"),
        [group_info[:4] for _, group_info in expected],
    )
    retained_rows = {row for row, group_info in expected if group_info[3]}
    assert_rows_equal(
        dedup.drop_copies(docs).select("doc_id", "text", "source"), retained_rows
    )


def test_rejects_unknown_keep_strategy():
    with pytest.raises(ValueError, match="smallest"):
        ExactDedup(keep="newest")
