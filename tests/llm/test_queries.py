"""Test the operators with production settings, and the full pipeline, on the sample tables."""

import os
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sluicebox.jobs import get_equivalent_sql
from sluicebox.llm import queries
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize
from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_simhash import brute_force as simhash_groups
from tests.support.compare import assert_rows_equal
from tests.support.data import DataFolder


def count_words(text):
    return len((text or "").encode().split())


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.boilerplate_removal, queries.nearest_vectors],
)
def test_query_matches_equivalent_sql(spark, tables, query):
    columns, expected = tables.sql(get_equivalent_sql(query))
    result = query(spark, tables.path)
    assert result.columns == columns
    assert_rows_equal(result, expected)


def test_near_duplicates(spark, tables):
    groups = simhash_groups(
        [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
    )
    expected = [(doc_id, f"{simhash:016x}", *rest) for doc_id, simhash, *rest in groups]
    assert_rows_equal(queries.near_duplicates(spark, tables.path), expected)


def test_token_counts(spark, tables):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for row in tables.rows("documents"):
        num_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 2048)
        )
    assert_rows_equal(queries.token_counts(spark, tables.path), expected)


def test_source_mix_meets_targets_within_tolerance(spark, tables):
    by_source = queries.source_mix(spark, tables.path).groupBy("source", "target")
    for _, target, sampled_size, max_size in by_source.agg(
        F.sum("taken"), F.max("size")
    ).collect():
        assert abs(sampled_size - target) <= max_size / 2 + 1


def test_toxicity_precision_and_recall_on_held_out_fold(spark):
    tables = DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in tables.rows("labels")}
    scores = queries.toxicity_scores(spark, tables.path).collect()
    assert len(scores) == len(tables.rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )
    assert confusion[1, 1] > 50


def test_each_stage_processes_previous_stage_output(spark, tables):
    sample_rows = [
        (row["doc_id"], row["text"], row["source"]) for row in tables.rows("documents")
    ]
    edge_case_rows = [
        (row[0] and row[0] + 1000, *row[1:]) for row in make_edge_case_rows()[1:]
    ]
    docs = documents(spark, sample_rows + edge_case_rows)
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, tables.path))
        stage_outputs.append(docs.collect())
    non_toxic, deduped, near_deduped, mixed, packed = stage_outputs

    labels = {row["doc_id"]: row["toxic"] for row in tables.rows("labels")}
    retained_counts = Counter(labels.get(row.doc_id) for row in non_toxic)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] <= label_counts[1] / 2
        and retained_counts[0] == label_counts[0]
    )
    texts = [
        [(row.text or "").encode().lower() for row in rows]
        for rows in (non_toxic, deduped)
    ]
    assert sorted(set(texts[0])) == sorted(texts[1]) and set(deduped) <= set(non_toxic)
    canonical_rows = [
        row
        for row, group in zip(deduped, simhash_groups(deduped))
        if group[0] == group[2]
    ]
    assert_rows_equal(near_deduped, canonical_rows)
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    sizes = [(row.doc_id, count_words(row.text)) for row in mixed]
    assert_valid_packing(packed, sizes, queries.SEQUENCE_COSTS)


def test_pipeline_runs_on_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tables.path, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
