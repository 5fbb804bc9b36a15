"""Pipeline that turns raw documents into packed training sequences.

The pipeline removes toxic documents, exact duplicates and near duplicates, in that order, then
resamples the rest to the target source weights and packs them. Each stage is checkpointed as
Parquet under ``spark.checkpoint.dir``, so losing an executor reruns a task, not earlier stages.

Each stage takes the session, the previous stage's output, and the directory of the other tables.
All but the last return input rows unmodified, including extra columns. Null text is treated as
empty, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.llm.packing import pack_sequences
from sluicebox.llm.queries import (
    EXACT_DEDUP,
    NEAR_DEDUP,
    SEQUENCE_COSTS,
    SOURCE_MIX,
    train_toxicity_classifier,
)
from sluicebox.llm.text import word_count
from sluicebox.sources.tables import read_table, repartition_if_small
from sluicebox.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and drop toxic rows. Duplicates get the same prediction."""
    return train_toxicity_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even if that row is duplicated."""
    return EXACT_DEDUP.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster of similar fingerprints."""
    return NEAR_DEDUP.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so every source, including null, meets its target weight."""
    return SOURCE_MIX.apply(docs, word_count("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the word spans of each row, including duplicates, to positions in packed sequences."""
    return pack_sequences(docs, word_count("text"), SEQUENCE_COSTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence layout."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
