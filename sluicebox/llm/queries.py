"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm.exact_dedup import ExactDedup
from sluicebox.llm.licenses import scan_licenses
from sluicebox.llm.line_dedup import remove_boilerplate
from sluicebox.llm.mixing import SourceMix
from sluicebox.llm.packing import pack_sequences, sequence_costs
from sluicebox.llm.simhash import SimHashDedup
from sluicebox.llm.text import ascii_lower, word_count
from sluicebox.llm.token_counts import count_tokens
from sluicebox.llm.toxicity.classifier import ToxicityClassifier
from sluicebox.llm.toxicity.training import train_toxicity
from sluicebox.llm.url_filter import Rule, classify_urls, has_suspect_word
from sluicebox.llm.vector_search import quantize, top_inner_products
from sluicebox.sources.tables import read_table, repartition_if_small

EXACT_DEDUP = ExactDedup(normalise=ascii_lower, keep="largest")
NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=3)
SOURCE_MIX = SourceMix(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
SEQUENCE_COSTS = sequence_costs((512, 1024, 2048, 4096))
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
# Number of folds. One fold's labels are held out from training so it can be used for evaluation.
FOLDS = 5


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the newest document with the same text, ignoring ASCII case."""
    groups = EXACT_DEDUP.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = 5
) -> DataFrame:
    """Remove boilerplate lines, those shared by many sources, from every document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"), min_sites)


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", scale).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 words."""
    docs = read_table(spark, data_dir, "documents")
    return pack_sequences(docs, word_count("text"), SEQUENCE_COSTS)


def license_matches(
    spark: SparkSession, data_dir: str, min_dice: float = 0.8
) -> DataFrame:
    """List the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"), min_dice=min_dice)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the statistics of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), has_suspect_word("url"), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix sized at 150% of the corpus."""
    counts = SOURCE_MIX.counts(
        read_table(spark, data_dir, "documents"), word_count("text")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str = "", limit: int = 2048
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``limit``.

    ``tokenizer_path`` defaults to TOKENIZER_FILE in the $TOKENIZER_DIR directory.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(_read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the representative document of its group."""
    groups = NEAR_DEDUP.groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    docs = _read_documents(spark, data_dir)
    scores = train_toxicity_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).scores(docs)
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """Train a toxicity classifier on a corpus, excluding the labels of the held-out fold."""
    return train_toxicity(docs, labels.filter(~_is_held_out())).classifier


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
