"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.storage import materialize

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key hash content count size score draw word bits copies matches _salt a.b".split()
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()


def generate_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, duplicates, ties, skew and a very long text."""
    return [
        *((i, generate_text(i, 5 + i * 7), f"site{i % 4}") for i in range(40)),
        *((100 + i, generate_text(99, 60), f"site{i % 7}") for i in range(30)),
        (200, None, "site0"),
        (201, "", None),
        (202, " \t\r\n\n ", None),
        (None, generate_text(3, 26).upper(), "site1"),
        (None, "no id, and no twin", "site1"),
        (None, None, None),
        (203, "a repeated row", "site2"),
        (203, "a repeated row", "site2"),
        (204, "one id", "site2"),
        (204, "for two texts", "site2"),
        (205, "ÉCOLE Straße\u00a0İ\x1f 中文 😀", "é"),
        (206, "École straße\u00a0İ\x1f 中文 😀", "😀"),
        (207, "école straße\u00a0İ\x1f 中文 😀", "\uffee"),
        (-(2**63), "one", ""),
        (
            208,
            "\n".join(generate_text(line % 900, 8) for line in range(12_000)),
            "site3",
        ),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Materialize the rows across several files, adding columns with conflicting names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return materialize(df.select("*", *extra_columns))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
