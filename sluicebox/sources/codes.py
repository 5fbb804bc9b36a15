"""Lookup tables (users, funnels, stages, places, ...) that map IDs to names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.tables import read_table


@dataclass(frozen=True)
class CodeLookup:
    """All lookup tables in one DataFrame, with one row per ``kind`` and ``code``."""

    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CodeLookup:
        """Read the lookup tables from ``data_dir``."""
        return cls(read_table(spark, data_dir, "crm_lookups"))

    def active(self) -> CodeLookup:
        """Return a lookup containing only active codes."""
        return CodeLookup(self.rows.filter("active"))

    def of(self, kind: str) -> DataFrame:
        """Return the lookup table for ``kind``."""
        return self.rows.filter(F.col("kind") == kind).drop("kind")

    def attach(
        self, df: DataFrame, kind: str, join_key: ColumnLike, /, **columns: ColumnLike
    ) -> DataFrame:
        """Join ``columns`` from the ``kind`` lookup on ``join_key``; unmatched rows get nulls."""
        return lookup_join(df, join_key, self.of(kind), "code", columns)
