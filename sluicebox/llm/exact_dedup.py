"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

The first pass keeps only IDs and hashes. The second reads texts with duplicate hashes and groups
them by content, so a hash collision can never merge distinct texts. Both passes use map-side
aggregation, so even a heavily duplicated text is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named, fill_null
from sluicebox.operators.bloom import split_by_keys
from sluicebox.operators.joins import salted_join
from sluicebox.storage import materialize

HASH_BYTES = 16


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class ExactDedup:
    """Find exact duplicate texts and select a canonical row for each.

    Texts are compared byte for byte after ``normalise``, with null treated as empty. The row with
    the smallest ID is kept, or the largest with ``keep="largest"``. A null ID is kept only if its
    group has no non-null ID. The content hash is the first 128 bits of ``digest``.
    """

    normalise: Callable[[Column], Column] | None = None
    keep: Literal["smallest", "largest"] = "smallest"
    digest: Callable[[Column], Column] = sha256
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per input row.

        Identical rows are listed and counted separately, and share the same ``kept`` value.
        """
        digests = self._digests(docs)
        candidates, _ = self._split_off_suspects(docs, digests)
        members = candidates.select(
            self._id.alias("doc_id"), self._content.alias("content")
        )
        members = _with_hash(
            members.withColumn("digest", self.digest(F.col("content")))
        )
        hash_groups = materialize(
            self._classes(members)
            .groupBy("hash")
            .agg(
                F.count("*").alias("texts"),
                F.min("keep_id").alias("keep_id"),
                F.min("group_size").alias("group_size"),
            )
        )

        joined = salted_join(digests, hash_groups, ["hash"], ["doc_id"], "left")
        report = _build_report(joined.filter(fill_null("texts", 1) == 1))
        collisions = hash_groups.filter(F.col("texts") > 1)
        if collisions.isEmpty():
            return report
        # Resolve hash collisions by adding the content to the join key.
        collision_rows = materialize(members.join(collisions, "hash", "left_semi"))
        resolved = salted_join(
            collision_rows,
            self._classes(collision_rows),
            ["hash", "content"],
            ["doc_id"],
        )
        return report.unionByName(_build_report(resolved))

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per distinct text, preserving all columns.

        Ties between rows with the same text and ID are broken by a hash of the full row.
        """
        candidates, unique_docs = self._split_off_suspects(docs, self._digests(docs))
        rows = candidates.select(
            F.struct("*").alias("row"),
            self._id.alias("doc_id"),
            self._content.alias("content"),
        )
        rows = _with_hash(rows.withColumn("digest", self.digest(F.col("content"))))
        if self.keep == "smallest":
            agg_func, null_rank = F.min_by, F.isnull("doc_id")
        else:
            agg_func = F.max_by
            null_rank = F.isnotnull("doc_id")
        sort_key = F.struct(
            null_rank, "doc_id", F.xxhash64(F.col("row").cast("string"))
        )
        deduplicated = rows.groupBy("hash", "content").agg(
            agg_func("row", sort_key).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    @property
    def _id(self) -> Column:
        return named(self.id_column)

    @property
    def _content(self) -> Column:
        text = fill_null(named(self.text_column), "")
        return self.normalise(text) if self.normalise else text

    def _digests(self, docs: DataFrame) -> DataFrame:
        digests = docs.select(
            self._id.alias("doc_id"), self.digest(self._content).alias("digest")
        )
        return _with_hash(materialize(digests))

    def _split_off_suspects(
        self, docs: DataFrame, digests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split documents into duplicate candidates and those guaranteed to be unique."""
        duplicate_hashes = digests.groupBy("hash").count().filter(F.col("count") > 1)
        candidates = salted_join(
            digests, duplicate_hashes, ["hash"], ["doc_id"], "left_semi"
        )
        return split_by_keys(docs, [self.id_column], candidates.select("doc_id"))

    def _classes(self, members: DataFrame) -> DataFrame:
        keep_id = F.min("doc_id") if self.keep == "smallest" else F.max("doc_id")
        return members.groupBy("hash", "content").agg(
            keep_id.alias("keep_id"), F.count("*").alias("group_size")
        )


def _with_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("hash", F.substring("digest", 1, HASH_BYTES))


def _build_report(df: DataFrame) -> DataFrame:
    keep_id = F.coalesce("keep_id", "doc_id")
    return df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        fill_null("group_size", 1).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )
