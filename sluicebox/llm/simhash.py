"""Near-duplicate detection with SimHash fingerprints.

Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
Vantage-point trees find edges between the distinct fingerprints, and the connected components of
the resulting graph are the duplicate groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from sluicebox.functions.base import ColumnLike, named, fill_null
from sluicebox.llm.text import map_texts, row_key
from sluicebox.llm.vantage_tree import find_spanning_edges
from sluicebox.operators.bloom import split_by_keys
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import salted_join
from sluicebox.storage import materialize

HASH_SEED = 42
# Long texts are tokenized one block at a time. Blocks end on word boundaries.
BLOCK = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: ColumnLike, shingle_words: int) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, joined by spaces, is
    hashed with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text is
    a single shingle, and a null text or one without words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(
        compute_fingerprints, pa.int64(), fill_null(text, "").cast("binary")
    )


@dataclass(frozen=True)
class SimHashDedup:
    """Transitively groups documents whose fingerprints differ by at most ``max_distance`` bits.

    The smallest id represents its group; a null id is used only if the group has no other. Texts
    without words share the fingerprint 0 and so form one group. ``shard_points`` limits the number
    of fingerprints per task and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_points: int = 2**18
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` per input row.

        Every occurrence of a duplicate row is returned and counted.
        """
        component_id = F.col("first.key.doc_id").alias("component_id")
        return self._members(docs).select(
            "key.doc_id", "fingerprint", component_id, "group_size"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping exactly one row per group with all its columns.

        Ties on the smallest id are broken by the text hash, then by the row hash.
        """
        duplicates = self._members(docs).filter(F.col("group_size") > 1)
        is_representative = (F.col("key") == F.col("first.key")).alias("stays")
        keep_flags = materialize(duplicates.select("key", is_representative).distinct())
        candidates, unique_docs = split_by_keys(
            docs, [self.id_column], keep_flags.select("key.doc_id")
        )

        key = row_key(self.id_column, self.text_column)
        keyed_rows = candidates.select(F.struct("*").alias("row"), key.alias("key"))
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        retained_rows = keyed_rows.join(
            keep_flags.filter(~F.col("stays")), "key", "left_anti"
        )
        return unique_docs.union(
            retained_rows.groupBy("key").agg(min_hash_row).select("row.*")
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint`` with its group's ``first`` row and size."""
        key = row_key(self.id_column, self.text_column).alias("key")
        fingerprint = simhash(named(self.text_column), self.shingle_words).alias(
            "fingerprint"
        )
        doc_fingerprints = materialize(docs.select(key, fingerprint))

        sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
        nodes = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("rows")
            )
        )
        edges = find_spanning_edges(nodes, self.max_distance, self.shard_points)
        components = connected_components(
            edges.withColumn("scope", F.lit("")), "scope", "left", "right"
        )
        node_roots = nodes.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        )
        root = F.coalesce("component", "fingerprint").alias("root")
        node_roots = materialize(node_roots.select(*nodes.columns, root))

        groups = node_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("rows").alias("group_size")
        )
        group_lookup = salted_join(
            node_roots.select("fingerprint", "root"), groups, ["root"], ["fingerprint"]
        )
        return salted_join(doc_fingerprints, group_lookup, ["fingerprint"], ["key"])


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the fingerprint as eight big-endian bytes, matching the digest byte order."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        digests = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles block by block. Bytes only handle ASCII case and whitespace."""
    words, is_short = [], True
    for block in BLOCK.finditer(text):
        words += block[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[start:] for start in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield iter([b" ".join(words)])
