"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split only if they exceed the maximum sequence length. The pieces are hashed into
shards of bounded size, and each shard is packed independently with best-fit decreasing: a piece
goes to the open sequence, of any length, with the least remaining capacity that fits it. If none
fits, a new sequence is opened at the length with the lowest cost per usable token. Finally, each
sequence shrinks to the cheapest length that fits. Only ids and sizes are shuffled, never text.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, named
from sluicebox.storage import materialize

# Duplicate rows are exploded in runs of this size, so no single task expands all copies of a row.
COPIES_PER_RUN = 10_000
SEQUENCE_BITS = 32


def sequence_costs(
    lengths: Iterable[int], overhead: float = 128, attention_scale: float = 32_768
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is a fixed ``overhead``, plus the padded token count, plus a quadratic attention term
    that equals the token count at ``attention_scale`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    size: ColumnLike,
    costs: Mapping[int, float],
    shard_pieces: int = 50_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack all document tokens into sequences; the keys of ``costs`` are the allowed lengths.

    Returns one row per piece: tokens ``start`` to ``start + length`` of ``doc_id`` are placed at
    ``offset`` in ``sequence_id``, which holds ``capacity`` tokens. The layout is deterministic.

    Duplicate rows are all packed, since a mix upsamples documents intentionally; ``copy`` is the
    zero-based index among rows with the same id and size. Null ids are treated like any other id.
    A document whose size is null, negative or 0 gets one row of length 0 with no sequence.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and each must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    num_tokens = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    doc_sizes = docs.select(named(id_column).alias("doc_id"), num_tokens.alias("size"))
    doc_counts = materialize(doc_sizes.groupBy("doc_id", "size").count())
    (num_pieces,) = doc_counts.agg(
        F.sum(F.ceil(F.col("size") / max_length) * F.col("count"))
    ).first()
    num_shards = max(1, math.ceil((num_pieces or 0) / shard_pieces))

    pieces = _pieces(doc_counts.filter(F.col("size") > 0), max_length)
    piece_hash = F.xxhash64("doc_id", "copy", "start", "length")
    placement_types = {
        "sequence_id": "bigint",
        "capacity": "bigint",
        "offset": "bigint",
    }
    empty_pieces = _pieces(
        doc_counts.filter(F.col("size") == 0), max_length
    ).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in placement_types.items()}
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in empty_pieces.dtypes)
    packed_pieces = (
        pieces.withColumns(
            {"draw": piece_hash, "shard": F.pmod(piece_hash, F.lit(num_shards))}
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, costs), schema)
    )
    return packed_pieces.unionByName(empty_pieces)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Pack pieces in order; return each piece's sequence and offset, and each sequence's capacity.

    Open sequences are indexed by remaining capacity, so the best fit is found by binary search.
    """
    sequence_ids, offsets, used_tokens = [], [], []
    free_sizes: list[int] = []
    sequences_by_free_size: dict[int, list[int]] = {}
    remaining_tokens = sum(lengths)
    for length in lengths:
        idx = bisect_left(free_sizes, length)
        if idx < len(free_sizes):
            free_size = free_sizes[idx]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del sequences_by_free_size[free_size], free_sizes[idx]
        else:
            sequence_id = len(used_tokens)
            free_size = _cheapest_length(costs, length, remaining_tokens)
            used_tokens.append(0)

        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        remaining_tokens -= length
        if new_free_size := free_size - length:
            if new_free_size not in sequences_by_free_size:
                insort(free_sizes, new_free_size)
            sequences_by_free_size.setdefault(new_free_size, []).append(sequence_id)
    return (
        sequence_ids,
        offsets,
        [_cheapest_length(costs, used, used) for used in used_tokens],
    )


def _cheapest_length(
    costs: Mapping[int, float], needed: int, usable_tokens: int
) -> int:
    """Return the length >= ``needed`` that is cheapest per token, given ``usable_tokens`` left."""
    candidates = (length for length in costs if length >= needed)
    return min(
        candidates,
        key=lambda length: (costs[length] / min(length, usable_tokens), length),
    )


def _pieces(doc_counts: DataFrame, max_length: int) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    last_copy = F.col("count") - 1
    runs = doc_counts.withColumn(
        "run", F.explode(F.sequence(zero, last_copy, F.lit(COPIES_PER_RUN)))
    )
    copy_ids = F.sequence("run", F.least(F.col("run") + COPIES_PER_RUN - 1, last_copy))
    copies = runs.repartition("doc_id", "size", "run").withColumn(
        "copy", F.explode(copy_ids)
    )
    starts = F.sequence(zero, F.greatest(F.col("size") - 1, zero), F.lit(max_length))
    length = F.least(F.col("size") - F.col("start"), F.lit(max_length))
    pieces = copies.withColumn("start", F.explode(starts))
    return pieces.select("doc_id", "copy", "start", length.alias("length"))


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = shard.sort_by([("length", "descending"), ("draw", "ascending")])
    sequence_ids, offsets, capacities = map(
        np.array, pack_best_fit(pieces["length"].to_pylist(), costs)
    )
    base_id = pieces["shard"][0].as_py() << SEQUENCE_BITS
    return (
        pieces.drop_columns(["draw", "shard"])
        .append_column("sequence_id", pa.array(base_id + sequence_ids))
        .append_column("capacity", pa.array(capacities[sequence_ids]))
        .append_column("offset", pa.array(offsets))
    )
