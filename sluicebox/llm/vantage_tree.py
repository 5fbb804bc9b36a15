"""Link 64-bit fingerprints within a small Hamming distance using vantage-point trees.

Each node computes every fingerprint's Hamming distance to its vantage point and splits at the
median. By the triangle inequality, two fingerprints r bits apart differ by at most r in that
distance. Overlapping the branches by r at the boundary therefore keeps every close pair together,
so each branch can be searched independently.

The overlap replicates points at every level, so it must be small. A close pair differs by at most
r // 2 bits in one of its 32-bit halves, so a tree is built per half with only that much overlap.
For r = 3 the cost grows as n ** 1.23, compared with n ** 1.55 for one tree over all bits.

Spark splits the upper levels one at a time until each shard fits in a task, which builds the rest
of the tree locally. A shard that cannot be split by a vantage point is hashed into blocks, and
every pair of blocks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.operators.components import label_components
from sluicebox.storage import materialize

HALF_MASKS = (0xFFFFFFFF, ~0xFFFFFFFF)
# Splitting shards smaller than this is not worth another round of Spark jobs.
MIN_SHARD_POINTS = 4096
LEAF_POINTS = 192
# A split has failed if it leaves more than this fraction of the points in one branch.
FAILED_SPLIT_RATIO = 0.9
PAIRS_PER_BATCH = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all close pairs.

    ``fingerprints`` must be materialized, with a distinct bigint ``fingerprint`` per row. A task
    holds about ``shard_points`` points (double for a block pair) and emits fewer edges than points.
    """
    total, root_vantage = fingerprints.agg(
        F.count("*"), F.min(_vantage_candidate())["fingerprint"]
    ).first()
    per_core = (
        len(HALF_MASKS)
        * total
        // fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    max_points = min(shard_points, max(per_core, MIN_SHARD_POINTS))

    roots = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(HALF_MASKS))).alias("half")
    )
    points = roots.withColumns(
        {
            "shard": F.col("half"),
            "vantage": F.lit(root_vantage).cast("bigint"),
            "points": F.lit(total),
        }
    )
    shards, needs_split = [], total > max_points
    while needs_split:
        children, needs_split = _split_shards(
            points, max_distance // len(HALF_MASKS), max_points
        )
        shards.append(children.filter(~F.col("is_open")).drop("is_open"))
        points = children.filter("is_open").drop("is_open")

    num_blocks = F.ceil(F.col("points") / max_points)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks) + 1
    other = F.col("other")
    cells = (
        reduce(DataFrame.unionByName, shards, points)
        .withColumn("other", F.explode(F.sequence(F.lit(1).cast("bigint"), num_blocks)))
        .withColumn(
            "cell", F.xxhash64("shard", F.least(block, other), F.greatest(block, other))
        )
        .select("half", "cell", "fingerprint")
    )
    return cells.groupBy("half", "cell").applyInArrow(
        lambda cell: _build_cell_edges(cell, max_distance), "left bigint, right bigint"
    )


def _vantage_candidate(*salt: str) -> Column:
    """Build a (hash, fingerprint) struct whose minimum is a deterministic pseudorandom choice."""
    return F.struct(F.xxhash64("fingerprint", *salt).alias("draw"), "fingerprint")


def _split_shards(
    points: DataFrame, overlap: int, max_points: int
) -> tuple[DataFrame, bool]:
    """Assign points to child shards; also return whether any child needs another split."""
    diff_bits = (
        F.col("fingerprint").bitwiseXOR(F.col("vantage")).bitwiseAND(F.col("half"))
    )
    distances = points.select(
        "fingerprint", "half", "shard", F.bit_count(diff_bits).alias("shell")
    )
    histogram = distances.groupBy("shard", "shell").agg(
        F.count("*").alias("count"),
        F.min(_vantage_candidate("shard")).alias("candidate"),
    )

    # These windows run over at most 33 distance buckets per shard, not over individual points.
    parent = Window.partitionBy("shard")
    child = Window.partitionBy("shard", "side")
    histogram = histogram.withColumns(
        {
            "all": F.sum("count").over(parent),
            "within": F.sum("count").over(parent.orderBy("shell")),
        }
    )
    median = F.min(F.when(2 * F.col("within") >= F.col("all"), F.col("shell"))).over(
        parent
    )
    histogram = histogram.withColumn("radius", median + overlap // 2)
    inner, outer = _branches(F.col("shell"), F.col("radius"), overlap)
    sides = F.explode(F.array_compact(F.array(F.when(inner, 0), F.when(outer, 1))))
    size = F.sum("count").over(child)
    routing_table = materialize(
        histogram.withColumn("side", sides).select(
            "shard",
            "shell",
            F.xxhash64("shard", "side").alias("child"),
            F.min("candidate").over(child)["fingerprint"].alias("vantage"),
            size.alias("points"),
            ((size > max_points) & (size <= FAILED_SPLIT_RATIO * F.col("all"))).alias(
                "is_open"
            ),
        )
    )
    # Near the root, Spark broadcasts the small routing table; deeper levels have no hot join keys.
    routed = distances.join(routing_table, ["shard", "shell"]).drop("shard", "shell")
    children = materialize(routed.withColumnRenamed("child", "shard"))
    return children, not routing_table.filter("is_open").isEmpty()


def _branches(distance, radius, overlap: int) -> tuple:
    """Return the inner and outer branch masks. Accepts Spark columns or NumPy arrays."""
    return distance <= radius, distance > radius - overlap


def _build_cell_edges(cell: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the first in its component, batching pairs to bound memory."""
    fingerprints = cell["fingerprint"].to_numpy()
    points = fingerprints.view(np.uint64)
    half_mask = cell["half"].to_numpy().view(np.uint64)[0]
    nodes = roots = np.arange(len(points))
    for pairs in _iter_close_pairs(points, half_mask, max_distance):
        roots = label_components(len(nodes), *roots[pairs])[roots]
    is_non_root = roots != nodes
    return pa.table(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots[is_non_root]]}
    )


def _iter_close_pairs(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for close points that share a leaf in this half's tree."""
    batch, pair_count = [], 0
    for leaf in _iter_leaves(points & half_mask, max_distance // len(HALF_MASKS)):
        values = points[leaf]
        step = max(1, PAIRS_PER_BATCH // len(leaf))
        for start in range(0, len(leaf), step):
            distances = np.bitwise_count(
                values[start : start + step, None] ^ values[start:]
            )
            batch.append(leaf[start + np.array(np.nonzero(distances <= max_distance))])
            pair_count += batch[-1].shape[1]
            if pair_count >= PAIRS_PER_BATCH:
                yield np.hstack(batch)
                batch, pair_count = [], 0
    if batch:
        yield np.hstack(batch)


def _iter_leaves(points: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    """Build a shard's subtree and yield the point indices in each leaf."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        node = stack.pop()
        if len(node) > LEAF_POINTS:
            distances = np.bitwise_count(
                points[node] ^ points[rng.choice(node)]
            ).astype(int)
            radius = int(np.median(distances)) + overlap // 2
            children = [node[mask] for mask in _branches(distances, radius, overlap)]
            if max(map(len, children)) <= FAILED_SPLIT_RATIO * len(node):
                stack += children
                continue
        yield node
