"""Compute the connected components of a large graph in a logarithmic number of iterations.

Each iteration is a large-star step followed by a small-star step (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The small-star step is extended: a task merges all nodes
connected by its local edges, not just each node's neighbours. The edge count never increases.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.joins import salted_join
from sluicebox.storage import materialize

# Approximate limit on the edges a task merges at once, which bounds its memory usage.
EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, scope: str, left: str, right: str
) -> DataFrame:
    """Label the nodes of a graph whose bigint IDs are unique within the string column ``scope``.

    Returns ``scope``, ``node`` and ``component``, the smallest node ID in the node's component.
    That root node is omitted from the result, as are isolated nodes.
    """
    links = edges.filter(F.col(left) != F.col(right)).select(
        scope,
        F.greatest(left, right).alias("node"),
        F.least(left, right).alias("component"),
    )
    links = materialize(_merge_within_partitions(links, scope))
    while not _has_converged(links, scope):
        links = materialize(
            _merge_within_partitions(_pointer_jump(links, scope), scope)
        )
    return links


def _pointer_jump(links: DataFrame, scope: str) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_parents = links.groupBy(scope, "node").agg(F.min("component").alias("onward"))
    targets = min_parents.withColumnRenamed("node", "component")
    joined = salted_join(links, targets, [scope, "component"], ["node"], "left")
    return joined.select(
        scope, "node", F.coalesce("onward", "component").alias("component")
    )


def _has_converged(links: DataFrame, scope: str) -> bool:
    """Check whether the edges form stars: a node with an outgoing edge has no other edges."""
    endpoints = links.select(
        scope, F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    not_converged = ((F.min("end") == 0) & (F.count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy(scope, "node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def _merge_within_partitions(links: DataFrame, scope: str) -> DataFrame:
    edges_per_merge = EDGES_PER_MERGE

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_merge:
                yield from _contract_to_stars(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from _contract_to_stars(pa.Table.from_batches(buffer))

    # Rebalancing co-locates a node's edges but lets Spark split those of high-degree nodes.
    grouped = links.hint("rebalance", scope, "node").sortWithinPartitions("node")
    return grouped.mapInArrow(
        merge_batches, f"`{scope}` string, node bigint, component bigint"
    )


def _contract_to_stars(links: pa.Table) -> list[pa.RecordBatch]:
    """Point every node directly at its component's smallest node, preserving connectivity."""
    scopes = links.column(0).combine_chunks().dictionary_encode()
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["component"].to_numpy()]
    )
    ids, id_codes = np.unique(endpoints, return_inverse=True)
    scope_codes = np.tile(scopes.indices.to_numpy().astype(np.int64), 2)
    nodes, endpoint_indices = np.unique(
        scope_codes * len(ids) + id_codes, return_inverse=True
    )

    roots = label_components(len(nodes), *np.split(endpoint_indices, 2))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    columns = [
        scopes.dictionary.take(nodes[non_roots] // len(ids)),
        ids[nodes[non_roots] % len(ids)],
        ids[nodes[roots[non_roots]] % len(ids)],
    ]
    return pa.table(columns, names=links.column_names).to_batches()


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``size`` - 1 with the smallest node in its component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
