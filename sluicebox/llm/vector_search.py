"""Exact top-k search by inner product, with columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks of bounded size. A task searches a cell (one
query block and one candidate block), so nothing is broadcast. It stores the candidates by dimension
and accumulates scores a few dimensions at a time. The remaining dimensions can add at most the
product of the two residual norms, so candidates whose upper bound is below the k-th best score are
pruned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, named
from sluicebox.operators.ranking import top_n_per_key
from sluicebox.session import map_concurrently
from sluicebox.storage import materialize

DIMENSIONS_PER_STEP = 16
# Until most candidates are pruned, compacting the arrays costs more than scoring the pruned ones.
COMPACTION_THRESHOLD = 0.25
# Tolerance for floating-point error in the bounds, as a fraction of the largest possible score.
ROUNDING_TOLERANCE = 1e-9
# Above this many cells, tasks process multiple cells sequentially.
MAX_TASKS = 100_000


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    values = as_column(vector).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 2**21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Ids and components are integers (see :func:`quantize`), so scores are exact. Ties go to the
    smaller id, and candidates with the query's id are excluded. A block holds about
    ``block_values`` components.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Candidates are not deduplicated by row or id. Queries are deduplicated by id, keeping the
    greatest vector. Raises an error if a top score overflows a bigint.
    """
    spark = queries.sparkSession

    def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, int, int]:
        vectors = materialize(df)
        count, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        return vectors, count, max_dim or 1

    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    inputs, counts, dims = zip(
        *map_concurrently(spark, materialize_with_stats, [queries, candidates])
    )
    query_blocks, candidate_blocks = (
        max(1, math.ceil(count * max(dims) / block_values)) for count in counts
    )
    candidate_blocks = max(
        candidate_blocks,
        math.ceil(spark.sparkContext.defaultParallelism / query_blocks),
    )

    def replicate_blocks(
        vectors: DataFrame, num_blocks: int, num_partners: int
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        partner = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(num_partners - 1))
        )
        return vectors.select("*", block.alias("block"), partner.alias("partner"))

    query_cells = replicate_blocks(
        inputs[0], query_blocks, candidate_blocks
    ).withColumns(
        {
            "cell": F.col("block") * candidate_blocks + F.col("partner"),
            "is_query": F.lit(True),
        }
    )
    candidate_cells = replicate_blocks(
        inputs[1], candidate_blocks, query_blocks
    ).withColumns(
        {
            "cell": F.col("partner") * candidate_blocks + F.col("block"),
            "is_query": F.lit(False),
        }
    )
    # Cells are small but compute-heavy, so partition them evenly and prevent coalescing.
    num_tasks = min(query_blocks * candidate_blocks, MAX_TASKS)
    task_id = (F.col("cell") % num_tasks).cast("int")
    cell_results = (
        query_cells.unionByName(candidate_cells)
        .select("id", "vector", "is_query", "cell", task_id.alias("task"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(
            lambda cell: _search_cell(cell, k), "query_id long, vec_id long, score long"
        )
    )
    top_k = top_n_per_key(
        cell_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        named(id_column).cast("bigint").alias("id"),
        named(vector_column).alias("vector"),
    )
    if (dtype := dict(vectors.dtypes)["vector"]) not in ("array<int>", "array<bigint>"):
        raise TypeError(f"{vector_column} is {dtype}; quantize it to integers first")
    return vectors.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    matrix = _to_column_matrix(cell["vector"].combine_chunks())
    squares = np.square(matrix, dtype=np.float64)
    # Sort dimensions by descending sum of squares so that the residual norms shrink fastest.
    order = np.argsort(-squares.sum(axis=1))
    step_sums = np.add.reduceat(
        squares[order], range(0, len(order), DIMENSIONS_PER_STEP)
    )
    norms = np.sqrt(
        np.cumsum(np.vstack([step_sums, np.zeros(len(ids))])[::-1], axis=0)[::-1]
    )
    # Integer sums are exact in doubles below 2 ** 53; fall back to Python ints for larger scores.
    matrix = matrix[order].astype(np.float64 if norms.max() ** 2 < 2**52 else object)

    candidates = [array.compress(~is_query, axis=-1) for array in (ids, matrix, norms)]
    matches = []
    for i in np.flatnonzero(is_query) if len(candidates[0]) else ():
        top_k = _branch_and_bound(ids[i], matrix[:, i], norms[:, i], *candidates, k)
        matches += [(ids[i], vec_id, int(score)) for vec_id, score in top_k]
    results = np.array(matches, np.int64).reshape(-1, 3)
    return pa.table(list(results.T), names=["query_id", "vec_id", "score"])


def _to_column_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix.T


def _branch_and_bound(
    query_id: int,
    query: np.ndarray,
    query_norms: np.ndarray,
    ids: np.ndarray,
    matrix: np.ndarray,
    norms: np.ndarray,
    k: int,
) -> list[tuple[int, float]]:
    """Return the top ``k`` (id, score) pairs, excluding ``query_id``.

    Row s of ``norms`` and ``query_norms`` is the residual norm from step s onwards.
    """
    k = min(k, len(ids))
    tolerance = ROUNDING_TOLERANCE * query_norms[0] * norms[0].max()
    scores, lower_bound = np.zeros(len(ids), matrix.dtype), -math.inf
    scores[ids == query_id] = -math.inf
    for step in range(1, len(norms)):
        scores = scores + query[:DIMENSIONS_PER_STEP] @ matrix[:DIMENSIONS_PER_STEP]
        query, matrix = query[DIMENSIONS_PER_STEP:], matrix[DIMENSIONS_PER_STEP:]

        # Fully score the current top k to get a lower bound on the k-th best score.
        top_indices = np.argpartition(scores, -k)[-k:]
        lower_bound = max(
            lower_bound, (scores[top_indices] + query @ matrix[:, top_indices]).min()
        )
        is_viable = scores + query_norms[step] * norms[step] >= lower_bound - tolerance
        if not len(query) or np.count_nonzero(is_viable) <= COMPACTION_THRESHOLD * len(
            is_viable
        ):
            ids, scores, matrix, norms = (
                array.compress(is_viable, axis=-1)
                for array in (ids, scores, matrix, norms)
            )
    top_k = np.lexsort((ids, -scores))[:k]
    return [(ids[i], scores[i]) for i in top_k if ids[i] != query_id]
