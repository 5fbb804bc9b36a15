"""Test branch-and-bound vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from sluicebox.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import physical_plan, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force(vectors, k, every):
    valid_rows = [row for row in vectors if None not in row and None not in row[1]]
    by_id = dict(sorted(valid_rows))
    for query_id in (vec_id for vec_id in by_id if vec_id % every == 0):
        scores = [
            (-sum(a * b for a, b in zip(by_id[query_id], vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def random_vectors(count, scales):
    matrix = np.random.default_rng(count).normal(size=(count, len(scales))) * scales
    return list(enumerate(matrix.astype(int).tolist()))


CASES = {
    "even dimensions": random_vectors(700, [40] * 64),
    "fading dimensions": random_vectors(701, [300 * 0.9**dim for dim in range(50)]),
    "a third are copies": [
        (vec_id, [9] * 20 if vec_id % 3 == 0 else vector)
        for vec_id, vector in random_vectors(300, [3] * 20)
    ],
    "a third share an id": [
        (10 if vec_id % 3 == 0 else vec_id, vector)
        for vec_id, vector in random_vectors(301, [30] * 40)
    ],
    "odd rows": [
        *[(0, [0, 0]), (1, None), (2, [1, None]), (None, [5, 5]), (3, []), (4, [-1])],
        *[(10, [1, 2, 3]), (10, [1, 2, 3]), (20, [1, 1]), (20, [2, -9])],
    ],
    "scores beyond doubles": [(0, [2**30, 1]), *((i, [2**30, i]) for i in range(1, 9))],
    "one row": [(0, [1])],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_multi_block_search_matches_brute_force(spark, case):
    df = spark.createDataFrame(CASES[case], "vec_id long, embedding array<long>")
    df = with_conflicting_columns(df)
    result = top_inner_products(df.filter("vec_id % 10 = 0"), df, 5, block_values=4000)
    assert_rows_equal(result, brute_force(CASES[case], 5, 10))
    assert "Broadcast" not in physical_plan(
        result
    ) and "Cartesian" not in physical_plan(result)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(0, x) for x in vectors], "vec_id long, embedding array<float>"
    )
    actual = [row[0] for row in collect_rows(df.select(quantize("embedding", 256)))]
    assert actual == [[128, -1], [], None, None, None, None]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(df, df, 1)
