import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from cohortlake.llm.bitslices import read, to_slices, weighted_sums
from cohortlake.llm.queries import nearest_vectors
from cohortlake.llm.search import build_index, quantize, top_k
from cohortlake.sources.folder import create_local_df
from tests.llm.brute_force import top_k_dot_products
from tests.llm.corpora import sort_rows, read_rows


def _search(spark, rows, k: int) -> list[tuple]:
    points = quantize(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    return sort_rows(
        top_k(
            build_index(points, block_rows=70),
            points.filter("vec_id % 5 = 0"),
            k,
            block_queries=20,
        ).collect()
    )


def _brute_force_search(rows, k: int) -> list[tuple]:
    return sort_rows(
        top_k_dot_products(
            rows,
            {vec_id for vec_id, _ in rows if vec_id is not None and vec_id % 5 == 0},
            k,
        )
    )


def test_bit_sliced_weighted_sums_match_matrix_product():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 5000, (130, 7))
    weights = rng.integers(0, 300, (4, 7))
    query_indices, row_indices = np.divmod(np.arange(4 * 130), 130)
    sums = weighted_sums(to_slices(values.view(np.uint64)), weights)
    assert (
        read(sums, query_indices, row_indices).tolist()
        == (weights @ values.T).ravel().tolist()
    )


@pytest.mark.parametrize("spread", [0.006, 1, 10**6])
def test_top_k_matches_brute_force_with_ties_and_large_dot_products(spark, spread):
    rng = random.Random(1)
    vec_ids = rng.sample(range(-99, 900), 400)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(6)]) for vec_id in vec_ids
    ]
    assert _search(spark, rows, 5) == _brute_force_search(rows, 5)


def test_block_pairs_in_shared_stripe_are_scored_exactly_once(spark):
    rng = random.Random(2)
    rows = [(vec_id, [rng.uniform(-1, 1) for _ in range(4)]) for vec_id in range(200)]
    points = quantize(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    result_df = top_k(
        build_index(points, block_rows=10),
        points.filter("vec_id % 5 = 0"),
        200,
        block_queries=1,
    )
    assert sort_rows(result_df.collect()) == _brute_force_search(rows, 200)


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [0.0, 0.0]),
        (5, [1.0, -1.0]),
        (5, [1.0, -1.0]),
        (5, [0.5]),
        (1, [2.0, 1.0, 7.0]),
        (1, [2.0, 1.0, 7.0]),
    ]
    rows += [
        (10, None),
        (15, [1.0, None]),
        (2, [math.nan, 1.0]),
        (20, [-math.inf]),
        (None, [9.0, 9.0]),
        (25, []),
    ]
    assert _search(spark, rows, 20) == _brute_force_search(rows, 20)
    assert _search(spark, rows[:1], 5) == _search(spark, rows[4:6], 5) == []


def test_raises_on_64_bit_dot_product_overflow(spark):
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        _search(spark, [(0, [1e12]), (1, [1e12])], 1)


def test_nearest_vectors_matches_brute_force(spark, sample_dirs):
    rows = read_rows(sample_dirs[0.1], "embeddings", "vec_id", "embedding")
    expected = top_k_dot_products(
        rows, {vec_id for vec_id, _ in rows if vec_id % 50 == 0}, 5
    )
    assert sort_rows(nearest_vectors(spark, sample_dirs[0.1]).collect()) == sort_rows(
        expected
    )
