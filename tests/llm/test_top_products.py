"""Test top-k inner product search against a brute-force computation of all inner products."""

import math
import random
from operator import mul

import numpy as np
import pytest

from tests.llm.corpora import with_clashing_columns
from twinledger.llm import top_products as top_products_module
from twinledger.llm.top_products import (
    prune_candidates,
    quantise_embeddings,
    top_k_inner_products,
)


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(
    spark, queries: list[tuple], candidates: list[tuple], k: int = 5, **sizes
) -> list[tuple]:
    dfs = (
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
        for rows in (queries, candidates)
    )
    return sorted(
        map(
            tuple,
            top_k_inner_products(
                *map(with_clashing_columns, dfs), k, **sizes
            ).collect(),
        )
    )


@pytest.mark.parametrize("sizes", [{}, {"bucket_size": 90, "block_size": 25}])
def test_matches_brute_force_with_varied_norms_and_many_ties(spark, sizes):
    rng = random.Random(1)
    scales = [rng.lognormvariate(3, 1) for _ in range(1000)]
    vectors = [[int(rng.gauss(0, scale)) for _ in range(12)] for scale in scales]
    vectors += [[90] * 12] * 500 + [[0] * 12, [], [7], [-900] * 12]
    rows = list(enumerate(vectors))
    queries = rows[:-4:25] + rows[-4:]
    assert search(spark, queries, rows, **sizes) == brute_force_top_k(queries, rows, 5)


def test_tiles_without_queries_receive_no_candidates(spark, monkeypatch):
    candidate_count = spark.sparkContext.accumulator(0)
    original_search_tile = top_products_module._search_tile

    def counting_search_tile(queries, candidates, k):
        candidate_count.add(len(candidates))
        return original_search_tile(queries, candidates, k)

    monkeypatch.setattr(top_products_module, "_search_tile", counting_search_tile)
    rows = [(i, [int(1.03**i) + 20, i % 7]) for i in range(600)]
    # Only the last query needs to search beyond the vectors with the largest norms.
    queries = [*rows[::6], (-1, [-1, 0])]
    assert search(
        spark, queries, rows, bucket_size=30, block_size=10
    ) == brute_force_top_k(queries, rows, 5)
    assert len(rows) < candidate_count.value < 2 * len(rows)


def test_negative_scores_and_buckets_smaller_than_k(spark):
    rows = [(i, [i, 1]) for i in range(1, 30)]
    assert search(spark, [(0, [-3, -1])], rows, bucket_size=2) == brute_force_top_k(
        [(0, [-3, -1])], rows, 5
    )


def test_large_scores_are_exact_and_null_and_duplicate_rows_are_ignored(spark):
    rows = [(1, [2**31 + 1, 3]), (2, [2**31 + 3, 5]), (3, [2**31 + 3, 6])]
    dirty_rows = [*rows, rows[1], (None, [1, 1]), (4, None), (5, [1, None])]
    assert search(spark, dirty_rows, dirty_rows) == brute_force_top_k(rows, rows, 5)


def test_clamps_scores_on_bigint_overflow(spark):
    rows = [(1, [2**63 - 1]), (2, [5]), (3, [-5])]
    assert search(spark, rows[:1], rows) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


def test_empty_input(spark):
    assert search(spark, [], []) == search(spark, [(1, [1])], []) == []


def test_quantisation_floors_values_and_drops_null_and_non_finite_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    rows += [(7, [3e38])]
    actual = quantise_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, [128, -1]), (6, []), (7, [2**63 - 1])]


def test_high_threshold_prunes_by_coordinates_without_false_negatives():
    vectors = np.random.default_rng(0).normal(0, 100, (400, 16)).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    thresholds = 0.75 * norms * norms.max()
    candidate_mask = prune_candidates(vectors, norms, thresholds, vectors, norms)
    assert candidate_mask[vectors @ vectors.T >= thresholds[:, None]].all()
    assert (
        candidate_mask.sum()
        < 0.1 * (np.outer(norms, norms) >= thresholds[:, None]).sum()
    )
