"""Test the permutation index against brute-force nearest neighbor search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.neighbors import (
    IndexSettings,
    PermutationIndex,
    PivotIndex,
    find_nearest_neighbors,
)
from tests.tables import get_physical_plan, collect_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rankings = (rng.permutation(20)[:6].tolist() for _ in range(50))

    def get_rank(ranking: list[int], pivot: int) -> int:
        return ranking.index(pivot) if pivot in ranking else 6

    expected = [
        sum(abs(get_rank(ranking, p) - get_rank(query, p)) for p in range(20))
        for ranking in rankings
    ]
    assert PivotIndex(np.array(rankings), 20).footrules(query).tolist() == expected


def test_partial_reranking_meets_recall_target_on_unnormalized_vectors(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3000, 24)) * rng.uniform(1, 2, (3000, 1))).astype(
        np.float32
    )
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    queries = vectors.filter("vec_id % 10 = 0")
    settings = IndexSettings(
        256, 32, shard_rows=500, block_queries=200, probe_queries=60
    )
    index = PermutationIndex.build(vectors, settings)
    rerank_fraction = index.share_for_recall(queries, 10, 0.97)
    result_df = index.search(queries, 10, rerank_fraction)

    exact_scores = matrix.astype(float) @ matrix.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    query_ids, ranks, neighbor_ids, scores = map(
        np.array, zip(*collect_rows(result_df))
    )
    assert rerank_fraction < 0.3 and index.rows.count() == 3000
    assert ranks.tolist() == list(range(1, 11)) * 300
    assert scores == pytest.approx(exact_scores[query_ids, neighbor_ids], rel=1e-12)
    assert (
        np.mean(
            exact_scores[query_ids, neighbor_ids]
            >= np.sort(exact_scores)[query_ids, -10]
        )
        >= 0.9
    )
    assert "Join" not in get_physical_plan(result_df)


def test_breaks_ties_by_lowest_id_and_skips_invalid_rows(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in range(20, 320)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, np.nan],
        [9.0, np.inf],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *duplicates,
        *duplicates[:2],
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [-1.0, -2.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ("shard", "block", "order", "score", "rank", "band"), F.lit("mine")
    )
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    queries = vectors.filter("vec_id <= 21")
    settings = IndexSettings(shard_rows=100)
    assert collect_rows(
        find_nearest_neighbors(vectors, queries, 2, settings=settings)
    ) == [
        *[(10, 1, 20, -5.0), (10, 2, 21, -5.0)],
        *[(20, 1, 21, 5.0), (20, 2, 22, 5.0)],
        *[(21, 1, 20, 5.0), (21, 2, 22, 5.0)],
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    matrix = np.random.default_rng(2).normal(size=(12, 3))
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    result_df = find_nearest_neighbors(vectors, vectors.filter("vec_id = 0"), 20)
    assert collect_rows(result_df, "vec_id") == [(vec_id,) for vec_id in range(1, 12)]
