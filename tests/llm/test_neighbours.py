"""Tests for approximate nearest neighbour search: recall against brute force, and exact scores."""

import numpy as np
import pytest

from settlebook.llm import neighbours
from settlebook.llm.forest import build_forest
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 16)) * rng.uniform(0.3, 3, (3000, 1))
    vectors = table(spark, SCHEMA, list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 20 = 0")
    index = neighbours.build_index(vectors, trees=8, leaf_size=16, shard_values=16_000)
    result = neighbours.search_index(index, queries, k=10, block_size=80)
    rows = result.orderBy("query_id", "rank").collect()

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    recall = np.mean(
        [row.vec_id in np.argsort(-scores[row.query_id])[:10] for row in rows]
    )
    assert (
        index.count() == 3 and [row["rank"] for row in rows] == list(range(1, 11)) * 150
    )
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    assert recall >= 0.9
    assert neighbours.measure_recall(index, queries, result, k=10) == pytest.approx(
        recall
    )


def test_clustered_vectors_need_small_leaf_budget():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = build_forest(np.arange(4000), points, trees=8, leaf_size=32, random=rng)
    assert (
        forest.budget_for(points[::100], list(range(0, 4000, 100)), k=10, recall=0.95)
        * 32
        < 0.1 * 4000
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *[(vec_id, [1.0, 2.0]) for vec_id in (7, 3, 5, 5)],
        (9, [-1.0, 0.0]),
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [1.0, float("nan")]),
        (15, [float("-inf"), 1.0]),
        (16, [1.0, 2.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = with_conflicting_columns(
        table(spark, SCHEMA, rows), "shard", "dimensions", "score", "rank"
    )
    result = neighbours.search_index(
        neighbours.build_index(vectors), vectors.filter("vec_id >= 7"), k=20
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(7, 1, 3, 5.0), (7, 2, 5, 5.0), (7, 3, 9, -1.0)],
        *[(9, 1, 3, -1.0), (9, 2, 5, -1.0), (9, 3, 7, -1.0)],
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(0, 0.1, (1500, 8))
    points[::3] = 1
    vectors = table(spark, SCHEMA, list(enumerate(points.tolist())))
    index = neighbours.build_index(vectors, trees=4, leaf_size=8, shard_values=4000)
    result = neighbours.search_index(index, vectors.filter("vec_id = 3"), k=5)
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [0, 6, 9, 12, 15]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, SCHEMA, [])
    assert (
        neighbours.search_index(
            neighbours.build_index(empty_df), empty_df, k=3
        ).collect()
        == []
    )
