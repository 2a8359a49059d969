"""Test cosine and inner product vector search against brute-force search."""

import math

import numpy as np
import pytest

from floodgauge.llm import reports, reports_sql
from floodgauge.llm.best_matches import select_top_k_candidates
from floodgauge.llm.kd_tree import KdTree, quantise, top_inner_products
from floodgauge.llm.kmeans_tree import (
    KMeansIndex,
    KMeansTree,
    approximate_neighbours,
    select_cosine_vectors,
)
from floodgauge.session import session_settings
from tests.builders import collect_sorted, table
from tests.llm.samples import read_recorded_rows, query_recorded_table

VECTOR_SCHEMA = (
    "vec_id bigint, embedding array<double>, score string, shard string, id string"
)
INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [math.inf, 1.0]),
    (905, [1.0, 2.0, 3.0]),
    (None, [1.0, 1.0]),
]


def cosine(left, right):
    return math.fsum(np.multiply(left, right)) / math.hypot(*left) / math.hypot(*right)


def brute_force_search(rows, queries, score_fn, k=5):
    """Score all pairs and return the top ``k`` per query as ``(query_id, rank, vec_id, score)``."""
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-score_fn(query, v), vec_id) for vec_id, v in rows if vec_id != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


def compute_recall(actual, expected):
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


def test_recorded_embeddings_meet_recall_target_with_exact_scores(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_recorded_rows(corpus_dir, "embeddings")
    ]
    actual = collect_sorted(reports.nearest_embeddings(spark, corpus_dir))
    vectors = dict(rows)
    expected = brute_force_search(
        rows, [row for row in rows if row[0] % 50 == 0], cosine
    )
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score, *_ in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_calibration_generalises_to_held_out_queries_and_skips_most_leaves(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 8))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 8)
    )
    points[1::3] = points[1]
    rows = list(enumerate(points.tolist()))
    corpus_df = select_cosine_vectors(
        table(spark, VECTOR_SCHEMA, rows), "vec_id", "embedding"
    )
    settings = {
        "branching": 4,
        "leaf_rows": 32,
        "sample_rows": 1000,
        "shard_values": 3200,
    }
    index = KMeansIndex.build(corpus_df, **settings)
    assert (
        index.leaf_sizes.sum() == 3000 and index.leaf_sizes.max() > 2 * index.shard_rows
    )

    calibration = index.calibrate(
        corpus_df.where("id % 25 > 0"), 5, 0.95, sample_rows=100
    )
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < len(index.leaf_sizes) / 4
    )
    actual = collect_sorted(
        index.search(corpus_df.where("id % 25 = 0"), 5, calibration.leaf_visits)
    )
    assert compute_recall(actual, brute_force_search(rows, rows[::25], cosine)) >= 0.9
    assert [row[2] for row in actual if row[0] == 25] == [1, 4, 7, 10, 13]


def test_best_bins_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(1).normal(size=(400, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree(points, branching=3, leaf_size=10, seed=0)
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        order = list(tree.best_bins(point))
        assert order[0] == leaf and sorted(order) == list(range(tree.leaves))


def test_cosine_search_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 0.0]),
        (3, [1e200, 0.0]),
        (4, [-1e-200, 1e-200]),
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *valid_rows[:2], (5, [0.0, -0.0]), *INVALID_VECTORS],
    )
    actual = collect_sorted(
        approximate_neighbours(vectors_df, vectors_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    expected = brute_force_search(valid_rows, valid_rows, cosine)
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]


@pytest.mark.parametrize("search", [approximate_neighbours, top_inner_products])
def test_empty_input_or_single_row_self_search_returns_no_rows(spark, search):
    single_df = table(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    results = [
        search(*inputs)
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ]
    assert all(df.dtypes == results[0].dtypes and not df.collect() for df in results)


def test_recorded_inner_products_match_reference_sql(spark, corpus_dir):
    expected = query_recorded_table(
        corpus_dir, "embeddings", reports_sql.TOP_INNER_PRODUCTS
    )
    assert collect_sorted(reports.top_inner_products(spark, corpus_dir)) == expected


def test_inner_products_are_exact_with_ties_duplicates_and_large_values(spark):
    points = np.random.default_rng(2).integers(-6, 7, (300, 2)) / 4
    points[::3], points[7], points[8], points[9] = (
        (1.5, -1.5),
        (0, 0),
        (1e9, 0.5),
        (1e9, 1),
    )
    valid_rows = list(enumerate(points.tolist()))
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *valid_rows[:9], (906, [1e30, 0.0]), *INVALID_VECTORS],
    )
    vectors_df = vectors_df.withColumn("embedding", quantise("embedding", 2))
    actual_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id < 30 OR vec_id >= 900"), leaf_rows=4
    )
    quantised = [
        (vec_id, [math.floor(2 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_sorted(actual_df) == brute_force_search(
        quantised, quantised[:30], lambda a, b: a[0] * b[0] + a[1] * b[1]
    )


def test_box_upper_bounds_are_descending_valid_and_prune_most_leaves():
    points = np.random.default_rng(3).normal(size=(4000, 3))
    tree = KdTree(np.arange(4000), points, leaf_rows=16)
    query = points[0]
    leaves = list(tree.best_leaves(points[:1], lambda _, bounds: bounds > -math.inf))
    bounds = [bound for _, _, (bound,) in leaves]
    assert bounds == sorted(bounds, reverse=True)
    assert all(
        (tree.points[rows] @ query).max() <= bound for rows, _, (bound,) in leaves
    )

    top_k = tree.search(np.arange(1), points[:1], 5, -math.inf)
    assert [vec_id for _, vec_id, _ in top_k] == list(
        1 + np.argsort(-points[1:] @ query)[:5]
    )
    assert sum(bound >= top_k[-1][2] for bound in bounds) < len(bounds) / 5
    assert tree.search(np.arange(1), points[:1], 5, kth=top_k[1][2]) == top_k[:2]


@pytest.mark.parametrize("k", [1, 5, 300])
@pytest.mark.parametrize("leaf_rows", [7, 1000])
def test_batch_search_is_exact_beyond_double_precision(k, leaf_rows):
    rng = np.random.default_rng(4)
    points = rng.integers(-9, 10, (600, 4))
    points[:, 0], points[::3], points[5] = 2**31, points[0], 0
    ids = rng.permutation(600)
    expected = []
    for query_id, scores in zip(ids, points @ points.T):
        order = np.lexsort((ids, -scores))
        expected += [
            (query_id, ids[row], scores[row])
            for row in order[ids[order] != query_id][:k]
        ]
    rows = select_top_k_candidates(ids, points, k)
    assert (
        KdTree(ids[rows], points[rows], leaf_rows).search(ids, points, k, -math.inf)
        == expected
    )


def test_top_k_candidates_keep_lowest_ids_of_duplicate_vectors():
    ids = np.array([9, 8, 7, 6, 6, 5, 20])
    points = np.array([[1.0, 2.0]] * 6 + [[1.0, 3.0]])
    assert sorted(ids[select_top_k_candidates(ids, points, 2)]) == [5, 6, 7, 20]


def test_exhaustive_search_is_exact_with_small_arrow_batches(spark):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(400, 6)).tolist()))
    corpus_df = select_cosine_vectors(
        table(spark, VECTOR_SCHEMA, rows), "vec_id", "embedding"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        index = KMeansIndex.build(corpus_df, leaf_rows=16)
        actual = collect_sorted(
            index.search(corpus_df.where("id < 40"), 5, len(index.leaf_sizes))
        )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_search(rows, rows[:40], cosine)
    ]
