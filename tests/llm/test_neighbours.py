"""Approximate nearest neighbour search matches brute force while computing few exact distances."""

import math

import numpy as np
import pytest

from shortlist.llm import queries
from shortlist.llm.bit_codes import TopKAccumulator, Quantizer
from shortlist.llm.neighbours import CONFIDENCE, BitCodeIndex
from tests.llm.corpus import create_df, with_conflicting_columns

LAYOUT = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_rows, k=10):
    for query_id, query in query_rows:
        distances = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(distances[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-14)


def compute_recall(result, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in result}) / len(
        expected_pairs
    )


def test_estimates_are_unbiased_and_within_error_bound():
    vectors = np.random.default_rng(0).normal(3, 1, (2000, 100))
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    estimator, standard_error = quantizer.estimator(quantizer.encode(vectors))
    directions = quantizer.polar(vectors)[1]
    errors = (
        directions[:100] @ estimator - directions[:100] @ directions.T
    ) / standard_error
    assert abs(errors.mean()) < 0.02 and (np.abs(errors) > 3).mean() < 0.005


def test_bounds_prune_most_exact_distance_computations():
    vectors = np.random.default_rng(1).normal(size=(20_000, 64))
    ids = np.arange(20_000)
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    top_k = TopKAccumulator(quantizer, ids[:50], vectors[:50], 10, CONFIDENCE)
    for batch_ids in np.split(ids, 4):
        top_k.visit(batch_ids, quantizer.encode(vectors[batch_ids]), vectors[batch_ids])
    expected_ids = [
        np.linalg.norm(vectors - query, axis=1).argsort()[1:11]
        for query in vectors[:50]
    ]
    assert (top_k.found()[1] == np.ravel(expected_ids)).mean() > 0.98
    assert top_k.reranked < 0.2 * 50 * len(ids)


def test_recall_on_clusters_far_from_origin_with_multiple_query_blocks(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(50, 5, (8, 21))
    vectors = centroids[rng.integers(8, size=1500)] + rng.normal(0, 0.3, (1500, 21))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_df(spark, rows, LAYOUT)
    result_df = BitCodeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), block_bytes=5000
    )
    assert (
        result_df.count() == 750
        and compute_recall(result_df.collect(), brute_force_knn(rows, rows[::20]))
        > 0.98
    )


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark, as_on_a_cluster):
    rng = np.random.default_rng(3)
    rows = [
        (n, [1.0] * 9 if n % 3 == 0 else rng.normal(size=9).tolist())
        for n in range(600)
    ]
    vectors_df = create_df(spark, rows, LAYOUT)
    result = (
        BitCodeIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 9"))
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in result] == [(n, 0) for n in range(0, 33, 3) if n != 9]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        *[(2, [0.0, -1.0])] * 2,
        (3, [1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, LAYOUT), "vector", "score", "rank"
    )
    result = (
        BitCodeIndex.build(vectors_df)
        .search(vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert list(map(tuple, result)) == list(
        brute_force_knn(valid_rows, dict(valid_rows).items())
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [2.0]), (1, [2.0]), (2, [2.0])]]
)
def test_handles_empty_input_single_row_and_vectors_at_centroid(spark, rows):
    vectors_df = create_df(spark, rows, LAYOUT)
    result_df = (
        BitCodeIndex.build(vectors_df).search(vectors_df).orderBy("query_id", "rank")
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert list(map(tuple, result_df.collect())) == list(brute_force_knn(rows, rows))


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = queries.read_table(spark, large_dir, "embeddings")[
        "vec_id", "embedding"
    ].collect()
    expected = list(
        brute_force_knn(rows, [row for row in rows if row.vec_id % 100 == 0])
    )
    result = queries.nearest_neighbours(spark, large_dir).collect()
    assert len(result) == len(expected) and compute_recall(result, expected) >= 0.98
