import math

import numpy as np
import pytest

from portcullis.llm.dimension_scan import (
    Vectors,
    compute_pruning_thresholds,
    prune_candidate_pairs,
)
from portcullis.llm.neighbours import VectorIndex
from tests.llm.support import corpus
from tests.support import assert_rows_equal


def table(spark, rows):
    return corpus(spark, rows, "vec_id long, embedding array<double>")


def test_recall_with_varying_norms_duplicate_skew_and_many_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 50))[rng.integers(40, size=3_000)] + rng.normal(
        size=(3_000, 50)
    )
    vectors *= rng.uniform(0.5, 2, size=(3_000, 1))
    vectors[2_000:] = vectors[-1]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(vectors_df, sample_rows=2_500)
    assert index.entries.count() == 3_000
    assert index.quantizer.probes < len(index.quantizer.centroids)

    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = index.search(
        queries_df, k=10, shard_rows=400, queries_per_task=50
    ).collect()
    scores = np.array([(query * vectors).sum(axis=1) for query in vectors[::20]])
    scores[np.arange(150), np.arange(0, 3_000, 20)] = -np.inf
    exact_top_k = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert len(neighbours) == exact_top_k.size
    assert (
        sum(row.vec_id in exact_top_k[row.query_id // 20] for row in neighbours)
        >= 0.95 * exact_top_k.size
    )
    exact_scores = [scores[row.query_id // 20, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(exact_scores, rel=1e-12)


def test_prunes_most_distant_candidates_using_half_the_dimensions():
    points = np.random.default_rng(1).normal(size=(2_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = Vectors(
        np.arange(2_000), points, np.ones(2_000), np.hsplit(points, 4)[:2]
    )
    thresholds = compute_pruning_thresholds([16] * 4, 3.5)
    candidate_pairs = set(
        zip(
            *prune_candidate_pairs(
                vectors.take(slice(50)), vectors, np.full(50, 0.45), thresholds
            )
        )
    )
    true_pairs = {
        (q, x) for q, x in zip(*np.nonzero(points[:50] @ points.T >= 0.45)) if q != x
    }
    assert (
        true_pairs
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.3 * 50 * 2_000
    )


def test_search_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), k=20
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = VectorIndex.build(table(spark, rows))
    assert index.search(table(spark, [(1, [1.0])]), k=3).collect() == []
