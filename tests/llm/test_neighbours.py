"""Tests for cross-polytope LSH and nearest-neighbour recall against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import read_table_rows
from whalewatch.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from whalewatch.llm.neighbours import SearchSettings, VectorIndex, nearest_neighbours
from whalewatch.llm.queries import embedding_neighbours


def make_vectors_df(spark, rows: list[tuple]):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    embeddings = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    conflicting_columns = {
        name: ids for name in ("vector", "score", "rank", "bucket", "query_id")
    }
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, **conflicting_columns})
    )


def compute_recall(results: list[tuple], rows: list[tuple], k: int = 20) -> float:
    """Return mean recall@k, asserting each query has `k` ranked neighbours with exact scores."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    recalls = []
    for query_id, vector in zip(ids[ids % 20 == 0], matrix[ids % 20 == 0]):
        exact_scores = dict(
            zip(ids.tolist(), np.cumsum(matrix * vector, axis=1)[:, -1])
        )
        del exact_scores[query_id]
        ranked_ids = sorted(
            exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        query_results = [row[1:] for row in results if row[0] == query_id]
        retrieved_ids = {vec_id for _, vec_id, _ in query_results}
        expected_order = [vec_id for vec_id in ranked_ids if vec_id in retrieved_ids]
        assert len(query_results) == k and query_results == [
            (r, v, exact_scores[v]) for r, v in enumerate(expected_order, 1)
        ]
        recalls.append(len(retrieved_ids & set(ranked_ids[:k])) / k)
    return float(np.mean(recalls))


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_multiprobe_starts_at_primary_bucket_and_visits_each_bucket_once():
    hasher = CrossPolytopeHash(dimension=5, bits=6, seed=(1,))
    vectors = np.random.default_rng(0).standard_normal((50, 5))
    probed_buckets = hasher.probe(vectors, 64)
    assert (np.sort(probed_buckets) == np.arange(64)).all()
    assert (hasher.probe(vectors, 7) == probed_buckets[:, :7]).all()
    assert (hasher.probe(1e-30 * vectors) == probed_buckets[:, :1]).all()


def test_similar_vectors_collide_and_unrelated_vectors_do_not():
    hasher = CrossPolytopeHash(dimension=64, bits=10, seed=(1,))
    vectors, noise = np.random.default_rng(0).standard_normal((2, 2000, 64))
    assert (hasher.probe(vectors) == hasher.probe(vectors + 0.1 * noise)).mean() > 0.6
    assert (hasher.probe(vectors) == hasher.probe(noise)).mean() < 0.01


@pytest.mark.parametrize("catalog", ["small", "medium"])
def test_report_recall_is_at_least_90_percent(spark, request, catalog):
    folder = request.getfixturevalue(catalog)
    rows = read_table_rows(folder, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(collect_sorted_rows(embedding_neighbours(spark, folder)), rows)
        >= 0.9
    )


def test_recall_holds_with_varying_norms_dense_clusters_and_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = 3 * matrix[0]
    matrix[1::6] = matrix[1] + 0.01 * rng.standard_normal((500, 24))
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(spark, rows)
    search_settings = SearchSettings(bucket_rows=8, tile_rows=30)
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, search_settings
    )
    assert compute_recall(collect_sorted_rows(result_df), rows) >= 0.9


def test_outlier_query_still_returns_k_neighbours(spark):
    cluster = 1 + 0.01 * np.random.default_rng(0).standard_normal((1000, 16))
    vectors = make_vectors_df(
        spark, [*enumerate(cluster.tolist(), 1), (0, [-1.0] * 16)]
    )
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, SearchSettings(bucket_rows=16)
    )
    assert collect_sorted_rows(result_df.groupBy("query_id").count()) == [
        (n, 20) for n in range(0, 1001, 20)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (5, [-1.0, -2.0]),
        (4, [2.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
    ]
    rows += [(6, [1.0, 0.0]), (6, [3.0, 0.0, 9.0]), (None, [1.0, 1.0])]
    vectors = make_vectors_df(
        spark, rows + [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 6, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 5, -5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert nearest_neighbours(vectors, vectors).count() == 0


def test_persisted_index_matches_direct_search(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).standard_normal((600, 12)).tolist()))
    vectors = make_vectors_df(spark, rows)
    search_settings = SearchSettings(tables=4, bucket_rows=16, seed=7)
    queries = vectors.filter("vec_id % 20 = 0")
    VectorIndex.build(vectors, str(tmp_path), max_k=10, settings=search_settings)
    index = VectorIndex.load(spark, str(tmp_path))
    actual = collect_sorted_rows(index.search(queries, 5))
    assert actual == collect_sorted_rows(
        nearest_neighbours(vectors, queries, 5, search_settings)
    )
    assert compute_recall(actual, rows, 5) >= 0.9
    with pytest.raises(ValueError, match="1 to 10 neighbours"):
        index.search(queries, 11)


def test_supports_queries_with_more_dimensions_than_indexed_vectors(spark):
    vectors = make_vectors_df(spark, [(1, [1.0]), (2, [0.0, 2.0])])
    queries = make_vectors_df(spark, [(8, [1.0, 1.0, 9.0]), (9, [0.0, 0.0, 9.0])])
    actual = collect_sorted_rows(nearest_neighbours(vectors, queries, 2))
    assert actual == [(8, 1, 2, 2.0), (8, 2, 1, 1.0), (9, 1, 1, 0.0), (9, 2, 2, 0.0)]
