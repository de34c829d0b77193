"""Test cross-polytope LSH, and compare approximate nearest neighbour search with brute force."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from apothecast.llm.cross_polytope import HashTables, hadamard
from apothecast.llm.neighbours import SearchConfig, nearest_neighbours
from apothecast.llm.queries import embedding_neighbours
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.samples import read_sample_table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    vectors = np.random.default_rng(8).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_nearest_neighbours(ids: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id, query_vector in zip(ids.tolist(), unit_vectors):
        if query_id % 50 == 0:
            candidates = [
                pair
                for pair in zip(
                    (-query_vector * unit_vectors).sum(axis=1).tolist(), ids.tolist()
                )
                if pair[1] != query_id
            ]
            neighbours += [
                (query_id, rank, neighbour_id, -score)
                for rank, (score, neighbour_id) in enumerate(sorted(candidates)[:5], 1)
            ]
    return neighbours


def compute_recall(actual: list, expected: list) -> float:
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    hits = [
        (score, scores[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in actual
        if (query_id, neighbour_id) in scores
    ]
    assert len(actual) == len(expected) and all(
        abs(left - right) < 1e-12 for left, right in hits
    )
    return len(hits) / len(expected)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = make_unit_vectors(16, 3)
    assert hadamard(matrix) == pytest.approx(
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) @ matrix / 4
    )


@pytest.mark.parametrize(("dimensions", "min_bits"), [(1, 0), (6, 0), (6, 9)])
def test_probes_start_at_assigned_bucket_and_visit_each_bucket_once(
    dimensions, min_bits
):
    tables = HashTables(dimensions, 3, min_bits)
    vectors = make_unit_vectors(20, dimensions)
    probes = tables.probes(vectors, tables.buckets)
    assert (probes[:, :, 0] == tables.assign(vectors)).all()
    assert (probes[:, :, :2] == tables.probes(vectors, 2)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 * tables.buckets)).all()


def test_similar_vectors_collide_more_often_than_random_vectors():
    tables, (vectors, noise) = HashTables(64, 4), make_unit_vectors(2_000, 64).reshape(
        2, -1, 64
    )
    assert (tables.assign(vectors) == tables.assign(vectors + 0.3 * noise)).mean() > 0.5
    assert (tables.assign(vectors) == tables.assign(noise)).mean() < 0.02


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (5, [-1e-300, 0.0]),
        (6, [3.0, 4.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = (
        valid_rows
        + [(None, [1.0, 0.0])]
        + [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert_same_rows(
        result_df, [(0, 1, 3, 1.0), (0, 2, 4, 1.0), (0, 3, 6, 0.6), (0, 4, 5, -1.0)]
    )


def test_splits_skewed_buckets_without_losing_neighbours(spark, large_scale):
    ids = np.arange(900)
    vectors = make_unit_vectors(900, 8)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.01 * vectors[1::3]
    vectors_df = create_local_dataframe(
        spark, zip(ids.tolist(), vectors.tolist()), VECTORS_SCHEMA
    )
    config = SearchConfig(tables=4, bucket_rows=16, probes=12, cell_side=4)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), config
    )
    assert_same_rows(result_df, reference_nearest_neighbours(ids, vectors))


def test_recall_on_sample(spark):
    data_dir = get_sample_dir("sf0.1")
    embeddings_pdf = read_sample_table(data_dir, "embeddings")
    expected = reference_nearest_neighbours(
        embeddings_pdf.vec_id.to_numpy(),
        np.stack(embeddings_pdf.embedding).astype(float),
    )
    assert (
        compute_recall(embedding_neighbours(spark, data_dir).collect(), expected) >= 0.9
    )


def test_recall_generalizes_beyond_tuning_queries(spark):
    ids = np.arange(10_000)
    vectors = make_unit_vectors(10_000, 32)
    vectors_df = create_local_dataframe(
        spark, zip(ids.tolist(), vectors.tolist()), VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        SearchConfig(bucket_rows=64, tuning_queries=30),
    )
    assert (
        compute_recall(result_df.collect(), reference_nearest_neighbours(ids, vectors))
        >= 0.9
    )
