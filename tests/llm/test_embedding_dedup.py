from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.llm.embedding_dedup import EmbeddingDedup
from riskloom.llm.rotation_codes import QuantizedVectors
from riskloom.operators.reshape import create_local_df
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 50))
    pair[0, 0], pair[1, :2] = 1, [0.9, math.sqrt(1 - 0.9**2)]
    errors, bounds = [], []
    for seed in range(1000):
        quantized = QuantizedVectors.of(pair, seed, np.array([2 * seed, 2 * seed + 1]))
        errors.append(quantized.estimates(quantized)[0, 1] - 0.9)
        bounds.append(quantized.error_bounds(quantized, 0.9, risk=0.01)[0, 1])
    assert np.mean(errors) == pytest.approx(0, abs=0.005)
    assert np.mean(np.add(errors, bounds) < 0) <= 0.01
    assert max(bounds) < 0.3


def test_edges_and_groups_match_brute_force_near_threshold(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = l2_normalise(rng.normal(size=(150, 48)))
    # A third of the rows are near-duplicates of one vector; about half of all close pairs match.
    cluster_ids = np.append(np.zeros(200, int), rng.integers(0, 150, 400))
    vectors = (centroids[cluster_ids] + rng.normal(0, 0.0205, (600, 48))).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[:30], 4 * vectors[300:320]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = l2_normalise(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(members), n == min(members))
        for n, members in components.items()
    ]
    df = create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    assert_same_rows(EmbeddingDedup(tile_rows=40).groups(df).collect(), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(2, [1e-30, 2e-30], 1), *[(1, [1.0, 2.0], 1)] * 2, (None, [1e30, 2e30], 1)]
    expected += [
        (2, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
    ]
    rows += [(None, [3.0], 1), (7, [1.0] * 300, 1), (8, [1.0] * 299 + [0.5], 1)]
    expected += [(None, 0, None, True), (7, 1, 7, True), (8, 1, 7, False)]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(EmbeddingDedup().groups(df).collect(), expected)


def test_handles_empty_input(spark):
    df = create_local_df(spark, [(1, [1.0], 1)], VECTORS_SCHEMA).limit(0)
    assert EmbeddingDedup().groups(df).collect() == []
