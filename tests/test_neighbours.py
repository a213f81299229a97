"""Tests for the nearest-neighbour join against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.reshape import create_local_df
from tests.support import assert_same_rows


def search(spark, points: np.ndarray, k: int, **options) -> list:
    df = create_local_df(
        spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )
    return sorted(nearest_neighbours(df.repartition(3), k, **options).collect())


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for i, point in enumerate(points):
        distances = np.sqrt(sum(diffs * diffs for diffs in (points - point).T))
        nearest_ids = [int(j) for j in np.argsort(distances, kind="stable") if j != i]
        neighbours += [
            (i, rank, j, distances[j])
            for rank, j in enumerate(nearest_ids[:k], start=1)
        ]
    return neighbours


def make_realistic_points(n_points: int) -> np.ndarray:
    """Generate points with long tails, an imputed value, tied counts, duplicates and an outlier."""
    rng = np.random.default_rng(5)
    traffic = rng.lognormal(15, 3, (n_points, 2)).round()
    traffic[::3] = 4.1e12
    points = np.hstack([traffic, rng.integers(0, 4, (n_points, 3))])
    points[: n_points // 3] = points[0]
    points[-1] = 1e15
    return rng.permutation(points)


def test_neighbours_are_exact_across_many_cells(spark):
    points = make_realistic_points(450)
    assert_same_rows(
        search(spark, points, 5, cell_points=24), brute_force_neighbours(points, 5)
    )


def test_neighbours_are_exact_with_hot_cells_and_broadcast_disabled(
    spark, nothing_broadcast
):
    points = np.vstack(
        [np.random.default_rng(6).normal(size=(90, 8)), np.zeros((45, 8))]
    )
    assert_same_rows(
        search(spark, points, 3, cell_points=16), brute_force_neighbours(points, 3)
    )


def test_cells_with_fewer_than_k_points(spark):
    points = np.array([[0.0, n] for n in range(6)] + [[100.0, 0], [-100.0, 0]])
    assert_same_rows(
        search(spark, points, 5, cell_points=6), brute_force_neighbours(points, 5)
    )


@pytest.mark.parametrize("n_points", [1, 3])
def test_input_with_fewer_than_k_points(spark, n_points):
    points = np.arange(2.0 * n_points).reshape(-1, 2)
    assert_same_rows(search(spark, points, 5), brute_force_neighbours(points, 5))


def test_approximate_neighbours_meet_distance_and_recall_bounds(spark):
    points = np.random.default_rng(7).lognormal(10, 2, (1500, 4))
    approx = np.array(search(spark, points, 5, slack=1.0, cell_points=128)).reshape(
        -1, 5, 4
    )
    exact = np.array(brute_force_neighbours(points, 5)).reshape(-1, 5, 4)[:, :, 3]
    ids = approx[:, :, 0]
    neighbours = approx[:, :, 2]
    distances = approx[:, :, 3]

    diffs = points[ids.astype(int)] - points[neighbours.astype(int)]
    assert distances == pytest.approx(np.linalg.norm(diffs, axis=2))
    assert (distances <= 2 * exact).all()
    assert (distances <= exact[:, 4:]).mean() >= 0.9
