"""Tests for feature pruning, site risk encoding and the scorecard against Python references."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.plans import features, refinement
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return features.train_features(spark, data_dir).where("label IN (0, 1)").toPandas()


def test_site_risk_uses_out_of_fold_target_encoding(spark, awkward_dir, as_if_large):
    users = refinement.encode_site_risk(spark, awkward_dir).collect()
    sites = defaultdict(set)
    for uid, name, *_ in run_sql(
        "FROM wa_train UNION ALL FROM wa_test", awkward_dir
    ).fetchall():
        if None not in (uid, name):
            sites[uid].add(name)
    assert sorted(user.uid for user in users) == sorted(sites)
    for label in (0, 1):
        assert (
            np.ptp(
                list(Counter(u.fold for u in users if u.known_label == label).values())
            )
            <= 1
        )
    for user in users:
        train_users = [other for other in users if other.fold not in (None, user.fold)]
        prior = np.mean([train_user.known_label for train_user in train_users])
        user_sites = sites[user.uid]
        site_labels = [
            [u.known_label for u in train_users if name in sites[u.uid]]
            for name in user_sites
        ]
        risks = [
            (sum(labels) + 20 * prior) / (len(labels) + 20) for labels in site_labels
        ]
        assert user[3:] == pytest.approx(
            (len(user_sites), prior, np.mean(risks), max(risks), min(risks))
        )


def test_scorecard_matches_reference_woe_logistic_regression(
    spark, data_dir, training, folder
):
    test_df = features.scoring_features(spark, data_dir).toPandas()
    labels = training.label.to_numpy()

    def log_odds(y: np.ndarray) -> float:
        return np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))

    def encode_woe(feature: str, df) -> list[float]:
        train_values = np.sort(training[feature].dropna().round(6))

        def assign_bin(value: float) -> int:
            floor_value = train_values[
                max(train_values.searchsorted(value, "right") - 1, 0)
            ]
            return (
                -1
                if np.isnan(value)
                else 10 * train_values.searchsorted(floor_value) // len(train_values)
            )

        train_bins = np.array(
            [assign_bin(value) for value in training[feature].round(6)]
        )
        bin_labels = [
            labels[train_bins == assign_bin(value)] for value in df[feature].round(6)
        ]
        return [log_odds(y) - log_odds(labels) if len(y) else 0 for y in bin_labels]

    x_train, x_test = (
        np.column_stack(
            [np.ones(len(df)), *[encode_woe(f, df) for f in STANDARD_FEATURES]]
        )
        for df in (training, test_df)
    )
    weights = np.zeros(55)
    penalty = np.diag([0.0, *[1.0] * 54])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * probs * (1 - probs) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - labels) + penalty @ weights
        )

    scored = refinement.fit_scorecard(spark, data_dir, folder.path).collect()
    expected = dict(zip(test_df.uid, 1 / (1 + np.exp(-x_test @ weights))))
    assert {row.uid: row.score for row in scored} == pytest.approx(expected, rel=0.005)
    rescored_df = refinement.fit_scorecard(spark, data_dir, model_dir=folder.path)
    assert_same_rows(rescored_df.collect(), scored)


def test_empty_tables(spark, empty_dir):
    feature_statuses = refinement.prune_features(spark, empty_dir).collect()
    assert {row.status for row in feature_statuses} == {"constant"}
    assert refinement.encode_site_risk(spark, empty_dir).collect() == []
    assert refinement.fit_scorecard(spark, empty_dir).collect() == []
