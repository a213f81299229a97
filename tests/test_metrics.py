"""Tests for metrics and calibration against hand-computed or brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learning.calibration import IsotonicCalibrator
from riskloom.operators.metrics import AUC, Metric, binary_metrics, evaluate_metrics
from riskloom.operators.reshape import create_local_df
from riskloom.plans.evaluation import calibrate_scores

# Two scores equal the threshold: F1 treats them as predicted positives, the error rate does not.
SCORED_ROWS = [
    (0.9, 1),
    (0.8, 0),
    (0.5, 1),
    (0.5, 0),
    (0.4, 1),
    (0.3, 0),
    (0.2, 0),
    (0.1, 0),
]
INVALID_ROWS = [(None, 1), (float("nan"), 1), (-1.0, 0), (0.7, None), (0.7, -1)]
SCHEMA = "score double, label int"


def test_standard_metrics(spark):
    actual = binary_metrics(
        create_local_df(spark, SCORED_ROWS + INVALID_ROWS, SCHEMA)
    ).first()
    assert actual[:5] == (8, 3, 5, 2, 2)
    assert actual[5:] == pytest.approx(
        (23 / 30, 4 / 7, 0.688571, 3 / 8, 0.587820), abs=1e-6
    )


def test_single_class_auc_is_null_and_log_loss_is_clipped(spark):
    actual = binary_metrics(create_local_df(spark, [(0.0, 1)], SCHEMA)).first()
    assert (actual.auc, actual.blended, actual.f1) == (None, None, 0)
    assert actual.log_loss == pytest.approx(-np.log(1e-15))


def test_evaluates_custom_and_standard_metrics_together(spark):
    metrics = [
        AUC,
        Metric.of_rows("mean_score", F.avg("score"), higher_is_better=False),
        Metric.of_standard("gini", 2 * F.col("auc") - 1, higher_is_better=True),
    ]
    actual = dict(
        evaluate_metrics(
            create_local_df(spark, SCORED_ROWS + INVALID_ROWS, SCHEMA), [], metrics
        ).collect()
    )
    assert actual == pytest.approx(
        {"auc": 23 / 30, "mean_score": 3.7 / 8, "gini": 16 / 30}
    )


def _reference_isotonic_regression(
    n_rows: np.ndarray, positives: np.ndarray
) -> list[float]:
    """Apply the max-min formula: fit[k] = max over i <= k of min over j >= k of mean(i..j)."""
    cum_rows = np.cumsum([0, *n_rows])
    cum_pos = np.cumsum([0, *positives])
    with np.errstate(divide="ignore", invalid="ignore"):
        means = (cum_pos[None, 1:] - cum_pos[:-1, None]) / (
            cum_rows[None, 1:] - cum_rows[:-1, None]
        )
    suffix_min = np.fmin.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return [suffix_min[: k + 1, k].max() for k in range(len(n_rows))]


@pytest.mark.parametrize("source", ["shared", "awkward"])
def test_calibration_is_isotonic(
    spark, data_root, awkward_dir, as_if_large, folder, source
):
    data_dir = awkward_dir if source == "awkward" else str(data_root / "sf0.01")
    result = calibrate_scores(spark, data_dir, folder.path)
    _, n_rows, positives, probability = np.array(sorted(result.collect())).T
    assert probability == pytest.approx(
        _reference_isotonic_regression(n_rows, positives), abs=1e-12
    )

    reloaded = IsotonicCalibrator.load(folder).apply(result.select("score"))
    assert [row.probability for row in sorted(reloaded.collect())] == list(probability)


def test_calibration_handles_empty_input(spark, empty_dir):
    assert calibrate_scores(spark, empty_dir).collect() == []
