"""Tests for validation boosting rounds and continued training, using synthetic data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.learning.model import Learner, TrainingSet
from riskloom.learning.settings import BASELINE_SETTINGS, TUNED_SETTINGS, TreeSettings
from riskloom.operators.metrics import Metric
from riskloom.operators.reshape import create_local_df
from riskloom.sources.folders import Folder, RollingCheckpoint

FEATURES = ["coarse", "fine", "gappy", "noise"]
STUMPS = Learner(FEATURES, TreeSettings(num_leaves=2))


@pytest.fixture
def fitted_rounds(monkeypatch) -> list[int]:
    """Record the number of boosting rounds for each model trained from scratch."""
    round_counts = []
    original_boost = TrainingSet.boost

    def boost_spy(training_set, settings):
        round_counts.append(settings.rounds)
        return original_boost(training_set, settings)

    monkeypatch.setattr(TrainingSet, "boost", boost_spy)
    return round_counts


def make_metric_peaking_at(round_no: int) -> Metric:
    return Metric.of_standard("peak", -F.abs(F.col("round_no") - float(round_no)), True)


def test_training_is_extendable_only_when_trees_are_unchanged():
    assert TUNED_SETTINGS.is_extendable(10**9) and BASELINE_SETTINGS.is_extendable(
        360_000
    )
    assert not BASELINE_SETTINGS.is_extendable(360_001)


def test_rolling_checkpoint_preserves_row_order_and_deletes_only_own_versions(spark):
    rolling_checkpoint = RollingCheckpoint()
    df = spark.range(50).repartition(3)
    first_df = rolling_checkpoint.store(df)
    unmanaged_df = first_df.select((-F.col("id")).alias("id")).checkpoint()
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.entries())
    second_df = rolling_checkpoint.store(first_df.select((-F.col("id")).alias("id")))
    after = set(checkpoint_dir.entries())
    assert len(before - after) == len(after - before) == 1
    assert second_df.rdd.glom().collect() == unmanaged_df.rdd.glom().collect()
