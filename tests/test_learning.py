"""Tests for the learner and model on small synthetic datasets with a known labelling rule."""

from __future__ import annotations

from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learning.binning import Bins
from riskloom.learning.model import Learner, RiskModel
from riskloom.learning.settings import BASELINE_SETTINGS, TreeSettings
from riskloom.operators.missing import FeatureEncoding
from riskloom.operators.reshape import create_local_df
from riskloom.sources.folders import materialize
from tests.support import assert_same_rows, physical_plan

LEARNER = Learner(
    ["signal", "gappy", "noise"],
    TreeSettings(rounds=6, num_leaves=4, min_rows_per_leaf=5),
)


@pytest.fixture(scope="module")
def rows(spark):
    """Training rows labelled positive when ``signal`` plus noise is high or ``gappy`` is null."""
    rng = np.random.default_rng(8)
    records = []
    for n, (signal, nullable, noise, jitter) in enumerate(
        rng.random((400, 4)).tolist()
    ):
        nullable = None if n % 10 == 0 else nullable
        records.append(
            (
                f"u{n}",
                int(nullable is None or signal + jitter / 4 > 1),
                signal,
                nullable,
                noise,
            )
        )
    schema = "uid string, label int, signal double, gappy double, noise double"
    return materialize(create_local_df(spark, records, schema))


@pytest.fixture(scope="module")
def model(rows) -> RiskModel:
    return LEARNER.fit(rows)


@pytest.fixture(scope="module")
def lopsided_rows(spark):
    """600 rows with a noisy feature, a skewed feature and a feature with a few nulls."""
    rng = np.random.default_rng(3)
    records = [
        (
            f"u{n}",
            int(draw < wide),
            wide,
            float(int(wide**8 * 9)),
            None if n < 10 else n % 200 / 1,
        )
        for n, (wide, draw) in enumerate(rng.random((600, 2)).tolist())
    ]
    schema = "uid string, label int, wide double, rare double, gappy double"
    return materialize(create_local_df(spark, records, schema))


@pytest.mark.parametrize(
    ("num_leaves", "max_depth", "depth"),
    [(200, 30, 7), (20, 7, 4), (32, 7, 5), (195, 3, 3)],
)
def test_tree_depth_respects_leaf_and_depth_limits(num_leaves, max_depth, depth):
    assert TreeSettings(num_leaves=num_leaves, max_depth=max_depth).depth == depth


def test_settings_are_passed_to_estimator(spark):
    estimator = BASELINE_SETTINGS.estimator(n_features=50)
    assert (
        estimator.getMaxIter(),
        estimator.getStepSize(),
        estimator.getMaxDepth(),
    ) == (300, 0.125, 7)
    assert (estimator.getMaxBins(), estimator.getMinInfoGain()) == (600, 0)
    assert (estimator.getFeatureSubsetStrategy(), estimator.getSubsamplingRate()) == (
        "40",
        1.0,
    )


def test_trees_grow_deep_on_small_dataset(lopsided_rows):
    model = (
        Learner(["wide", "rare", "gappy"], BASELINE_SETTINGS)
        .with_settings(rounds=2)
        .fit(lopsided_rows)
    )
    assert max(tree.depth for tree in model.trees.trees) > 4


@pytest.mark.parametrize("missing", ["mean", "learned"])
def test_feature_subsampling_matches_feature_fraction(lopsided_rows, missing):
    names = [f"x{n}" for n in range(54)]
    wide_df = lopsided_rows.withColumns({name: F.col("wide") for name in names})
    model = Learner(
        names, TreeSettings(1, max_depth=1, feature_fraction=0.8), missing
    ).fit(wide_df)
    rng = np.random.default_rng(0)
    features = [name for name, _ in model.encoding.inputs]
    subset_size = int(model.trees.getFeatureSubsetStrategy())
    distinct_counts = [
        len(set(rng.choice(features, subset_size, replace=False))) for _ in range(500)
    ]
    assert np.mean(distinct_counts) / len(names) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize("missing", ["mean", "learned"])
def test_split_points_are_at_least_45_rows_apart(lopsided_rows, folder, missing):
    learner = Learner(
        ["wide", "rare", "gappy"], BASELINE_SETTINGS, missing
    ).with_settings(rounds=4)
    model = learner.fit(lopsided_rows)
    values = np.array(
        [row.features for row in model.encoding.points(lopsided_rows).collect()]
    )
    for column, edges in zip(values.T, model.bins.edges):
        assert edges and min(np.histogram(column, [-np.inf, *edges, np.inf])[0]) >= 45

    # With the other features held constant, the score changes only at splits on "wide".
    probe_df = lopsided_rows.withColumns({"rare": F.lit(0.0), "gappy": F.lit(1.0)})
    scores = sorted(model.score(probe_df, "wide").collect())
    run_lengths = [len(list(run)) for _, run in groupby(row.score for row in scores)]
    assert len(run_lengths) > 3 and min(run_lengths) >= 45
    model.save(folder)
    assert sorted(RiskModel.load(folder).score(probe_df, "wide").collect()) == scores


def test_bins_respect_max_bins_and_isolate_frequent_nulls(rows):
    encoding = FeatureEncoding.two_sided(["gappy"])
    low, high = Bins.fit(
        encoding.points(rows), 400, encoding, max_bins=5, min_rows=40
    ).edges
    assert len(low) == 4 and low[0] < 0 and high[-1] > 1 and low[1:] == high[:-1]


def test_scoring_handles_nulls_unseen_in_training(model, rows):
    scores = model.score(rows.withColumn("signal", F.lit(None)))
    assert all(0 < row.score < 1 for row in scores.collect())


def test_filtering_on_score_does_not_duplicate_scoring_udf(model, rows):
    scored_df = model.score(rows, "uid")
    filtered_df = scored_df.filter("score >= 0.5")
    assert (
        physical_plan(filtered_df).count("UDF(")
        == physical_plan(scored_df).count("UDF(")
        > 0
    )


def test_reloaded_model_produces_identical_scores(model, rows, folder):
    model.save(folder)
    reordered_df = rows.select(*reversed(rows.columns))
    assert sorted(
        RiskModel.load(folder).score(reordered_df, "uid").collect()
    ) == sorted(model.score(rows, "uid").collect())


def test_staged_scores_match_models_with_fewer_rounds(model, rows):
    models_by_rounds = {3: LEARNER.with_settings(rounds=3).fit(rows), 6: model}
    expected = [
        (uid, rounds, score)
        for rounds, fitted in models_by_rounds.items()
        for uid, score in fitted.score(rows, "uid").collect()
    ]
    assert_same_rows(model.staged_scores(rows, "uid", every=3).collect(), expected)


def test_trees_without_splits_still_count_as_rounds(rows):
    constant_model = LEARNER.with_settings(min_split_gain=1e6).fit(rows)
    staged = constant_model.staged_scores(rows).distinct().collect()
    assert sorted(row.round_no for row in staged) == [1, 2, 3, 4, 5, 6]
