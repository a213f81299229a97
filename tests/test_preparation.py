"""Tests for folds, mean imputation and oversampling; random outputs are checked by invariants."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.features.catalog import STANDARD_CATALOG, STANDARD_FEATURES
from riskloom.operators.classes import assign_folds, class_shares
from riskloom.operators.missing import feature_means
from riskloom.operators.oversampling import oversample
from riskloom.operators.reshape import create_local_df
from riskloom.plans import preparation
from riskloom.plans.features_sql import TRAINING_ROWS
from tests.samples import SMALL_TABLES
from tests.support import assert_same_rows, read_report_rows, run_sql, write_tables

LABELS_SCHEMA = "uid string, label int"
POINTS_SCHEMA = f"{LABELS_SCHEMA}, features array<double>"


def test_folds_are_stratified_shuffled_and_deterministic(spark, as_if_large):
    rows = (
        [(f"u{n:03}", int(n % 5 == 0)) for n in range(900)]
        + [(None, 0)] * 101
        + [("u000", 1)]
    )
    df = create_local_df(spark, rows, LABELS_SCHEMA)
    folds = assign_folds(df, 4).collect()

    assert_same_rows([row[:2] for row in folds], rows)
    for label in (0, 1):
        sizes = Counter(row.fold for row in folds if row.label == label)
        assert (
            set(sizes) == {0, 1, 2, 3}
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    fold_sequence = [
        row.fold for row in sorted(row for row in folds if row.uid and not row.label)
    ]
    assert len(set(zip(fold_sequence, fold_sequence[1:]))) == 16
    assert_same_rows(
        assign_folds(df.orderBy(F.desc("uid")).repartition(7), 4).collect(), folds
    )
    assert Counter(assign_folds(df, 4, seed=1).collect()) != Counter(folds)


def test_duplicates_share_a_fold_except_at_fold_boundaries(spark):
    rows = [(f"u{n}", 0) for n in range(100)] * 2
    folds = assign_folds(create_local_df(spark, rows, LABELS_SCHEMA), 3)
    assert folds.distinct().count() <= 100 + 2


def test_percentages_round_half_up(spark):
    rows = [("u", 1)] + [("u", 0)] * 799 + [("u", None)] * 200
    shares = class_shares(create_local_df(spark, rows, LABELS_SCHEMA)).collect()
    expected = [(0, 1, "zero", 799, 0.799, "99.88%"), (1, 2, "one", 1, 0.001, "0.13%")]
    assert_same_rows(shares, expected)


def test_means_are_bitwise_identical_across_partition_counts(spark):
    rng = random.Random(3)
    rows = [
        (rng.lognormvariate(0, 8) * rng.choice([1, -1]), 2**62, None)
        for _ in range(500)
    ]
    df = create_local_df(spark, rows, "wild double, huge bigint, absent double")
    means = [feature_means(df.repartition(n), df.columns) for n in (1, 3, 7)]
    assert means[0] == means[1] == means[2]
    expected = {"wild": np.mean([row[0] for row in rows]), "huge": 2.0**62}
    assert means[0] == pytest.approx(expected, rel=1e-12)


def test_imputes_new_batch_with_saved_means(spark, small_dir, folder):
    folder.write_json(preparation.MEANS_FILE, {"voice_opp_num_count": 7 / 3})
    imputed_df = preparation.impute_from_train(spark, small_dir, means_dir=folder.path)
    actual = imputed_df.select(
        "uid", "filled_cells", "voice_opp_num_count", "sms_opp_num_count"
    )
    assert_same_rows(actual.collect(), [("u5", 0, 1.0, 1.0), ("u6", 1, 7 / 3, None)])


def test_all_null_features_are_reported(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path, {**SMALL_TABLES, "sms_test": []})
    preparation.impute_mean(spark, data_dir, folder.path)
    unusable = (folder / "reports").read_json("unusable_features.json")
    assert unusable == {"train": [], "test": STANDARD_CATALOG.names(["sms"])}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def training(data_dir) -> pd.DataFrame:
    df = run_sql(TRAINING_ROWS, data_dir).df()
    return df.astype(dict.fromkeys(STANDARD_FEATURES, float))


def filled(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    features = list(STANDARD_FEATURES)
    return df[features].fillna(train_df[features].mean()).fillna(0).to_numpy()


def five_nearest_distances(points: np.ndarray) -> np.ndarray:
    return np.sort(np.linalg.norm(points[:, None] - points[None], axis=2), axis=1)[
        :, 1:6
    ]


@pytest.mark.parametrize("job", ["minority_neighbours", "approx_minority_neighbours"])
def test_minority_neighbours_match_brute_force_search(spark, data_dir, training, job):
    minority = training[training.label == 1]
    if job.startswith("approx"):
        minority = minority.dropna(subset="uid").drop_duplicates("uid")
    nearest_distances = five_nearest_distances(filled(minority, training))
    expected = [
        (uid, rank, distance)
        for uid, distances in zip(minority.uid, nearest_distances)
        for rank, distance in enumerate(distances, start=1)
    ]
    actual = getattr(preparation, job)(spark, data_dir)
    assert_same_rows(actual.drop("neighbour_uid").collect(), expected)


def assert_valid_oversampling(real: pd.DataFrame, synthetic: pd.DataFrame) -> None:
    """Assert that synthetic rows balance the classes and interpolate between k=5 neighbours."""
    minority = real[real.label == 1]
    assert len(minority) + len(synthetic) == len(real) - len(minority)
    assert (synthetic.label == 1).all() and synthetic.uid.isna().all()
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=0.06)
    assert synthetic.base_uid.nunique() > 0.85 * len(minority)

    vectors = dict(zip(minority.uid, map(np.array, minority.features)))
    knn_radius = dict(
        zip(minority.uid, five_nearest_distances(np.stack(minority.features))[:, -1])
    )
    for row in synthetic.itertuples():
        base = vectors[row.base_uid]
        diff = vectors[row.neighbour_uid] - vectors[row.base_uid]
        assert np.linalg.norm(diff) <= knn_radius[row.base_uid] * (1 + 1e-9)
        np.testing.assert_allclose(row.features, base + row.gap * diff)


def test_smote(spark, data_dir, training, tmp_path):
    df = preparation.smote(spark, data_dir, str(tmp_path)).toPandas()
    real = df[df.sample_no == 0]
    synthetic = df[df.sample_no > 0]

    expected = zip(training.uid, training.label, filled(training, training).tolist())
    assert_same_rows(zip(real.uid, real.label, map(list, real.features)), expected)
    assert sorted(synthetic.sample_no) == list(range(1, len(synthetic) + 1))
    assert_valid_oversampling(real, synthetic)
    shares = read_report_rows(tmp_path, "class_shares")
    assert [row["percent_text"] for row in shares if row["stage"] == "after"] == [
        "50.00%"
    ] * 2


def test_held_out_rows_do_not_leak_into_imputation_or_smote(spark, data_dir, training):
    df = preparation.smote_within_folds(spark, data_dir).toPandas()
    expected_counts = Counter(zip(training.uid, training.label))
    held_out = df[df.role == "held_out"]
    assert Counter(zip(held_out.uid, held_out.label)) == expected_counts

    raw_df = training.drop(columns="label").drop_duplicates("uid")
    for _, fold_df in df.groupby("held_out_fold"):
        train_df = fold_df[fold_df.role == "train"]
        real = fold_df[fold_df.role != "synthetic"]
        assert Counter(zip(real.uid, real.label)) == expected_counts
        expected = filled(
            real.merge(raw_df, "left", "uid"), train_df.merge(raw_df, "left", "uid")
        )
        np.testing.assert_allclose(np.stack(real.features), expected, rtol=1e-9)
        assert_valid_oversampling(train_df, fold_df[fold_df.role == "synthetic"])


def test_oversampling_depends_on_seed_not_partitioning(spark):
    rows = [
        (uid, 0, [float(n % 3), 1.0])
        for n, uid in enumerate([None, None, *"aabcdefgh"])
    ]
    df = create_local_df(spark, rows + [("z", 1, [9.0, 9.0])] * 40, POINTS_SCHEMA)
    balanced_rows = Counter(map(str, oversample(df).collect()))
    assert sum(balanced_rows.values()) == 80
    assert Counter(map(str, oversample(df.repartition(5)).collect())) == balanced_rows
    assert Counter(map(str, oversample(df, seed=1).collect())) != balanced_rows


@pytest.mark.parametrize(
    ("risky", "others", "added"), [(0, 4, 0), (1, 4, 0), (3, 3, 0), (2, 9, 7)]
)
def test_oversampling_handles_small_minority_classes(spark, risky, others, added):
    rows = [(f"u{n}", int(n < risky), [float(n)]) for n in range(risky + others)]
    assert (
        oversample(create_local_df(spark, rows, POINTS_SCHEMA)).count()
        == len(rows) + added
    )
