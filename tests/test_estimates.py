"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.metrics import binary_metrics
from riskloom.operators.sketches import (
    estimated_metrics,
    estimated_unique_count,
    find_heavy_hitters,
)
from riskloom.plans import estimates, features_sql, selection_sql
from riskloom.plans.shared_sql import POOLED_LOGS
from riskloom.sources.schemas import WEB_MEASURES
from tests.support import run_sql


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "shared": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def assert_near_percentile(
    estimate, values, percentile: float, tolerance: float
) -> None:
    values = np.sort(values.dropna().to_numpy(dtype=float))
    if len(values) == 0:
        assert estimate is None
        return
    lower_bound = values[math.ceil((percentile - tolerance) * len(values) / 100) - 1]
    upper_bound = values[math.floor((percentile + tolerance) * len(values) / 100)]
    assert (
        lower_bound - 1e-9 * abs(lower_bound)
        <= estimate
        <= upper_bound + 1e-9 * abs(upper_bound)
    )


def test_approx_unique_counts(spark, data_dir):
    approx_df = estimates.approx_unique_counts(spark, data_dir)
    sql = f"""SELECT {", ".join(approx_df.columns)} FROM ({features_sql.VOICE_FEATURES})
        FULL JOIN ({features_sql.SMS_FEATURES}) USING (uid)
        FULL JOIN ({features_sql.WEB_FEATURES}) USING (uid)"""
    exact_rows = sorted(run_sql(sql, data_dir).fetchall())
    for row, expected in zip(sorted(approx_df.collect()), exact_rows, strict=True):
        assert row.uid == expected[0]
        np.testing.assert_allclose(
            np.array(row[1:], float), np.array(expected[1:], float), 0.05
        )


def test_approx_unique_count_with_high_cardinality(spark):
    df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("name")
    )
    assert df.agg(estimated_unique_count("name")).first()[0] == pytest.approx(
        200_000, rel=0.05
    )


def test_approx_web_medians(spark, data_dir):
    visits_by_user = (
        run_sql(f"WITH {POOLED_LOGS} FROM wa", data_dir).df().groupby("uid")
    )
    approx_rows = estimates.approx_web_medians(spark, data_dir).collect()
    assert {
        row.uid: row.n_rows for row in approx_rows
    } == visits_by_user.size().to_dict()
    for row in approx_rows:
        user_visits = visits_by_user.get_group(row.uid)
        for measure in WEB_MEASURES:
            assert_near_percentile(
                row[f"wa_{measure}_median"], user_visits[measure], 50, 1
            )


def test_approx_feature_quantiles(spark, data_dir):
    training_pdf = run_sql(features_sql.TRAINING_ROWS, data_dir).df()
    approx_rows = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(approx_rows) == 54 * 7
    for row in approx_rows:
        assert row.n_values == training_pdf[row.feature].count()
        assert_near_percentile(
            row.estimate, training_pdf[row.feature], row.percent, 0.5
        )


def test_approx_auc(spark, data_dir):
    keys = "num_leaves, max_depth, round_no, fold"
    sql = f"SELECT {keys}, n_rows, f1, auc, blended FROM ({selection_sql.FOLD_METRICS})"
    exact_rows = sorted(run_sql(sql, data_dir).fetchall())
    approx_rows = sorted(estimates.approx_roc_auc(spark, data_dir).collect())
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        assert (*row[:4], row.positives + row.negatives, row.f1) == pytest.approx(
            expected[:6]
        )
        assert (row.auc, row.blended) == pytest.approx(expected[6:], abs=0.005)


def test_approx_auc_with_tightly_clustered_scores(spark):
    label = (F.col("id") % 7 == 0).cast("int")
    score = 0.2 + 1e-9 * F.greatest(F.rand(1) + 0.3 * label, F.lit(0.4))
    predictions_df = spark.range(200_000).select(
        label.alias("label"), score.alias("score")
    )
    exact_auc = binary_metrics(predictions_df).first().auc
    assert estimated_metrics(predictions_df, []).first().auc == pytest.approx(
        exact_auc, abs=0.005
    )


def test_approx_heavy_hitters(spark, data_dir):
    sql = f"""WITH {POOLED_LOGS}, cells(kind, key_value) AS (
            SELECT 'uid', uid FROM contact UNION ALL SELECT 'uid', uid FROM wa
            UNION ALL SELECT 'wa_name', wa_name FROM wa
            UNION ALL SELECT 'opp_num', opp_num FROM contact)
        SELECT kind, key_value, count(), sum(count()) OVER (PARTITION BY kind)
        FROM cells WHERE key_value IS NOT NULL GROUP BY kind, key_value"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(sql, data_dir).fetchall()}
    approx_counts = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }

    assert {
        key for key, (n, total) in exact_counts.items() if n >= 0.01 * total
    } <= set(approx_counts)
    for key, (estimate, total) in approx_counts.items():
        n, exact_total = exact_counts[key]
        assert (
            total == exact_total
            and n >= 0.005 * total
            and abs(estimate - n) <= 0.005 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, "heavy").when(bucket < 14, "light").otherwise(F.hex("id"))
    )
    df = spark.range(500_000).select(value.alias("value"))
    [(name, estimate, total)] = find_heavy_hitters(df, "value", [], 0.01).collect()
    assert (name, total) == ("heavy", 500_000) and abs(estimate - 5000) <= 2500
