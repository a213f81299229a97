"""Tests for point-in-time features computed for multiple cutoffs from shared log scans."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.features.blocks import (
    build_active_user_features,
    build_point_in_time_features,
)
from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.functions.clock import event_day
from riskloom.learning.model import max_concurrent_fits
from riskloom.operators.skew import HOT_KEY_SETTING, HotKeys
from riskloom.plans.lifecycle import backtest_detection
from riskloom.sources.inputs import InputTables
from riskloom.sources.schemas import LOGS
from tests.support import assert_same_rows, session_settings, write_tables


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory) -> InputTables:
    """Synthetic logs with nulls, duplicates, invalid days, and hot, late and unlabelled users."""
    rng = np.random.default_rng(5)

    def sample_rows(*columns: list) -> list[tuple]:
        rows = [
            tuple(values[rng.integers(len(values))] for values in columns)
            for _ in range(90)
        ]
        return rows + rows[:9]

    uids = [None, "u1", "u2", "u3", "other", *["busy"] * 4]
    days = ["00", "07", "08", "14", "15"]
    times = [None, "03259999", *(f"{day}120000" for day in days)]
    names = [None, "a", "b", "c"]
    numbers = [None, 0, 1, 7, 10**12]
    codes = [None, 0, 1]
    contact_columns = uids, names, names, [None, 5, 11], times
    late_user_rows = [("late", "a", None, 1, 2**62, 2**62, 0, "09")] * 2
    tables = {
        "user_labels": [
            (uid, 0) for uid in ("u1", "u2", "u3", "busy", "late", "silent")
        ],
        "voice_train": sample_rows(*contact_columns, times, [None, 1, 3], codes),
        "sms_test": sample_rows(*contact_columns, codes),
        "wa_train": sample_rows(uids, names, *[numbers] * 4, codes, [None, "7", *days])
        + late_user_rows,
    }
    return InputTables.read(
        spark, write_tables(tmp_path_factory.mktemp("dated"), tables)
    )


def test_point_in_time_features_match_logs_filtered_to_each_cutoff(spark, delivery):
    users = delivery.labels.select("uid")
    logs = delivery.logs()
    expected = []
    for cutoff in (7, 14):
        filtered_logs = {
            log: df.filter(event_day(log) <= cutoff) for log, df in logs.items()
        }
        uids = [row.uid for df in filtered_logs.values() for row in df.collect()]
        features_df = users.join(
            build_active_user_features(filtered_logs), "uid"
        ).select("uid", *STANDARD_FEATURES)
        expected += [
            (cutoff, uid, uids.count(uid), *values)
            for uid, *values in features_df.collect()
        ]

    assert sorted(
        build_point_in_time_features(users, logs, [7, 14]).collect()
    ) == sorted(expected)
    with session_settings(spark, {HOT_KEY_SETTING: "25"}):
        assert_same_rows(
            build_point_in_time_features(users, logs, [7, 14]).collect(), expected
        )


def test_backtest_processes_each_log_once_for_all_cutoffs(spark, tmp_path):
    visits = [("u1", "site", 1, 1, 1, 1, 0, day) for day in ("02", "20")]
    data_dir = write_tables(tmp_path, {"user_labels": [("u1", 0)], "wa_train": visits})
    with mock.patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy:
        result = backtest_detection(spark, data_dir).filter(F.isnull("score"))
    assert find_spy.call_count == len(LOGS)
    assert sorted(result.select("cutoff_day", "log_rows").collect()) == [
        (7, 1),
        (14, 1),
        (21, 2),
    ]


def test_backtest_is_empty_without_dated_rows(spark, empty_dir):
    assert backtest_detection(spark, empty_dir).collect() == []


def test_max_concurrent_fits_decreases_with_row_count():
    assert [
        max_concurrent_fits(n, cores=12) for n in (0, 180_000, 1_800_000, 10**8)
    ] == [8, 8, 3, 1]
