"""Tests for idempotency and crash recovery of incremental merges and backfills."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.features.store import WebFeatureStore
from riskloom.plans import behaviour, incremental, incremental_sql
from riskloom.sources.clustered import ClusteredHistory
from riskloom.sources.folders import Folder
from riskloom.sources.inputs import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    modification_times,
    recorded_lookups,
    inject_crash,
    write_tables,
)


def test_upsert_is_idempotent_across_crashes_and_reruns(spark, awkward_dir, folder):
    with inject_crash(Folder, "write_json", "1.json"), pytest.raises(SimulatedCrash):
        incremental.upsert_web_features(spark, awkward_dir, folder.path)
    store = WebFeatureStore(folder / "web_features")
    assert store.deliveries() == ["wa_train"]
    assert {row.last_change for row in store.read().collect()} == {"inserted"}

    incremental.upsert_web_features(spark, awkward_dir, folder.path)
    mtimes_before = modification_times(folder.path)
    rerun_df = incremental.upsert_web_features(spark, awkward_dir, folder.path)
    assert modification_times(folder.path) == mtimes_before
    assert_matches_sql(rerun_df, incremental_sql.UPSERT_WEB_FEATURES, awkward_dir)


def test_merge_rewrites_only_affected_users(spark, small_dir, folder):
    store = WebFeatureStore(folder)
    visits = read_table(spark, small_dir, "wa_train")
    store.merge("first", visits)
    store.merge("second", visits.filter("uid = 'u2'"))
    assert folder.read("features/changes/batch=1").select("uid").collect() == [("u2",)]
    actual = sorted(
        store.read().select("uid", "last_change", "wa_visit_cnt_sum").collect()
    )
    assert actual == [
        ("u1", "unchanged", 5),
        ("u2", "updated", 4),
        ("u3", "unchanged", 0),
    ]


def test_backfill_skips_completed_partitions_and_recomputes_the_rest(
    spark, small_dir, tmp_path
):
    with inject_crash(Folder, "write", "cutoff_day=14"), pytest.raises(SimulatedCrash):
        incremental.backfill_weekly_features(spark, small_dir, str(tmp_path))
    weekly_dir = tmp_path / "weekly_features"
    completed_mtimes = modification_times(weekly_dir)
    Path(weekly_dir, "cutoff_day=14").mkdir()
    Path(weekly_dir, "cutoff_day=14", "part-00000").write_text("half a file")

    resumed_df = incremental.backfill_weekly_features(spark, small_dir, str(tmp_path))
    assert (
        completed_mtimes
        and completed_mtimes.items() < modification_times(weekly_dir).items()
    )
    assert_matches_sql(resumed_df, incremental_sql.BACKFILL_WEEKLY_FEATURES, small_dir)


def visit(date: str, flow: int = 1) -> tuple:
    return ("u1", "site", 1, 1, 1, flow, 0, date)


def test_backfill_recomputes_previously_open_week(spark, tmp_path, folder):
    def run_backfill(*dates: str) -> dict[int, int]:
        data_dir = write_tables(
            tmp_path / dates[-1], {"wa_train": list(map(visit, dates))}
        )
        weekly_df = incremental.backfill_weekly_features(spark, data_dir, folder.path)
        return dict(weekly_df.select("cutoff_day", "wa_name_count").collect())

    assert run_backfill("01", "08") == {7: 1, 14: 2}
    closed_week_mtimes = modification_times(
        folder.path_of("weekly_features/cutoff_day=7")
    )
    assert run_backfill("01", "08", "12", "16") == {7: 1, 14: 3, 21: 4}
    assert (
        modification_times(folder.path_of("weekly_features/cutoff_day=7"))
        == closed_week_mtimes
    )


def test_sum_overflow_returns_null_instead_of_wrapping(spark, tmp_path):
    max_long = 2**63 - 1
    visits = [
        visit("01", max_long),
        visit("01", max_long),
        visit("02", 5),
        visit("15", -max_long),
    ]
    data_dir = write_tables(tmp_path, {"wa_train": [*visits, visit("16", -9)]})
    rolling_df = behaviour.rolling_web_features(spark, data_dir).select(
        "day_no", "wa_down_flow_sum"
    )
    assert dict(rolling_df.collect()) == {1: None, 2: None, 15: -max_long, 16: None}
    weekly_df = incremental.backfill_weekly_features(spark, data_dir)[
        "cutoff_day", "wa_down_flow_sum"
    ]
    assert dict(weekly_df.collect()) == {7: None, 14: None, 21: max_long - 4}


def test_single_user_merge_prunes_history_files(
    spark, awkward_dir, folder, as_if_large
):
    store = WebFeatureStore(folder)
    visits = read_table(spark, awkward_dir, "wa_train")
    store.merge("first", visits)
    with recorded_lookups() as lookups:
        store.merge("second", visits.filter("uid = 'u7'"))
    assert (1, 3) in lookups and all(n_opened == 1 for n_opened, _ in lookups)
    updated_df = (
        store.read().filter("last_change = 'updated'").select("uid", "wa_name_count")
    )
    named_visits = visits.filter("uid = 'u7' AND wa_name IS NOT NULL")
    assert updated_df.collect() == [("u7", 2 * named_visits.count())]


def test_history_is_compacted_on_append(spark, folder):
    history = ClusteredHistory(folder, fan_in=2)
    for batch in range(5):
        history.append(
            batch, spark.range(batch).select(F.col("id").cast("string").alias("uid"))
        )
    for last_batch, n_runs in ((2, 2), (3, 1), (4, 2)):
        df = history.read(last_batch)
        assert len(df.inputFiles()) == n_runs
        assert set(df.collect()) == {
            (str(n), b) for b in range(last_batch + 1) for n in range(b)
        }
