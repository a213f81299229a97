"""Tests for feature definitions against hand-computed values, and for feature job outputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from riskloom.features.blocks import build_labelled_table
from riskloom.features.catalog import STANDARD_FEATURES, Catalog
from riskloom.operators.prefilter import KeyFilter
from riskloom.operators.skew import HotKeys
from riskloom.plans import features, features_sql
from riskloom.sources.folders import Folder
from riskloom.sources.inputs import InputTables
from tests.samples import SMALL_TABLES, as_line
from tests.support import (
    assert_matches_sql,
    physical_plan,
    read_report_rows,
    session_settings,
)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    return (
        sorted(features.train_features(spark, small_dir, str(output_dir)).collect()),
        output_dir,
    )


@pytest.mark.parametrize(
    ("feature", "expected"),
    [
        pytest.param(
            "voice_opp_num_unique_count", [2, 1, None, None], id="null is distinct"
        ),
        pytest.param(
            "voice_opp_num_count", [3, 0, None, None], id="null is not counted"
        ),
        pytest.param(
            "voice_opp_len_5", [1, 0, None, None], id="zero differs from absent"
        ),
        pytest.param(
            "voice_opp_len_8", [0, 0, None, None], id="code seen only in test"
        ),
        pytest.param("voice_opp_len_16", [0, 0, None, None], id="code seen nowhere"),
        pytest.param("sms_opp_len_13", [1, None, None, None], id="only null codes"),
        pytest.param("sms_in_out_1", [1, None, 1, None], id="blocks are independent"),
        pytest.param(
            "wa_name_unique_count", [2, 1, 1, None], id="rows with only a uid"
        ),
        pytest.param(
            "wa_visit_cnt_std", [4.5**0.5, None, None, None], id="sample deviation"
        ),
        pytest.param("wa_visit_cnt_median", [2.5, 2, None, None], id="middle pair"),
        pytest.param("wa_visit_cnt_sum", [5, 2, 0, None], id="empty sum"),
        pytest.param(
            "wa_down_flow_max", [5000, 3_000_000_000, None, None], id="beyond 32 bits"
        ),
    ],
)
def test_feature_values(published, feature, expected):
    rows, _ = published
    assert [row[feature] for row in rows] == pytest.approx(expected)


def test_output_columns_match_observed_codes_in_numeric_order(spark, published):
    columns = spark.read.parquet(str(published[1] / "train_features.parquet")).columns
    length_columns = [name for name in columns if name.startswith("voice_opp_len")]
    assert length_columns == ["voice_opp_len_5", "voice_opp_len_8", "voice_opp_len_11"]
    assert len(columns) == 2 + 44
    assert len(STANDARD_FEATURES) == 54


def test_shuffles_each_input_once_and_prunes_columns(spark, small_dir):
    inputs = InputTables.read(spark, small_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(build_labelled_table(inputs))
    assert plan.count(") Exchange") == 4
    assert plan.count("PushedFilters: [IsNotNull(uid)]") == 6
    assert "start_time" not in plan and "Python" not in plan


def test_log_with_hot_key_uses_one_narrow_and_two_wide_scans(
    spark, awkward_dir, as_if_large, monkeypatch
):
    plans, original_write = [], Folder.write

    def write_spy(self, name, df, **options):
        plans.append(physical_plan(df))
        original_write(self, name, df, **options)

    monkeypatch.setattr(Folder, "write", write_spy)
    monkeypatch.setattr(HotKeys, "find", None)
    features.voice_features(spark, awkward_dir)
    scan_pattern = r"voice_train.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)"
    narrow_scan, hot_key_scan, regular_scan = re.findall(scan_pattern, "".join(plans))
    assert "opp_num" not in narrow_scan[1] and "start_time" not in hot_key_scan[1]
    assert "gateway" in hot_key_scan[0] and "Not(" in regular_scan[0]


def test_key_filter_drops_most_unmatched_users_before_shuffle(spark):
    df = spark.range(100_000).select((F.col("id") % 20_000).cast("string").alias("uid"))
    keys_df = spark.range(1_000).select(F.col("id").cast("string").alias("uid"))
    filtered_df = KeyFilter.of(keys_df, "uid").apply(df)
    assert (
        filtered_df.join(keys_df, "uid").count() == 5_000 <= filtered_df.count() < 6_500
    )


def test_features_are_exact_when_hot_keys_exceed_broadcast_limit(
    spark, awkward_dir, nothing_broadcast
):
    result_df = features.train_features(spark, awkward_dir)
    assert_matches_sql(result_df, features_sql.TRAIN_FEATURES, awkward_dir)


def test_text_and_parquet_inputs_produce_same_feature_tables(
    spark, small_dir, tmp_path
):
    for table, rows in SMALL_TABLES.items():
        (tmp_path / f"{table}.txt").write_text(
            "".join(as_line(row) + "\r\n" for row in rows)
        )
    result_df = features.build_feature_tables(spark, str(tmp_path))
    assert_matches_sql(result_df, features_sql.BUILD_FEATURE_TABLES, small_dir)


def test_new_batch_reports_codes_missing_from_catalog(spark, small_dir, tmp_path):
    features.new_batch_features(spark, small_dir, str(tmp_path))
    unlisted_codes = {
        (row["block"], row["code"])
        for row in read_report_rows(tmp_path, "unlisted_codes")
    }
    assert unlisted_codes == {
        ("voice_opp_len", "8"),
        ("voice_call_type", "2"),
        ("sms_opp_len", "11"),
        ("sms_in_out", "0"),
    }


def test_new_batch_uses_saved_catalog(spark, small_dir, folder):
    catalog = Catalog({"voice_opp_len": [8, 99]})
    catalog.save(folder)
    features_df = features.new_batch_features(spark, small_dir, catalog_dir=folder.path)
    values = {
        row.feature: row.value for row in features_df.filter("uid = 'u5'").collect()
    }
    assert list(values) == catalog.names()
    assert (values["voice_opp_len_8"], values["voice_opp_len_99"]) == (1, 0)


def test_catalog_round_trips_through_feature_names():
    catalog = Catalog({"voice_opp_len": [-1, 8, 11], "sms_in_out": [0]})
    assert Catalog.from_names(["uid", *reversed(catalog.names())]) == catalog


def test_pivots_prefixes_in_lexicographic_order(spark, small_dir, folder):
    features.pivot_prefix_counts(spark, small_dir, folder.path)
    expected = ["uid", "voice_opp_head_1", "voice_opp_head_130", "voice_opp_head_170"]
    assert folder.read("prefix_counts.parquet").columns == expected


def test_pivot_raises_when_codes_exceed_max_values(spark, small_dir):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        with pytest.raises(ValueError, match="long form"):
            features.pivot_prefix_counts(spark, small_dir)
