"""Tests for rolling web features on a synthetic log skewed by one hot user."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

from riskloom.plans.behaviour import rolling_web_features
from riskloom.plans.behaviour_sql import ROLLING_WEB_FEATURES
from riskloom.sources.schemas import get_schema
from tests.support import assert_matches_sql, physical_plan, write_tables


def test_partition_count_scales_with_log_size(
    spark, as_if_large, tmp_path, monkeypatch
):
    columns = StructType.fromDDL(get_schema("wa_train")).names

    def make_visit(n: int) -> list:
        uid = f"u{n // 12}" if n % 2 else "gateway"
        name = f"site{n % 3}" if n % 5 else None
        values = {
            "uid": uid,
            "wa_name": name,
            "date": f"{n * n % 23:02}",
            "visit_cnt": n,
        }
        return [values.get(column) for column in columns]

    n_partitions = spark.sparkContext.defaultParallelism + 3
    data_dir = write_tables(
        tmp_path, {"wa_train": [make_visit(n) for n in range(50 * n_partitions)]}
    )
    monkeypatch.setattr("riskloom.plans.behaviour._VISITS_PER_TASK", 50)
    rolling_df = rolling_web_features(spark, data_dir)
    assert re.search(
        rf"hashpartitioning\(uid#\d+, {n_partitions}\)", physical_plan(rolling_df)
    )
    assert_matches_sql(rolling_df, ROLLING_WEB_FEATURES, data_dir)
