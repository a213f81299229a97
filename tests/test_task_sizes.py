"""Tests for how work is partitioned across tasks, using synthetic tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom.learning.model import Learner, choose_boosting_task_count
from riskloom.learning.settings import TreeSettings
from riskloom.sources.folders import materialize


@pytest.fixture(scope="module")
def rows(spark):
    row_id = F.col("id")
    columns = {
        "uid": row_id.cast("string"),
        "label": (row_id % 2).cast("int"),
        "x": row_id % 7,
    }
    return materialize(spark.range(24_000).withColumns(columns).drop("id"))


def test_large_histograms_reduce_task_count_without_dropping_rows(rows):
    matrix_df = Learner(["x"], TreeSettings(max_bins=600)).prepare(rows).matrix
    assert (matrix_df.rdd.getNumPartitions(), matrix_df.count()) == (1, 24_000)
    assert [
        choose_boosting_task_count(n, 600, cores=12) for n in (90_000, 900_000, 10**8)
    ] == [2, 6, 200]
