"""Tests for global sorting and row numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators.ordering import sort_and_number
from tests.support import physical_plan, session_settings


def test_row_numbers_are_consecutive_across_sorted_partitions(spark):
    # Half of the rows are identical.
    df = spark.range(0, 600, 1, 6).select(
        (F.col("id") % 2 * F.col("id")).alias("value")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sort_and_number(df, [F.desc("value")], "position")
    assert "Arguments: rangepartitioning" not in physical_plan(numbered_df)

    rows = numbered_df.withColumn("part", F.spark_partition_id()).collect()
    assert [row.position for row in rows] == list(range(1, 601))
    assert [row.value for row in rows] == [*range(599, 0, -2), *[0] * 300]
    assert len({row.part for row in rows if row.value == 0}) > 1


def test_sort_and_number_handles_empty_input(spark):
    numbered_df = sort_and_number(spark.range(0), ["id"], "position")
    assert (numbered_df.columns, numbered_df.collect()) == (["id", "position"], [])
