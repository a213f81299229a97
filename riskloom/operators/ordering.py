"""Running totals and row numbers over groups of any size.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
into slices of similar size, windows run within each slice, and the totals of the preceding slices
are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.folders import materialize, shared_folder

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into evenly sized slices and add the slice id; ties share a slice.

    The range bounds are nondeterministic, so the result must either be consumed once or be
    materialized.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total ``NAME_so_far`` and group total ``NAME_total`` per count."""
    group_key = F.struct(*by) if by else F.lit(0)
    sliced = materialize(
        assign_range_slices(df, [*by, *order_by]).withColumn("_group", group_key)
    )

    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy(SLICE_COLUMN)
    offsets = (
        sliced.groupBy("_group", SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            "_group",
            SLICE_COLUMN,
            *[
                (F.sum(n).over(offset_window) - F.col(n)).alias(f"{n}_so_far")
                for n in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )

    slice_window = (
        Window.partitionBy("_group", SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{n}_so_far": F.col(f"{n}_so_far") + F.sum(n).over(slice_window)
        for n in count_cols
    }
    return (
        sliced.join(offsets, ["_group", SLICE_COLUMN])
        .withColumns(running_totals)
        .drop("_group", SLICE_COLUMN)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    group_size_col: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, and optionally the group size.

    Tied rows get consecutive numbers. The source partition id is the tie-breaker, so even large
    numbers of identical rows are distributed across slices.
    """
    unit_counts = df.withColumns({"_unit": F.lit(1), "_origin": F.spark_partition_id()})
    numbered = with_running_totals(unit_counts, [*order_by, "_origin"], ["_unit"], by)
    renames = {
        "_unit_so_far": output_col,
        "_unit_total": group_size_col or "_unit_total",
    }
    return numbered.withColumnsRenamed(renames).drop("_unit", "_unit_total", "_origin")


def sort_and_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally and add 1-based row numbers with a single shuffle.

    Unlike a materialized table, a checkpoint preserves partition order, so the result can be
    written as ordered part files without another sort. Ties are broken as in ``with_row_number``.
    """
    shared_folder(df.sparkSession)
    sliced = assign_range_slices(
        df.withColumn("_origin", F.spark_partition_id()), [*order_by, "_origin"]
    )
    ordered = sliced.drop("_origin").sortWithinPartitions(*order_by)
    indexed = ordered.withColumn(
        output_col, F.monotonically_increasing_id()
    ).checkpoint()

    slice_stats = indexed.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - F.col("last")
    # Safe to broadcast: one row per partition.
    offsets = F.broadcast(slice_stats.select(SLICE_COLUMN, offset.alias("_shift")))
    joined = indexed.join(offsets, SLICE_COLUMN, "left")
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        SLICE_COLUMN, "_shift"
    )
