"""Union, join, pivot and unpivot helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.values import double_array, all_not_null, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; mismatched columns raise an error."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, tagging each with its mapping key in a leading ``source_col`` column."""
    return union_all(
        df.select(F.lit(key).alias(source_col), "*") for key, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames grouped by the same keys, using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def unpivot_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: the keys, ``feature``, its 1-based ``position`` and ``value``."""
    exploded = df.select(
        *keys, F.posexplode(double_array(features)).alias("index", "value")
    )
    return exploded.select(
        *keys,
        F.lit(list(features))[F.col("index")].alias("feature"),
        (F.col("index") + 1).alias("position"),
        "value",
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from one or more local rows, using Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def create_names_df(
    spark: SparkSession, names: Iterable[str], column: str
) -> DataFrame:
    """Create a DataFrame of names with their 1-based ``position``.

    Reports use it as their base table so that every name appears even when the input is empty.
    """
    return create_local_df(
        spark, enumerate(names, start=1), f"position int, {column} string"
    )


def collect_pivot_values(df: DataFrame) -> list[Row]:
    """Collect the distinct rows to use as pivot values, in ascending order.

    Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``; such data should
    stay in long format.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = df.distinct().take(max_values + 1)
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{df.columns} take more than {max_values} values; keep them in long form "
            "or raise spark.sql.pivotMaxValues"
        )
    return sorted(pivot_values)


def category_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count ``n_rows`` per combination of the columns, skipping rows where any of them is null."""
    return (
        df.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
    )


def pivot_counts(
    df: DataFrame, key: str, category_col: str, output_names: Mapping[object, str]
) -> DataFrame:
    """Pivot row counts by category for each key with at least one non-null category.

    ``output_names`` maps category values to column names. Only observed key-category pairs are
    shuffled; pivoting and zero-filling happen afterwards.
    """
    counts = category_counts(df, key, category_col).repartition(key)
    pivoted = counts.groupBy(key).pivot(category_col, list(output_names)).sum("n_rows")
    renamed = pivoted.toDF(key, *[f"_{index}" for index in range(len(output_names))])
    count_exprs = [
        f"coalesce(_{i}, 0) AS {quoted(name)}"
        for i, name in enumerate(output_names.values())
    ]
    return renamed.selectExpr(key, *count_exprs)
