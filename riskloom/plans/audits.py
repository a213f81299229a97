"""Data quality jobs that validate inputs, labels and features before training."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features.blocks import build_train_test_table, build_training_table
from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.functions.clock import is_valid_date, is_valid_time
from riskloom.functions.values import round_double
from riskloom.learning.scorecard import RANKED_DECIMALS, class_counts_by_bin
from riskloom.operators.correlation import pairwise_correlation
from riskloom.operators.metrics import count_classes_by, compute_auc_totals
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import (
    create_names_df,
    create_local_df,
    union_with_source,
    unpivot_features,
    union_all,
)
from riskloom.sources.inputs import InputTables
from riskloom.sources.schemas import (
    SOURCE_TABLES,
    LOG_TABLES,
    LOGS,
    SPLITS,
    WEB_MEASURES,
)

# All input columns. Unpivoted rows identify their column by index, which is cheap to group by.
_INPUT_COLUMNS = [
    (table, column) for table, columns in SOURCE_TABLES.items() for column in columns
]


def _unpivot_table(table_name: str, table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, so that all columns are profiled in one scan and shuffle."""

    def build_cell_struct(column: str, dtype: str) -> Column:
        text, number = (
            (F.col(column), None) if dtype == "string" else (None, F.col(column))
        )
        return F.struct(
            F.lit(_INPUT_COLUMNS.index((table_name, column))).alias("place"),
            F.lit(text).cast("string").alias("text"),
            F.lit(number).cast("bigint").alias("number"),
        )

    return table.select(
        F.inline(F.array(*[build_cell_struct(*field) for field in table.dtypes]))
    )


def _is_invalid() -> Column:
    """Return whether a value fails its column's validation rule; never true for nulls."""

    def is_from_column(*columns: str) -> Column:
        indices = [
            index for index, (_, name) in enumerate(_INPUT_COLUMNS) if name in columns
        ]
        return F.col("place").isin(indices)

    return (
        F.when(is_from_column("label"), ~F.col("number").isin(0, 1))
        .when(is_from_column("start_time", "end_time"), ~is_valid_time("text"))
        .when(is_from_column("date"), ~is_valid_date("text"))
        .when(is_from_column(*WEB_MEASURES), F.col("number") < 0)
    )


def _count_rows_and_duplicates(table: DataFrame) -> DataFrame:
    distinct_df = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    row_count = F.sum("copies")
    return distinct_df.agg(
        row_count.alias("n_rows"), (row_count - F.count("*")).alias("repeated_rows")
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and invalid values per input column, and duplicate rows per table.

    Labels must be 0 or 1, times and dates well formed, and web measures non-negative.
    """
    inputs = InputTables.read(spark, data_dir)
    tables = {name: inputs.table(name) for name in SOURCE_TABLES}
    row_counts_df = union_with_source(
        {name: _count_rows_and_duplicates(df) for name, df in tables.items()},
        "table_name",
    )
    is_null = F.isnull("text") & F.isnull("number")
    frequency = F.col("copies")
    column_stats_df = (
        union_all(_unpivot_table(name, df) for name, df in tables.items())
        .groupBy("place", "text", "number")
        .agg(F.count("*").alias("copies"))
        .groupBy("place")
        .agg(
            F.sum(F.when(is_null, frequency)).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.sum(F.when(_is_invalid(), frequency)).alias("invalid_values"),
        )
    )
    indexed_columns = [(index, *names) for index, names in enumerate(_INPUT_COLUMNS)]
    report_df = create_local_df(
        spark, indexed_columns, "place int, table_name string, column_name string"
    )
    return (
        report_df.join(row_counts_df, "table_name")
        .join(column_stats_df, "place", "left")
        .drop("place")
        .fillna(0)
    )


def _count_rows_per_user(delivery: InputTables) -> DataFrame:
    """Count each uid's rows per table, and its 0 and 1 labels as ``zeros`` and ``ones``."""
    null_label = F.lit(None).cast("int").alias("label")
    tables = {
        name: delivery.table(name).select("uid", null_label) for name in LOG_TABLES
    }
    combined_df = union_with_source(
        {"user_labels": delivery.labels, **tables}, "table"
    ).filter(F.isnotnull("uid"))
    return combined_df.groupBy("uid").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in SOURCE_TABLES],
        F.count_if(F.col("label") == 0).alias("zeros"),
        F.count_if(F.col("label") == 1).alias("ones"),
    )


def _log_rows(*splits: str) -> Column:
    return reduce(add, [F.col(f"{log}_{split}") for log in LOGS for split in splits])


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose labels would harm training, with one row per user and issue."""
    label_count = F.col("user_labels")
    negative_count = F.col("zeros")
    positive_count = F.col("ones")
    issue_conditions = {
        "conflict": (negative_count > 0) & (positive_count > 0),
        "repeated": label_count > 1,
        "bad_label": label_count > negative_count + positive_count,
        "no_activity": _log_rows(*SPLITS) == 0,
        "unlabelled": (label_count == 0) & (_log_rows("train") > 0),
    }
    issues = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in issue_conditions.items()]
        )
    )
    return _count_rows_per_user(InputTables.read(spark, data_dir)).select(
        "uid",
        F.explode(issues).alias("issue"),
        label_count.alias("label_rows"),
        _log_rows(*SPLITS).alias("log_rows"),
    )


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the combination of input tables they appear in.

    This shows train/test overlap, and test users who are ``unscored`` because they have calls
    or messages but no web rows.
    """
    presence_flags = [(F.col(name) > 0).alias(f"in_{name}") for name in SOURCE_TABLES]
    is_unscored = (F.col("in_voice_test") | F.col("in_sms_test")) & ~F.col("in_wa_test")
    return (
        _count_rows_per_user(InputTables.read(spark, data_dir))
        .groupBy(*presence_flags)
        .agg(F.count("*").alias("users"), F.sum(_log_rows(*SPLITS)).alias("log_rows"))
        .withColumn("unscored", is_unscored)
    )


def _join_to_all_features(*metric_dfs: DataFrame) -> DataFrame:
    """Left join per-feature metrics to the full feature list, keeping all-null features."""
    report_df = create_names_df(
        metric_dfs[0].sparkSession, STANDARD_FEATURES, "feature"
    )
    for metric_df in metric_dfs:
        report_df = report_df.join(metric_df, "position", "left")
    return report_df.drop("position")


def _prepare_for_ranking(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.filter(F.isnotnull("value")).withColumn(
        "value", round_double("value", RANKED_DECIMALS)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between the training and scoring users.

    ``ks`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the empirical CDFs of the two splits.
    """
    unpivoted_df = unpivot_features(
        build_train_test_table(InputTables.read(spark, data_dir)),
        ["split"],
        STANDARD_FEATURES,
    )
    value = F.col("value")
    split_filters = {split: F.col("split") == split for split in SPLITS}
    is_null = value.isNull().cast("double")
    stats_df = unpivoted_df.groupBy("position").agg(
        *[
            F.avg(F.when(in_split, is_null)).alias(f"{split}_missing_share")
            for split, in_split in split_filters.items()
        ],
        *[
            F.avg(F.when(in_split, value)).alias(f"{split}_mean")
            for split, in_split in split_filters.items()
        ],
    )

    split_counts = [
        F.count_if(in_split).alias(split) for split, in_split in split_filters.items()
    ]
    histogram_df = (
        _prepare_for_ranking(unpivoted_df)
        .groupBy("position", "value")
        .agg(*split_counts)
    )
    train_cdf, test_cdf = (
        F.try_divide(f"{split}_so_far", f"{split}_total") for split in SPLITS
    )
    cumulative_df = with_running_totals(
        histogram_df, ["value"], SPLITS, by=["position"]
    )
    ks_df = cumulative_df.groupBy("position").agg(
        F.max(F.abs(train_cdf - test_cdf)).alias("ks")
    )
    return _join_to_all_features(stats_df, ks_df)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC, with risky users as the positive class.

    An ``auc`` below 0.5 means that risky users tend to have lower values.
    """
    unpivoted_df = unpivot_features(
        build_training_table(InputTables.read(spark, data_dir)),
        ["label"],
        STANDARD_FEATURES,
    )
    positive_value, negative_value = (
        F.when(F.col("label") == label, F.col("value")) for label in (1, 0)
    )
    class_stats_df = unpivoted_df.groupBy("position").agg(
        F.count(positive_value).alias("positives"),
        F.count(negative_value).alias("negatives"),
        F.avg(positive_value).alias("positive_mean"),
        F.avg(negative_value).alias("negative_mean"),
    )
    class_counts_df = count_classes_by(
        _prepare_for_ranking(unpivoted_df), "position", "value"
    )
    auc_df = compute_auc_totals(class_counts_df, "value", ["position"]).select(
        "position", "auc"
    )
    return _join_to_all_features(class_stats_df, auc_df).fillna(
        0, ["positives", "negatives"]
    )


def information_value(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute each feature's information value (IV), which also captures non-monotonic effects.

    Values are assigned to equal-frequency bins, with ties in the same bin and nulls in an extra
    bin. IV sums, over all bins, the difference between the two class shares times the log of
    their ratio (the weight of evidence). Every count is smoothed by adding 0.5, so that the
    result stays finite for single-class bins.
    """
    training_df = build_training_table(InputTables.read(spark, data_dir))
    smoothed_counts = {
        count_col: F.col(count_col) + 0.5 for count_col in ("positives", "negatives")
    }
    binned_df = class_counts_by_bin(training_df, STANDARD_FEATURES, bins).withColumns(
        smoothed_counts
    )

    def compute_class_share(count_col: str) -> Column:
        return F.col(count_col) / F.sum(count_col).over(Window.partitionBy("position"))

    positive_share = compute_class_share("positives")
    negative_share = compute_class_share("negatives")
    terms_df = binned_df.withColumn(
        "term",
        (positive_share - negative_share) * F.log(positive_share / negative_share),
    )
    iv_df = terms_df.groupBy("position").agg(
        F.count("*").cast("int").alias("n_bins"),
        F.sum("term").alias("information_value"),
    )
    return _join_to_all_features(iv_df).fillna(0, ["n_bins"])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant features by correlating each pair over rows where both are non-null."""
    return pairwise_correlation(
        build_training_table(InputTables.read(spark, data_dir)), STANDARD_FEATURES
    )
