"""Single-pass, bounded-memory approximations for exploration that does not need exact results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.blocks import build_training_table
from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.operators.reshape import (
    create_names_df,
    union_with_source,
    unpivot_features,
    union_all,
)
from riskloom.operators.sketches import (
    estimated_median,
    estimated_metrics,
    estimated_unique_count,
    find_heavy_hitters,
)
from riskloom.sources.inputs import InputTables, read_table
from riskloom.sources.schemas import WEB_MEASURES

# Maps each distinct-count feature to its log and source column.
_UNIQUE_COUNTS = {
    "voice_opp_num_unique_count": ("voice", "opp_num"),
    "voice_opp_head_unique_count": ("voice", "opp_head"),
    "sms_opp_num_unique_count": ("sms", "opp_num"),
    "sms_opp_head_unique_count": ("sms", "opp_head"),
    "wa_name_unique_count": ("wa", "wa_name"),
}


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five distinct-count features using at most a few kilobytes per user."""

    def aggregate_log(log: str, df: DataFrame) -> DataFrame:
        estimates = [
            (estimated_unique_count(column) if source == log else F.lit(None)).alias(
                feature
            )
            for feature, (source, column) in _UNIQUE_COUNTS.items()
        ]
        return df.filter(F.isnotnull("uid")).groupBy("uid").agg(*estimates)

    logs = InputTables.read(spark, data_dir).logs()
    estimates_df = union_all(aggregate_log(log, df) for log, df in logs.items())
    return estimates_df.groupBy("uid").agg(
        *[F.max(name).alias(name) for name in _UNIQUE_COUNTS]
    )


def approx_web_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four median features per user with a relative rank error of at most 0.001."""
    web_df = InputTables.read(spark, data_dir).log("wa").filter(F.isnotnull("uid"))
    medians = [
        estimated_median(name).alias(f"wa_{name}_median") for name in WEB_MEASURES
    ]
    return web_df.groupBy("uid").agg(F.count("*").alias("n_rows"), *medians)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles for every training feature."""
    long_df = unpivot_features(
        build_training_table(InputTables.read(spark, data_dir)), [], STANDARD_FEATURES
    )
    quantiles_df = long_df.groupBy("position").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [percent / 100 for percent in percents]).alias(
            "estimates"
        ),
    )
    features_df = create_names_df(spark, STANDARD_FEATURES, "feature").join(
        quantiles_df, "position", "left"
    )
    exploded_df = features_df.select(
        "*", F.posexplode(F.lit(list(percents))).alias("index", "percent")
    )
    return exploded_df.fillna(0, ["n_values"]).select(
        "feature", "percent", "n_values", F.get("estimates", "index").alias("estimate")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and the blended score per hyperparameter set, round and fold without sorting."""
    group_keys = ["num_leaves", "max_depth", "round_no", "fold"]
    return estimated_metrics(read_table(spark, data_dir, "cv_scores"), group_keys)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters that skew features: users, sites and numbers in ``share`` of log rows."""
    inputs = InputTables.read(spark, data_dir)
    source_dfs = {
        "uid": union_all(df.select("uid") for df in inputs.logs().values()),
        "wa_name": inputs.log("wa"),
        "opp_num": inputs.contacts("opp_num"),
    }
    key_dfs = {
        key_col: df.select(F.col(key_col).alias("key_value"))
        for key_col, df in source_dfs.items()
    }
    return find_heavy_hitters(
        union_with_source(key_dfs, "kind"), "key_value", ["kind"], share
    )
