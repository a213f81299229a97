"""Jobs that evaluate, rank and calibrate one model's scores, read from ``past_scores``.

Input rows are not deduplicated. Rows without a valid probability are ignored, as are rows
without a label of 0 or 1 in jobs that use the label.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import safe_sum
from riskloom.functions.scores import has_valid_score, ranking_order
from riskloom.functions.values import clamp, integer_divide
from riskloom.learning.calibration import IsotonicCalibrator
from riskloom.operators.metrics import (
    binary_metrics,
    compute_cutoff_counts,
    count_classes_by_score,
)
from riskloom.sources.csv_files import RANKING_FILE, write_ranking
from riskloom.sources.folders import materialize, output_folder
from riskloom.sources.inputs import read_table


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a scored population: exact AUC, F1, their blend, the error rate and log loss."""
    return binary_metrics(read_table(spark, data_dir, "past_scores")).drop("n_rows")


def auc_confidence(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute the AUC with a confidence interval, to distinguish real changes from sampling noise.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). It needs only each row's
    placement value (its rank within the other class), and is null if a class has under two rows.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    placements = {
        "positives": 1
        - F.try_divide(F.col("false_positives") - negatives / 2, "negatives_total"),
        "negatives": F.try_divide(
            F.col("true_positives") - positives / 2, "positives_total"
        ),
    }

    def weighted_mean(weight_col: str, value: Column) -> Column:
        return F.try_divide(F.sum(F.col(weight_col) * value), F.sum(weight_col))

    variance = sum(
        F.try_divide(
            F.abs(weighted_mean(count_col, p * p) - weighted_mean(count_col, p) ** 2),
            F.sum(count_col) - 1,
        )
        for count_col, p in placements.items()
    )
    auc = F.col("auc")
    margin = NormalDist().inv_cdf((1 + level) / 2) * F.col("standard_error")
    return (
        compute_cutoff_counts(read_table(spark, data_dir, "past_scores"))
        .agg(
            safe_sum("positives").alias("positives"),
            safe_sum("negatives").alias("negatives"),
            weighted_mean("positives", placements["positives"]).alias("auc"),
            F.sqrt(variance).alias("standard_error"),
        )
        .withColumns(
            {
                "auc_low": clamp(auc - margin, 0, 1),
                "auc_high": clamp(auc + margin, 0, 1),
            }
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one row per score cut-off."""
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return compute_cutoff_counts(read_table(spark, data_dir, "past_scores")).select(
        F.col("score").alias("cutoff"),
        true_positives,
        false_positives,
        F.try_divide(true_positives, "positives_total").alias("recall"),
        F.try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision_value"),
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gains per score decile; tied scores share a decile."""
    positives = F.col("positives")
    n_rows = positives + F.col("negatives")
    n_higher_scores = F.col("true_positives") + F.col("false_positives") - n_rows
    total_rows = F.col("positives_total") + F.col("negatives_total")
    positive_rate = F.sum(positives) / F.sum(n_rows)
    return (
        compute_cutoff_counts(read_table(spark, data_dir, "past_scores"))
        .groupBy(
            (integer_divide(10 * n_higher_scores, total_rows) + 1)
            .cast("int")
            .alias("decile")
        )
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(positives).alias("positives"),
            F.min("score").alias("min_score"),
            (F.sum(F.col("score") * n_rows) / F.sum(n_rows)).alias("mean_score"),
            positive_rate.alias("positive_rate"),
            F.try_divide(
                positive_rate, F.max("positives_total") / F.max(total_rows)
            ).alias("lift"),
            F.try_divide(F.max("true_positives"), F.max("positives_total")).alias(
                "captured_share"
            ),
        )
    )


def write_ranked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Rank a scored population, convert scores to predicted labels and write them in rank order."""
    scores_df = (
        read_table(spark, data_dir, "past_scores")
        .filter(has_valid_score())
        .select("uid", "score")
    )
    ranked_df = write_ranking(
        output_folder(spark, output_dir), RANKING_FILE, scores_df, single_file
    )
    return ranked_df.select("position", "uid", "score", "label")


def top_risk_users(spark: SparkSession, data_dir: str, users: int = 100) -> DataFrame:
    """Return the top-scoring users for manual review, keeping each user's maximum score."""
    scores_df = read_table(spark, data_dir, "past_scores").filter(
        has_valid_score() & F.isnotnull("uid")
    )
    max_scores_df = scores_df.groupBy("uid").agg(F.max("score").alias("score"))
    top_users_df = max_scores_df.orderBy(*ranking_order()).limit(users)
    position = F.row_number().over(Window.orderBy(*ranking_order()))
    return top_users_df.select(position.alias("position"), "uid", "score")


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator that maps inflated model scores to risk probabilities.

    Returns each distinct score with its row count, positive count and calibrated probability.
    """
    class_counts_df = materialize(
        count_classes_by_score(read_table(spark, data_dir, "past_scores"))
    )
    calibrator = IsotonicCalibrator.fit(class_counts_df)
    calibrator.save(output_folder(spark, output_dir))
    n_rows = (F.col("positives") + F.col("negatives")).alias("n_rows")
    return calibrator.apply(class_counts_df).select(
        "score", n_rows, "positives", "probability"
    )
