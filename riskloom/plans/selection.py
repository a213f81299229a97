"""Model selection jobs based on the out-of-fold scores in ``cv_scores``.

A setting is a hyperparameter combination of ``num_leaves`` and ``max_depth``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import (
    round_for_comparison,
    f1_score,
    has_valid_score,
    is_flagged,
    has_valid_label_and_score,
)
from riskloom.functions.values import map_values
from riskloom.operators.curves import best_rounds, fold_curve, kept_rounds, mark_stop
from riskloom.operators.metrics import (
    BLENDED,
    ERROR,
    STANDARD_METRICS,
    Metric,
    binary_metrics,
    compute_cutoff_counts,
    example_metrics,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.skew import broadcast_if_small, skew_join
from riskloom.sources.folders import materialize
from riskloom.sources.inputs import read_table

SETTING = ("num_leaves", "max_depth")
PATIENCE = 10


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five standard metrics for every setting, boosting round and fold."""
    keys = [*SETTING, "round_no", "fold"]
    metrics = binary_metrics(read_table(spark, data_dir, "cv_scores"), keys)
    return metrics.select(
        *keys, "n_rows", *[metric.name for metric in STANDARD_METRICS]
    )


def cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's mean and standard deviation across folds, by setting and boosting round."""
    return fold_curve(read_table(spark, data_dir, "cv_scores"), SETTING).drop(
        "fold_values"
    )


def _build_early_stopping_curves(scores: DataFrame, patience: int) -> DataFrame:
    monitored_metrics = [ERROR, BLENDED]
    return mark_stop(
        fold_curve(scores, SETTING, monitored_metrics),
        SETTING,
        monitored_metrics,
        patience,
    )


def early_stop(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Find the round where each setting's error or blended score triggers early stopping, and the round to keep."""
    curves = _build_early_stopping_curves(
        read_table(spark, data_dir, "cv_scores"), patience
    )
    return curves.select(
        *SETTING, "stop_round", "stalled_metric", "kept_round"
    ).distinct()


def best_config(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Rank settings by their lowest error in the rounds kept by early stopping; ties go to smaller trees."""
    curves = kept_rounds(
        _build_early_stopping_curves(read_table(spark, data_dir, "cv_scores"), patience)
    )
    rank = F.row_number().over(
        Window.orderBy(round_for_comparison("best_value"), *SETTING)
    )
    ranked_df = best_rounds(curves, SETTING, [ERROR]).select(
        *SETTING,
        "best_round",
        F.col("best_value").alias("error"),
        rank.alias("position"),
    )
    return ranked_df.withColumn("chosen", F.col("position") == 1)


def custom_metric(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] | None = None
) -> DataFrame:
    """Find each setting's best round for user-defined metrics.

    The defaults illustrate both supported kinds: ``res`` is a formula over the standard metrics,
    and ``brier`` is an aggregate over the scored rows.
    """
    metrics = example_metrics() if metrics is None else metrics
    curves = fold_curve(read_table(spark, data_dir, "cv_scores"), SETTING, metrics)
    higher_is_better = map_values(
        "metric", {metric.name: metric.higher_is_better for metric in metrics}
    )
    return best_rounds(curves, SETTING, metrics).select(
        *SETTING,
        "metric",
        higher_is_better.alias("higher_is_better"),
        "best_round",
        "best_value",
    )


def _filter_last_round(scores: DataFrame) -> DataFrame:
    """Return the rows from each setting's last boosting round."""
    last_rounds = scores.groupBy(*SETTING).agg(F.max("round_no").alias("round_no"))
    return scores.join(
        broadcast_if_small(last_rounds), [*SETTING, "round_no"], "left_semi"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the best F1 at each model's last round, and the F1 at the default 0.5."""
    keys = [*SETTING, "round_no"]
    scores = _filter_last_round(
        read_table(spark, data_dir, "cv_scores").filter(has_valid_label_and_score())
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    f1 = f1_score(true_positives, false_positives, F.col("positives_total"))
    candidate = F.struct(
        f1.alias("f1"),
        F.col("score").alias("cutoff"),
        (true_positives + false_positives).alias("flagged"),
    )
    f1_at_half = F.coalesce(
        F.min_by(f1, F.when(is_flagged(), F.col("score"))), F.lit(0.0)
    )
    return (
        compute_cutoff_counts(scores, keys)
        .groupBy(*keys)
        .agg(F.max(candidate).alias("best"), f1_at_half.alias("f1_at_half"))
        .select(*keys, "best.cutoff", "best.f1", "best.flagged", "f1_at_half")
    )


def blend_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by the average of the models' last-round scores, with ties sharing a rank.

    ``spread`` is the difference between a user's highest and lowest model score.
    """
    scores = read_table(spark, data_dir, "cv_scores").filter(
        has_valid_score() & F.isnotnull("uid")
    )
    model_scores = (
        _filter_last_round(scores)
        .groupBy("uid", *SETTING)
        .agg(F.avg("score").alias("own"))
    )
    user_scores = materialize(
        model_scores.groupBy("uid").agg(
            F.count("*").cast("int").alias("models"),
            F.avg("own").alias("score"),
            (F.max("own") - F.min("own")).alias("spread"),
            round_for_comparison(F.avg("own")).alias("level"),
        )
    )
    score_counts = user_scores.groupBy("level").agg(F.count("*").alias("users"))
    rank = F.col("users_so_far") - F.col("users") + 1
    cumulative_counts = with_running_totals(score_counts, [F.desc("level")], ["users"])
    score_ranks = cumulative_counts.select("level", rank.alias("position"))
    return skew_join(user_scores, score_ranks, "level").drop("level")
