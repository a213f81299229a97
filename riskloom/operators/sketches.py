"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import (
    blended_score,
    f1_score,
    is_flagged,
    has_valid_label_and_score,
)


def estimated_unique_count(column: str, precision_bits: int = 13) -> Column:
    """Estimate the distinct count with HyperLogLog; 13 bits give a standard error of 1.2%.

    Values are hashed first because the sketch would skip nulls and empty strings, which both
    count here. Small sets use a sparse representation that is cheap and practically exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), precision_bits))


def estimated_median(column: str, rank_error: float = 0.001) -> Column:
    """Estimate the median with a relative rank error of at most ``rank_error``."""
    return F.percentile_approx(
        F.col(column).cast("double"), 0.5, math.ceil(1 / rank_error)
    )


def find_heavy_hitters(
    df: DataFrame, column: str, by: Sequence[str], min_support: float
) -> DataFrame:
    """Find the frequent non-null values in each group using a frequent-items sketch.

    Every value with a relative frequency of at least ``min_support`` is returned with its
    ``estimated_rows``, and none below half that threshold. ``total_rows`` is exact.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)
    )
    group_stats = (
        df.filter(F.isnotnull(column))
        .groupBy(*by)
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
    )
    candidates = group_stats.select(
        *by, F.inline("top").alias(column, "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows")
    )


def estimated_metrics(
    scored: DataFrame, by: Sequence[str], n_quantiles: int = 250
) -> DataFrame:
    """Compute exact class counts and F1, and approximate AUC and blended score, in a single pass.

    Within each group, each class is summarized by evenly spaced quantiles of its scores, and the
    AUC is computed from the two sets. The error is at most about ``1.1 / n_quantiles``. Unlike
    with fixed-width bins, this bound holds however tightly the scores are clustered.
    """
    midpoints = ", ".join(
        f"{(index + 0.5) / n_quantiles}D" for index in range(n_quantiles)
    )
    probabilities = F.expr(f"array({midpoints})")
    accuracy = 40 * n_quantiles
    is_positive = F.col("label") == 1
    score = F.col("score")
    true_positives = F.count_if(is_positive & is_flagged())
    false_positives = F.count_if(~is_positive & is_flagged())
    quantile_exprs = [
        F.percentile_approx(F.when(in_class, score), probabilities, accuracy)
        for in_class in (~is_positive, is_positive)
    ]
    group_stats = (
        scored.filter(has_valid_label_and_score())
        .groupBy(*by)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            f1_score(true_positives, false_positives, F.count_if(is_positive)).alias(
                "f1"
            ),
            F.array(*quantile_exprs).alias("by_label"),
        )
    )
    exact_cols = [*by, "positives", "negatives", "f1"]
    class_quantiles = group_stats.select(
        *exact_cols, F.posexplode("by_label").alias("label", "scores")
    )
    quantile_scores = class_quantiles.select(
        *exact_cols, "label", F.explode("scores").alias("score")
    )

    # Count the negatives at or below each positive minus those at or above it, so ties cancel out.
    negatives = F.sum(1 - F.col("label"))
    window = Window.partitionBy(*by)
    net_concordant = negatives.over(window.orderBy(score)) - negatives.over(
        window.orderBy(score.desc())
    )
    auc = 0.5 + F.avg(F.when(is_positive, F.col("lead"))) / (2 * n_quantiles)
    return (
        quantile_scores.withColumn("lead", net_concordant)
        .groupBy(*exact_cols)
        .agg(F.when(F.col("negatives") > 0, auc).alias("auc"))
        .withColumn("blended", blended_score(F.col("auc"), F.col("f1")))
    )
