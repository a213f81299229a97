"""Exact binary classification metrics, computed for any number of groups in one job.

The input has ``score`` and ``label`` columns. Rows without a valid probability or without a label
of 0 or 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import (
    blended_score,
    f1_score,
    is_flagged,
    has_valid_label_and_score,
    is_above_even_odds,
    row_log_loss,
)
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    assign_range_slices,
)
from riskloom.operators.reshape import union_all

# A function with the same output schema as ``binary_metrics``.
StandardMetricsFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def count_classes_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count ``positives`` and ``negatives``, grouped by the given columns."""
    return df.groupBy(*columns).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def count_classes_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each class per distinct score, collapsing any number of ties into one row."""
    return count_classes_by(scored.filter(has_valid_label_and_score()), *by, "score")


def compute_auc_totals(
    class_counts: DataFrame, order_col: str, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``auc`` and the sum of each measure per group.

    The AUC is the fraction of positive-negative pairs in which the positive ranks higher by
    ``order_col``, with ties counting half. It is null if a class is missing. Pairs within a range
    slice are counted with a window, and pairs across slices are derived from per-slice class
    counts, so no task has to sort a whole group.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    slice_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(order_col)
    concordant_pairs = positives * (F.sum(negatives).over(slice_window) - negatives / 2)
    sum_cols = {
        "positives": positives,
        "negatives": negatives,
        "wins": F.col("wins"),
        **measures,
    }
    slice_totals = (
        assign_range_slices(class_counts, [*by, order_col])
        .withColumn("wins", concordant_pairs)
        .groupBy(SLICE_COLUMN, *by)
        .agg(*[F.sum(column).alias(name) for name, column in sum_cols.items()])
    )
    return merge_slice_totals(slice_totals, by, list(measures))


def merge_slice_totals(
    slice_totals: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge per-slice totals into the output of ``compute_auc_totals``.

    Each input row holds a slice's class counts, within-slice concordant pairs (``wins``) and
    measure sums.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_across_slices = F.aggregate(
        F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, positives, negatives))),
        F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("lower")),
        lambda acc, counts: F.struct(
            (acc["wins"] + counts["positives"] * acc["lower"]).alias("wins"),
            (acc["lower"] + counts["negatives"]).alias("lower"),
        ),
    )["wins"]
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return slice_totals.groupBy(*by).agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
        F.try_divide(F.sum("wins") + concordant_across_slices, n_pairs).alias("auc"),
        *[F.sum(name).alias(name) for name in measures],
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, true and false positives, and the five standard metrics per group.

    Without ``by`` the result has exactly one row, even if no input row is valid.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    totals = compute_auc_totals(
        count_classes_by_score(scored, by),
        "score",
        by,
        true_positives=F.when(is_flagged(), positives),
        false_positives=F.when(is_flagged(), negatives),
        mistakes=F.when(is_above_even_odds(), negatives).otherwise(positives),
        loss=positives * row_log_loss(score) + negatives * row_log_loss(1 - score),
    )
    return compute_metrics_from_totals(
        totals.fillna(0, ["true_positives", "false_positives"]), by
    )


def compute_metrics_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive the ``binary_metrics`` columns from each group's counts, AUC, errors and loss."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_rows = positives + negatives
    f1 = f1_score(F.col("true_positives"), F.col("false_positives"), positives)
    return totals.select(
        *by,
        n_rows.alias("n_rows"),
        "positives",
        "negatives",
        "true_positives",
        "false_positives",
        "auc",
        f1.alias("f1"),
        blended_score(F.col("auc"), f1).alias("blended"),
        F.try_divide("mistakes", n_rows).alias("error"),
        F.try_divide("loss", n_rows).alias("log_loss"),
    )


def compute_cutoff_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts, true and false positives, and class totals at each score threshold."""
    class_counts = count_classes_by_score(scored, by)
    cumulative = with_running_totals(
        class_counts, [F.desc("score")], ["positives", "negatives"], by
    )
    return cumulative.withColumnsRenamed(
        {"positives_so_far": "true_positives", "negatives_so_far": "false_positives"}
    )


@dataclass(frozen=True)
class Metric:
    """A named evaluation metric and its optimization direction.

    ``rule(scored, by)`` receives valid rows and returns the ``by`` columns and a ``value`` per
    group. Without a rule, the name must be a column of ``binary_metrics``. A metric defined as a
    ``formula`` over those columns reuses their pass over the data.
    """

    name: str
    higher_is_better: bool
    rule: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    formula: Column | None = field(default=None, compare=False, repr=False)

    @classmethod
    def of_rows(cls, name: str, agg_expr: Column, higher_is_better: bool) -> Metric:
        """Create a metric from an aggregate expression over ``score`` and ``label``."""

        def compute_metric(scored: DataFrame, by: Sequence[str]) -> DataFrame:
            return scored.groupBy(*by).agg(agg_expr.alias("value"))

        return cls(name, higher_is_better, compute_metric)

    @classmethod
    def of_standard(cls, name: str, formula: Column, higher_is_better: bool) -> Metric:
        """Create a metric from a formula over the columns of ``binary_metrics``."""

        def compute_metric(scored: DataFrame, by: Sequence[str]) -> DataFrame:
            return binary_metrics(scored, by).select(*by, formula.alias("value"))

        return cls(name, higher_is_better, compute_metric, formula)


AUC = Metric("auc", higher_is_better=True)
F1 = Metric("f1", higher_is_better=True)
BLENDED = Metric("blended", higher_is_better=True)
ERROR = Metric("error", higher_is_better=False)
LOG_LOSS = Metric("log_loss", higher_is_better=False)
STANDARD_METRICS = (AUC, F1, BLENDED, ERROR, LOG_LOSS)


def example_metrics() -> tuple[Metric, Metric]:
    """Return an example of each kind of custom metric: ``res`` and ``brier``."""
    squared_error = F.pow(F.col("score") - F.col("label"), 2)
    return (
        Metric.of_standard("res", F.col("blended"), higher_is_better=True),
        Metric.of_rows("brier", F.avg(squared_error), higher_is_better=False),
    )


def evaluate_metrics(
    scored: DataFrame,
    by: Sequence[str],
    metrics: Sequence[Metric] = STANDARD_METRICS,
    standard_metrics_fn: StandardMetricsFunction = binary_metrics,
) -> DataFrame:
    """Return a ``metric``/``value`` row per group and metric; standard metrics share one pass."""
    standard_names = [metric.name for metric in metrics if metric.rule is None]
    needs_standard = standard_names or any(
        metric.formula is not None for metric in metrics
    )
    standard_df = standard_metrics_fn(scored, by) if needs_standard else None

    def evaluate_custom_metric(metric: Metric) -> DataFrame:
        if metric.formula is None:
            result = metric.rule(scored.filter(has_valid_label_and_score()), by)
        else:
            result = standard_df.select(*by, metric.formula.alias("value"))
        return result.select(
            *by, F.lit(metric.name).alias("metric"), F.col("value").cast("double")
        )

    results = [
        evaluate_custom_metric(metric) for metric in metrics if metric.rule is not None
    ]
    if standard_names:
        results.append(standard_df.unpivot(list(by), standard_names, "metric", "value"))
    return union_all(results)
