"""Rules over a ``score`` column, the probability of risk, and a true ``label`` of 0 or 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cut-off for flagging a user, and the weights of the blended quality score.
CUTOFF = 0.5
AUC_WEIGHT = 0.6
F1_WEIGHT = 0.4

# Keeps the log loss of a confidently wrong score finite.
MIN_PROBABILITY = 1e-15

# Averages are compared at this many decimals, so that summation order decides nothing.
COMPARISON_DECIMALS = 10


def has_valid_label() -> Column:
    return F.col("label").isin(0, 1)


def has_valid_score() -> Column:
    """Whether the score is a probability. NaN sorts above every number, so it is not."""
    return F.col("score").between(0.0, 1.0)


def has_valid_label_and_score() -> Column:
    return has_valid_label() & has_valid_score()


def is_flagged(cutoff: float = CUTOFF) -> Column:
    return F.col("score") >= cutoff


def predicted_label(cutoff: float = CUTOFF) -> Column:
    """1 for a score at or above the cut-off, else 0."""
    return is_flagged(cutoff).cast("int")


def is_above_even_odds() -> Column:
    """The reading used for the error rate: unlike in ``decision``, an even chance means 0."""
    return F.col("score") > CUTOFF


def ranking_order() -> list[Column]:
    """Riskiest first; the uid makes the order of ties repeatable."""
    return [F.desc("score"), F.asc_nulls_first("uid")]


def round_for_comparison(value: Column | str) -> Column:
    return F.round(value, COMPARISON_DECIMALS)


def row_log_loss(probability: Column) -> Column:
    """The log loss of a row whose true class was given this probability."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def f1_score(
    true_positives: Column, false_positives: Column, positives: Column
) -> Column:
    """F1 of the risky class; 0 if nobody is risky and nobody is flagged."""
    f1 = F.try_divide(2 * true_positives, true_positives + false_positives + positives)
    return F.coalesce(f1, F.lit(0.0))


def blended_score(auc: Column, f1: Column) -> Column:
    """One figure for both the quality of the ranking and that of the decisions."""
    return AUC_WEIGHT * auc + F1_WEIGHT * f1
