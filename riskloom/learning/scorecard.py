"""An interpretable, additive risk scorecard that assigns points to each feature bin."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import quoted, integer_divide, round_double
from riskloom.operators.classes import ClassCounts
from riskloom.operators.metrics import count_classes_by
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import unpivot_features
from riskloom.sources.folders import Folder

SCORECARD_FILE = "scorecard.json"

# Round feature values before ranking so that floating-point noise cannot break ties.
RANKED_DECIMALS = 6


def class_counts_by_bin(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per feature ``position`` and equal-frequency bin.

    ``lowest`` is the bin's minimum value. Equal values share a bin, and nulls get an extra bin.
    """
    long_df = unpivot_features(df, ["label"], features)
    long_df = long_df.withColumn("value", round_double("value", RANKED_DECIMALS))
    n_non_null = F.when(
        F.isnotnull("value"), F.col("positives") + F.col("negatives")
    ).otherwise(0)
    counts_df = count_classes_by(long_df, "position", "value").withColumn(
        "known", n_non_null
    )
    n_below = F.col("known_so_far") - F.col("known")
    bin_no = F.when(
        F.isnotnull("value"), integer_divide(n_bins * n_below, F.col("known_total"))
    )
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    ranked_df = with_running_totals(counts_df, ["value"], ["known"], by=["position"])
    by_bin = ranked_df.groupBy("position", bin_no.alias("bin_no"))
    return by_bin.agg(F.min("value").alias("lowest"), *sums)


@dataclass(frozen=True)
class FeaturePoints:
    """A feature's ``points`` per bin.

    ``limits`` holds the bins' lower bounds. Values below the first bound fall in the first bin.
    """

    feature: str
    limits: Sequence[float]
    points: Sequence[float]
    if_missing: float

    def scaled(self, weight: float) -> FeaturePoints:
        points = [weight * value for value in self.points]
        return replace(self, points=points, if_missing=weight * self.if_missing)

    def sql(self) -> str:
        value = f"round(double({quoted(self.feature)}), {RANKED_DECIMALS})"
        bins = list(zip(self.limits, self.points))
        when_clauses = [
            f"WHEN x >= {bound!r}D THEN {points!r}D" for bound, points in bins[:0:-1]
        ]
        cases = f"WHEN x IS NULL THEN {self.if_missing!r}D {' '.join(when_clauses)}"
        default_points = self.points[0] if self.points else 0.0
        return f"transform(array({value}), x -> CASE {cases} ELSE {default_points!r}D END)[0]"


@dataclass(frozen=True)
class Scorecard:
    intercept: float
    features: Sequence[FeaturePoints]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], n_bins: int = 10) -> Scorecard:
        """Fit a logistic regression on the weight of evidence (WoE) of the binned features.

        A bin's WoE is its smoothed log-odds minus the overall log-odds. The regression minimises
        the total log loss plus an L2 penalty of half the sum of squared weights.
        """
        counts = ClassCounts.of(df)
        counts.require(1, "fitting a scorecard")
        bin_counts = class_counts_by_bin(df, features, n_bins).collect()

        def log_odds(class_counts: ClassCounts) -> float:
            return math.log(
                (class_counts.positives + 0.5) / (class_counts.negatives + 0.5)
            )

        def compute_woe(position: int, feature: str) -> FeaturePoints:
            feature_bins = [row for row in bin_counts if row.position == position]
            woe_by_bound = {
                row.lowest: log_odds(row) - log_odds(counts) for row in feature_bins
            }
            missing_woe = woe_by_bound.pop(None, 0.0)
            bounds = sorted(woe_by_bound)
            return FeaturePoints(
                feature, bounds, [woe_by_bound[b] for b in bounds], missing_woe
            )

        unweighted = cls(
            0.0, [compute_woe(*pair) for pair in enumerate(features, start=1)]
        )
        train_df = df.select(
            "label", array_to_vector(unweighted.points()).alias("features")
        )
        model = LogisticRegression(
            regParam=1 / sum(counts), standardization=False, maxIter=2000, tol=1e-11
        ).fit(train_df)
        feature_weights = zip(
            unweighted.features, model.coefficients.toArray().tolist()
        )
        return cls(
            model.intercept,
            [feature.scaled(weight) for feature, weight in feature_weights],
        )

    @classmethod
    def load(cls, folder: Folder) -> Scorecard:
        payload = folder.read_json(SCORECARD_FILE)
        return cls(
            payload["intercept"],
            [FeaturePoints(**entry) for entry in payload["features"]],
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(SCORECARD_FILE, asdict(self))

    def points(self) -> Column:
        return F.expr(f"array({', '.join(feature.sql() for feature in self.features)})")

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``uid``, ``intercept``, per-feature ``points`` and the probability ``score``."""
        intercept = F.lit(self.intercept)
        points_df = df.select(
            "uid", intercept.alias("intercept"), self.points().alias("points")
        )
        log_odds = F.aggregate("points", intercept, lambda acc, x: acc + x)
        return points_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
