"""Probability calibration for the inflated scores of a class-balanced model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.folders import Folder

CALIBRATION_DIR = "calibration"


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing mapping from score to probability that minimises squared error.

    Predictions are linearly interpolated between the fitted scores and constant outside their range.
    """

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, counts_df: DataFrame) -> IsotonicCalibrator:
        """Fit on the ``positives`` and ``negatives`` counts for each distinct ``score``.

        Spark pools each score range in a separate task, then merges only the endpoints of the
        resulting constant segments, which are far fewer than the scores.
        """
        total = F.col("positives") + F.col("negatives")
        rates_df = counts_df.select(
            "score", (F.col("positives") / total).alias("rate"), total.alias("n")
        )
        regression = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="n",
            predictionCol="probability",
        )
        return cls(regression.fit(rates_df))

    @classmethod
    def load(cls, folder: Folder) -> IsotonicCalibrator:
        return cls(IsotonicRegressionModel.load(folder.path_of(CALIBRATION_DIR)))

    def save(self, folder: Folder) -> None:
        folder.write_model(CALIBRATION_DIR, self.model)

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add the calibrated ``probability`` column. Every row must have a non-null score."""
        return self.model.transform(scored_df)
