"""Feature binning with a minimum row count per bin.

Spark's trees limit only the number of bins. Training on bin indices restricts their splits to
these bin edges.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.values import double_array, integer_divide
from riskloom.operators.missing import HIGH_FILL, FeatureEncoding
from riskloom.operators.ordering import with_running_totals

# Values are first grouped into this many pre-bins per bin to bound what the driver collects.
_PREBINS_PER_BIN = 4


@dataclass(frozen=True)
class Bins:
    """Bin edges for each model input: the ascending lower bounds of all bins except the first."""

    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_rows: int,
        encoding: FeatureEncoding,
        max_bins: int,
        min_rows: int,
    ) -> Bins:
        """Fit roughly equal-frequency bins for each feature, using exact counts over all rows.

        Both encoded copies of a feature share the same edges. Missing values get a separate bin
        if there are enough of them, and otherwise fall into the outermost bin.
        """
        features = encoding.features
        prebins_by_feature = _compute_prebins(
            df, len(features), _PREBINS_PER_BIN * max_bins
        )
        edges = []
        for feature, fill in encoding.inputs:
            prebins = prebins_by_feature.get(features.index(feature), [])
            n_observed = sum(prebin.n for prebin in prebins)
            missing_bin_edges = (
                [fill / 2] if min(n_observed, n_rows - n_observed) >= min_rows else []
            )
            target_rows = max(
                min_rows, n_observed / (max_bins - len(missing_bin_edges))
            )
            edges.append(
                sorted(
                    [
                        *_compute_bin_edges(prebins, target_rows, min_rows),
                        *missing_bin_edges,
                    ]
                )
            )
        return cls(edges)

    def last_value(self, input_index: int, bin_index: float) -> float:
        """Return the inclusive upper bound of a bin for the given model input."""
        return math.nextafter(self.edges[input_index][int(bin_index)], -math.inf)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each value in the ``features`` array with its bin index."""
        value_columns, bin_columns = (
            [f"_{prefix}{i}" for i in range(len(self.edges))] for prefix in "xn"
        )
        # Bucketizer requires at least two bins. Splitting at the max float adds an empty second one.
        splits = [
            [-math.inf, *(edges or [sys.float_info.max]), math.inf]
            for edges in self.edges
        ]
        expanded_df = df.selectExpr(
            "*", *[f"features[{i}] AS {name}" for i, name in enumerate(value_columns)]
        )
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=value_columns, outputCols=bin_columns
        )
        binned_df = bucketizer.transform(expanded_df).withColumn(
            "features", double_array(bin_columns)
        )
        return binned_df.drop(*value_columns, *bin_columns)


def _compute_prebins(
    df: DataFrame, n_features: int, n_prebins: int
) -> dict[int, list[Row]]:
    """Group each feature's non-missing values into sorted pre-bins of ``(low, high, n)`` rows."""
    values_df = df.select(
        F.posexplode(F.slice("features", 1, n_features)).alias("feature", "x")
    )
    counts_df = values_df.filter(F.abs("x") < HIGH_FILL).groupBy("feature", "x").count()
    prebin_index = integer_divide(
        (F.col("count_so_far") - F.col("count")) * n_prebins, F.col("count_total")
    )
    return dict(
        with_running_totals(counts_df, ["x"], ["count"], by=["feature"])
        .groupBy("feature", prebin_index)
        .agg(
            F.min("x").alias("low"), F.max("x").alias("high"), F.sum("count").alias("n")
        )
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list(F.struct("low", "high", "n"))))
        .collect()
    )


def _compute_bin_edges(
    prebins: list[Row], target_rows: float, min_rows: int
) -> list[float]:
    """Add an edge whenever a bin reaches ``target_rows`` and at least ``min_rows`` rows remain."""
    edges = []
    bin_size = 0
    n_remaining = sum(prebin.n for prebin in prebins)
    for prebin, next_prebin in pairwise(prebins):
        bin_size = bin_size + prebin.n
        n_remaining = n_remaining - prebin.n
        if bin_size >= target_rows and n_remaining >= min_rows:
            edges.append(
                max(
                    (prebin.high + next_prebin.low) / 2,
                    math.nextafter(prebin.high, math.inf),
                )
            )
            bin_size = 0
    return edges
