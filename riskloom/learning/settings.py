"""Boosted-tree hyperparameters and their mapping to Spark ML estimators."""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import RandomForestRegressor

# Maximum tree depth supported by Spark.
_MAX_DEPTH = 30
# Spark samples rows to find split candidates once the row count exceeds both this and maxBins**2.
_MAX_UNSAMPLED_ROWS = 10_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters applied to every tree of a boosted model, regardless of training set size.

    ``min_split_gain`` is the minimum reduction in gradient variance required to split a node.
    """

    rounds: int = 300
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = _MAX_DEPTH
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    min_rows_per_bin: int = 1
    feature_fraction: float = 1.0
    min_split_gain: float = 0.0
    seed: int = 2018

    def __post_init__(self) -> None:
        if (
            min(
                self.rounds,
                self.max_depth,
                self.min_rows_per_leaf,
                self.min_rows_per_bin,
            )
            < 1
        ):
            raise ValueError(f"rounds, depth and row limits must be at least 1: {self}")
        if min(self.num_leaves, self.max_bins) < 2:
            raise ValueError(f"a tree needs at least two leaves and two bins: {self}")
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                f"learning rate and feature fraction must lie in (0, 1]: {self}"
            )

    @property
    def depth(self) -> int:
        """The maximum depth, capped to enforce ``num_leaves`` because Spark has no leaf limit."""
        return min(self.num_leaves.bit_length() - 1, self.max_depth, _MAX_DEPTH)

    def inputs_per_split(self, n_features: int, n_copies: int) -> int:
        """Return how many inputs to sample per split to cover ``feature_fraction`` of the features.

        A feature is covered if any of its ``n_copies`` encoded inputs is sampled.
        """
        n_inputs = n_features * n_copies

        def coverage_error(n_sampled: int) -> float:
            coverage = 1 - comb(n_inputs - n_copies, n_sampled) / comb(
                n_inputs, n_sampled
            )
            return abs(coverage - self.feature_fraction)

        return min(range(n_inputs, 0, -1), key=coverage_error)

    def estimator(self, n_features: int, n_copies: int = 1) -> GBTClassifier:
        """Build a log-loss classifier on the ``features``, ``label`` and ``weight`` columns."""
        tree_params = self._tree_params(n_features, n_copies)
        return GBTClassifier(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            seed=self.seed,
            **tree_params,
        )

    def round_estimator(
        self, round_no: int, n_features: int, n_copies: int
    ) -> RandomForestRegressor:
        """Build a one-tree ``residual`` regressor reproducing a later round of ``estimator``."""
        # Boosting reseeds feature sampling every round, but samples split candidates only once.
        seed = self.seed if self.feature_fraction == 1 else self.seed + round_no - 1
        tree_params = self._tree_params(n_features, n_copies)
        return RandomForestRegressor(
            labelCol="residual", numTrees=1, bootstrap=False, seed=seed, **tree_params
        )

    def is_extendable(self, n_rows: int) -> bool:
        """Return whether ``round_estimator`` reproduces a boosting round exactly.

        Its single seed can reproduce feature sampling or split candidate sampling, but not both.
        """
        return self.feature_fraction == 1 or n_rows <= max(
            self.max_bins**2, _MAX_UNSAMPLED_ROWS
        )

    def _tree_params(self, n_features: int, n_copies: int) -> dict[str, float | str]:
        return {
            "weightCol": "weight",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_rows_per_leaf,
            "minInfoGain": self.min_split_gain,
            "maxBins": self.max_bins,
            "featureSubsetStrategy": str(self.inputs_per_split(n_features, n_copies)),
        }


# Large trees on coarse bins, used without tuning by the baseline model and the oversampled recipe.
BASELINE_SETTINGS = TreeSettings(
    learning_rate=0.125,
    num_leaves=200,
    max_bins=600,
    min_rows_per_bin=45,
    feature_fraction=0.8,
)

# Starting points for the tuned and weighted recipes, which search over leaf and depth limits.
TUNED_SETTINGS = TreeSettings()
WEIGHTED_SETTINGS = TreeSettings(
    max_bins=600, min_rows_per_bin=45, feature_fraction=0.8
)

# A small model for jobs that fit many models or do not need peak accuracy.
COMPACT_SETTINGS = TreeSettings(
    rounds=50, learning_rate=0.15, num_leaves=8, max_bins=64
)
