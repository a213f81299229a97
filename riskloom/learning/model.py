"""Gradient-boosted tree risk model and the learner that trains it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.features.catalog import Catalog
from riskloom.functions.values import double_array
from riskloom.learning.binning import Bins
from riskloom.learning.settings import TreeSettings
from riskloom.operators.classes import ClassCounts
from riskloom.operators.missing import FeatureEncoding
from riskloom.operators.oversampling import oversample
from riskloom.session import MAX_CONCURRENT_ACTIONS
from riskloom.sources.folders import Folder, materialize, scratch_folder, shared_folder

MissingValueStrategy = Literal["learned", "mean"]
BalancingStrategy = Literal["plain", "weighted", "oversampled"]

TREES_DIR = "trees"
INPUTS_FILE = "inputs.json"
BINS_FILE = "bins.json"

# Each task builds and shuffles a full set of split histograms at every level of every tree, so
# training works best with fewer, larger partitions than a scan produces.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000
# A task's histogram overhead per bin is roughly the cost of processing this many rows.
_ROWS_PER_BIN = 50


class _FlattenedTrees(NamedTuple):
    """The nodes of all trees as globally indexed arrays. A leaf's children point to itself.

    Attributes:
        input: the index of the input that each node splits on.
        limit: each node's split threshold; values at or below it go left.
        children: interleaved (right, left) child indices for each node.
        step: each node's log-odds contribution when it is a leaf.
    """

    roots: np.ndarray
    input: np.ndarray
    limit: np.ndarray
    children: np.ndarray
    step: np.ndarray


@dataclass(frozen=True)
class RiskModel:
    """Boosted trees with the feature order, imputation values and bins used in training."""

    encoding: FeatureEncoding
    trees: GBTClassificationModel
    bins: Bins | None = None

    @classmethod
    def load(cls, folder: Folder) -> RiskModel:
        saved_inputs = folder.finished_json(INPUTS_FILE)
        if saved_inputs is None:
            raise FileNotFoundError(f"{folder.path} holds no completely saved model")
        inputs = [(feature, fill_value) for feature, fill_value in saved_inputs]
        trees = GBTClassificationModel.load(folder.path_of(TREES_DIR))
        edges = folder.read_json(BINS_FILE) if folder.has(BINS_FILE) else None
        return cls(FeatureEncoding(inputs), trees, edges and Bins(edges))

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``.

        The inputs are written last, so an interrupted save cannot pair new trees with stale inputs.
        """
        folder.write_json(INPUTS_FILE, None)
        folder.write_model(TREES_DIR, self.trees)
        folder.write_json(BINS_FILE, self.bins and self.bins.edges)
        folder.write_json(INPUTS_FILE, self.encoding.inputs)

    @property
    def catalog(self) -> Catalog:
        """The catalog of features required for scoring."""
        return Catalog.from_names(self.encoding.features)

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the positive-class probability ``score`` for each row."""
        scored_df = self.trees.transform(self.vectors(df, keep_cols))
        # The generator blocks predicate pushdown. A pushed-down filter on the score would
        # re-evaluate the trees and infer constraints for every subset of the computed features.
        positive_prob = F.explode(F.slice(vector_to_array(F.col("probability")), 2, 1))
        return scored_df.select(*keep_cols, positive_prob.alias("score"))

    def leaves(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``leaves``, the row's left-to-right leaf index in each tree."""
        leaf_df = self.trees.transform(
            self.vectors(df, keep_cols), {self.trees.leafCol: "leaves"}
        )
        leaves = vector_to_array(F.col("leaves")).cast("array<int>")
        return leaf_df.select(*keep_cols, leaves.alias("leaves"))

    def staged_scores(
        self, df: DataFrame, *keep_cols: str, every: int = 1
    ) -> DataFrame:
        """Return each row's ``score`` at each ``round_no`` that is a multiple of ``every``.

        The log-odds after a round are the cumulative sum of the row's leaf values, so one pass
        over the trees is enough. Tree traversal is vectorized over each batch of rows.
        """
        roots, split_input, thresholds, children, leaf_values = self._nodes(
            df.sparkSession
        )
        features = self.encoding.features
        depth = self.trees.getMaxDepth()
        used_inputs, node_columns = np.unique(split_input, return_inverse=True)
        feature_idx = [features.index(self.encoding.inputs[i][0]) for i in used_inputs]
        fill_values = np.array([self.encoding.inputs[i][1] for i in used_inputs], float)

        @F.arrow_udf("array<double>")
        def compute_scores(batch: pa.Array) -> pa.Array:
            flat_values = batch.flatten()
            null_mask, values = (
                array.to_numpy(zero_copy_only=False).reshape(-1, len(features))[
                    :, feature_idx
                ]
                for array in (flat_values.is_null(), flat_values)
            )
            inputs = np.where(null_mask, fill_values, values).T.ravel()
            starts = node_columns * len(batch)
            row_idx = np.arange(len(batch))
            log_odds = np.zeros(len(batch))
            scores = np.empty((len(roots) // every, len(batch)))
            for round_no, node in enumerate(roots, start=1):
                for _ in range(depth):
                    node = children[
                        2 * node + (inputs[starts[node] + row_idx] <= thresholds[node])
                    ]
                log_odds += leaf_values[node]
                if round_no % every == 0:
                    scores[round_no // every - 1] = np.exp(-np.logaddexp(0, -log_odds))
            offsets = len(scores) * np.arange(len(batch) + 1)
            return pa.ListArray.from_arrays(offsets, scores.T.ravel())

        stages = F.posexplode(compute_scores(double_array(features))).alias(
            "stage", "score"
        )
        staged = df.select(*keep_cols, stages)
        return staged.select(
            *keep_cols, ((F.col("stage") + 1) * every).alias("round_no"), "score"
        )

    def vectors(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` vector, imputed and binned as in training."""
        encoded_df = df.select(*keep_cols, self.encoding.array().alias("features"))
        encoded_df = self.bins.apply(encoded_df) if self.bins else encoded_df
        return encoded_df.withColumn("features", array_to_vector("features"))

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` (half the log-odds), bit-identical to the sum computed during boosting."""
        nodes = self._nodes(df.sparkSession)
        leaves = np.flatnonzero(nodes.children[::2] == np.arange(len(nodes.step)))
        offsets = leaves.searchsorted(nodes.roots)
        margins = nodes.step[leaves] / 2

        @F.arrow_udf("double")
        def sum_margins(leaf_indices: pa.Array) -> pa.Array:
            by_tree = (
                leaf_indices.flatten().to_numpy().astype(int).reshape(-1, len(offsets))
            )
            return pa.array(
                sum(margins[offset + idx] for offset, idx in zip(offsets, by_tree.T))
            )

        leaf_df = self.trees.transform(df, {self.trees.leafCol: "leaves"})
        return leaf_df.select(
            *df.columns, sum_margins(vector_to_array("leaves")).alias("margin")
        )

    def log_odds_weights(self) -> np.ndarray:
        """Return the tree weights on the log-odds scale, which is twice the margin."""
        return 2 * np.array(self.trees.treeWeights)

    def _nodes(self, spark: SparkSession) -> _FlattenedTrees:
        folder = scratch_folder(spark)
        folder.write_model(TREES_DIR, self.trees)
        df = folder.read(f"{TREES_DIR}/data").select("treeID", "nodeData.*")
        threshold_expr = "get(split.leftCategoriesOrThreshold, 0)"
        split = ["greatest(split.featureIndex, 0)", f"coalesce({threshold_expr}, 0)"]
        nodes_df = df.selectExpr(
            "treeID", "id", "prediction", "leftChild", "rightChild", *split
        )
        sorted_nodes = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        columns = (column.to_numpy().copy() for column in sorted_nodes.columns)
        tree_id, node_id, prediction, left, right, split_input, threshold = columns

        roots = np.flatnonzero(node_id == 0)
        splits = left >= 0
        children = np.where(splits, [right, left], node_id) + roots[tree_id]
        if self.bins:
            threshold[splits] = list(
                map(self.bins.last_value, split_input[splits], threshold[splits])
            )
        leaf_values = prediction * self.log_odds_weights()[tree_id]
        return _FlattenedTrees(
            roots, split_input, threshold, children.T.ravel(), leaf_values
        )


def load_leaf_paths(folder: Folder) -> list[list[tuple[Row, ...]]]:
    """Load a saved model's root-to-leaf paths, indexed by tree and then by leaf, left to right.

    Each node includes its ``prediction`` and the ``featureIndex`` of the input it splits on.
    """
    fields = ["id", "prediction", "leftChild", "rightChild", "split.featureIndex"]
    df = folder.read(f"{TREES_DIR}/data").select(
        "treeID", *[f"nodeData.{f}" for f in fields]
    )
    nodes = {(node.treeID, node.id): node for node in df.collect()}

    def iter_paths(*path: Row) -> Iterator[tuple[Row, ...]]:
        node = path[-1]
        if node.leftChild < 0:
            yield path
            return
        for child in (node.leftChild, node.rightChild):
            yield from iter_paths(*path, nodes[node.treeID, child])

    return [list(iter_paths(nodes[key])) for key in sorted(nodes) if key[1] == 0]


@dataclass(frozen=True)
class TrainingSet:
    """Imputed, balanced, binned and checkpointed data, reusable for any tree size or count."""

    encoding: FeatureEncoding
    bins: Bins | None
    matrix: DataFrame

    @property
    def width(self) -> tuple[int, int]:
        """The number of features and the number of encoded inputs per feature."""
        n_features = len(self.encoding.features)
        return n_features, len(self.encoding.inputs) // n_features

    def boost(self, settings: TreeSettings) -> RiskModel:
        return RiskModel(
            self.encoding, settings.estimator(*self.width).fit(self.matrix), self.bins
        )


@dataclass(frozen=True)
class Learner:
    """Preprocesses labelled feature rows and trains a model on them.

    Means, weights and synthetic rows are computed only from the data passed to ``fit``, so a
    learner can be cross-validated without leaking held-out rows.

    Attributes:
        missing: ``learned`` lets each split pick a side for missing values; ``mean`` imputes them.
        balancing: how class imbalance is handled. ``oversampled`` requires mean imputation.
        means: precomputed means to use instead of those of the training data.
    """

    features: Sequence[str]
    settings: TreeSettings
    missing: MissingValueStrategy = "learned"
    balancing: BalancingStrategy = "plain"
    means: Mapping[str, float] | None = None

    def __post_init__(self) -> None:
        if self.missing not in get_args(
            MissingValueStrategy
        ) or self.balancing not in get_args(BalancingStrategy):
            raise ValueError(
                f"unknown treatment: {self.missing!r} with {self.balancing!r}"
            )
        if self.balancing == "oversampled" and self.missing != "mean":
            raise ValueError(
                "synthetic rows can only be placed between mean-filled rows"
            )

    def with_settings(self, **overrides: float) -> Learner:
        return replace(self, settings=replace(self.settings, **overrides))

    def fit(self, df: DataFrame, concurrent_fits: int = 1) -> RiskModel:
        """Fit on a materialized DataFrame with ``uid``, a 0/1 ``label`` and the features."""
        return self.prepare(df, concurrent_fits).boost(self.settings)

    @property
    def preparation(self) -> str:
        """The cache key for ``prepare``; learners with equal keys can share a training set."""
        binning = self.settings.max_bins, self.settings.min_rows_per_bin
        return repr((self.features, self.missing, self.balancing, self.means, binning))

    def prepare(self, df: DataFrame, concurrent_fits: int = 1) -> TrainingSet:
        """Preprocess ``df`` into a training set.

        ``concurrent_fits`` is the number of fits that will share the cores.
        """
        counts = ClassCounts.of(df)
        counts.require(1, "fitting a model")
        encoding = self._encoding(df)
        train_df = encoding.points(df)
        n_rows = sum(counts)
        if self.balancing == "oversampled":
            train_df = materialize(oversample(train_df))
            n_rows = 2 * max(counts)
        bins, settings = None, self.settings
        if settings.min_rows_per_bin > 1:
            bins = Bins.fit(
                train_df, n_rows, encoding, settings.max_bins, settings.min_rows_per_bin
            )
            train_df = bins.apply(train_df)
        weight = counts.weight() if self.balancing == "weighted" else F.lit(1.0)
        cores = df.sparkSession.sparkContext.defaultParallelism / concurrent_fits
        n_tasks = choose_boosting_task_count(n_rows, settings.max_bins, cores)
        matrix = _build_training_matrix(train_df.withColumn("weight", weight), n_tasks)
        return TrainingSet(encoding, bins, matrix)

    def _encoding(self, df: DataFrame) -> FeatureEncoding:
        if self.missing == "learned":
            return FeatureEncoding.two_sided(self.features)
        if self.means is None:
            return FeatureEncoding.mean_filled(df, self.features)
        return FeatureEncoding(
            [(feature, self.means[feature]) for feature in self.features]
        )


def choose_boosting_task_count(n_rows: int, max_bins: int, cores: float) -> int:
    """Choose a fit's task count, scaling with the square root of ``n_rows`` up to ``cores``.

    Each extra task speeds up the scan but adds a full set of histograms to the shuffle. More
    tasks are used if needed to stay within ``_MAX_ROWS_PER_TASK``.
    """
    optimal_tasks = math.sqrt(n_rows / (_ROWS_PER_BIN * max_bins))
    capped_tasks = min(optimal_tasks, n_rows / _MIN_ROWS_PER_TASK, cores)
    return math.ceil(max(capped_tasks, n_rows / _MAX_ROWS_PER_TASK))


def max_concurrent_fits(n_rows: int, cores: int) -> int:
    """Return how many fits of ``n_rows`` rows each can run concurrently.

    A fit caches its data until it finishes, even while waiting for a core. Once the cores are
    saturated, additional fits would only evict each other's cached data.
    """
    return max(
        1, min(cores * _MAX_ROWS_PER_TASK // max(n_rows, 1), MAX_CONCURRENT_ACTIONS)
    )


def _build_training_matrix(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the rows evenly, vectorize the features and checkpoint the result."""
    # Boosting only truncates the lineage of its residuals if a checkpoint directory is set.
    shared_folder(df.sparkSession)
    repartitioned_df = df.select("label", "weight", "features").repartition(
        n_partitions
    )
    # Sort within partitions so that sums, and therefore tied splits, are deterministic.
    sorted_df = repartitioned_df.sortWithinPartitions("label", "features")
    # Checkpoint to avoid resending the upstream plan to the tasks at every level of every tree.
    return sorted_df.withColumn("features", array_to_vector("features")).checkpoint()
