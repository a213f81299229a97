"""Preprocessing jobs that handle class imbalance and missing values in the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.blocks import (
    build_train_test_table,
    get_scoring_split,
    get_train_split,
    build_training_table,
)
from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.functions.scores import has_valid_label
from riskloom.operators.classes import (
    FOLD_SEED,
    FOLDS,
    ClassCounts,
    assign_folds,
    class_shares,
)
from riskloom.operators.missing import (
    HIGH_FILL,
    LOW_FILL,
    FeatureEncoding,
    feature_means,
    fill_missing,
    missing_cells,
)
from riskloom.operators.oversampling import (
    DEFAULT_NEIGHBOURS,
    SAMPLING_SEED,
    neighbours_within_class,
    oversample,
    compare_class_shares,
)
from riskloom.operators.reshape import union_with_source, union_all
from riskloom.session import map_concurrently
from riskloom.sources.csv_files import write_json_report, write_report
from riskloom.sources.folders import Folder, materialize, output_folder
from riskloom.sources.inputs import InputTables, read_table
from riskloom.sources.schemas import SPLITS

MEANS_FILE = "feature_means.json"
ENCODING_FILE = "encoding.json"


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the labels: counts, shares, class names and percentages."""
    return class_shares(read_table(spark, data_dir, "user_labels"))


def balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sample weights so that both classes have the same total weight."""
    labels = read_table(spark, data_dir, "user_labels").filter(has_valid_label())
    return labels.withColumn("weight", ClassCounts.of(labels).weight())


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the training rows to shuffled folds, stratified by label."""
    return assign_folds(
        read_table(spark, data_dir, "user_labels").filter(has_valid_label()),
        folds,
        seed,
    )


def impute_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing features in the train and test splits, using each split's own means.

    Features that are entirely null in a split stay null there and are reported as unusable.
    """
    features_df = build_train_test_table(InputTables.read(spark, data_dir))
    split_dfs = [features_df.filter(F.col("split") == split) for split in SPLITS]
    split_means = map_concurrently(
        spark, lambda df: feature_means(df, STANDARD_FEATURES), split_dfs
    )
    unusable_features = {
        split: [feature for feature in STANDARD_FEATURES if feature not in means]
        for split, means in zip(SPLITS, split_means)
    }
    write_json_report(
        output_folder(spark, output_dir), "unusable_features", unusable_features
    )
    return union_all(
        fill_missing(df, STANDARD_FEATURES, means)
        for df, means in zip(split_dfs, split_means)
    )


def impute_from_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    means_dir: str | None = None,
) -> DataFrame:
    """Impute missing features in the scoring split with the training set means.

    This keeps each user's row independent of the other users being scored. The means are loaded
    from ``means_dir`` if given; otherwise they are computed and saved first.
    """
    features_df = build_train_test_table(InputTables.read(spark, data_dir))
    folder = output_folder(spark, output_dir)
    if means_dir is None:
        train_df = get_train_split(features_df).filter(has_valid_label())
        folder.write_json(MEANS_FILE, feature_means(train_df, STANDARD_FEATURES))
    means = (folder if means_dir is None else Folder(spark, means_dir)).read_json(
        MEANS_FILE
    )
    scoring_df = get_scoring_split(features_df).select(
        "uid", missing_cells(list(means)).alias("filled_cells"), *STANDARD_FEATURES
    )
    return fill_missing(scoring_df, STANDARD_FEATURES, means)


def encode_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the training rows as dense feature vectors, using sentinels for missing values.

    A low-filled and a high-filled copy let a tree split send missing values to either branch. The
    feature order and fill values are saved for scoring.
    """
    encoding = FeatureEncoding.two_sided(STANDARD_FEATURES)
    output_folder(spark, output_dir).write_json(ENCODING_FILE, encoding.inputs)
    return build_training_table(InputTables.read(spark, data_dir)).select(
        "uid",
        "label",
        missing_cells(STANDARD_FEATURES).alias("missing_cells"),
        FeatureEncoding.constant(STANDARD_FEATURES, LOW_FILL)
        .array()
        .alias("low_filled"),
        FeatureEncoding.constant(STANDARD_FEATURES, HIGH_FILL)
        .array()
        .alias("high_filled"),
    )


def _build_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = build_training_table(InputTables.read(spark, data_dir))
    return FeatureEncoding.mean_filled(train_df, STANDARD_FEATURES).points(train_df)


def minority_neighbours(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Find the exact k-nearest neighbours within the minority class, using mean-imputed features."""
    vectors = _build_training_vectors(spark, data_dir)
    return neighbours_within_class(vectors, ClassCounts.of(vectors).minority, k)


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS, slack: float = 1.0
) -> DataFrame:
    """Find approximate nearest neighbours among minority users, scanning fewer cells than exact search.

    Every user gets ``k`` neighbours with their true distances. Each is at most ``1 + slack``
    times as far as the exact neighbour of the same rank, and nearly all match the exact result.
    """
    vectors = _build_training_vectors(spark, data_dir)
    user_vectors = vectors.filter(F.isnotnull("uid")).distinct()
    return neighbours_within_class(
        user_vectors, ClassCounts.of(vectors).minority, k, slack
    )


def smote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Balance the classes by interpolating synthetic rows between nearest minority neighbours."""
    oversampled_df = materialize(
        oversample(_build_training_vectors(spark, data_dir), k, seed)
    )
    write_report(
        output_folder(spark, output_dir),
        "class_shares",
        compare_class_shares(oversampled_df),
    )
    return oversampled_df


def smote_within_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Build oversampled cross-validation sets without leaking held-out rows into synthetic ones.

    For each ``held_out_fold``, means and neighbours are computed from the other folds only.
    """
    df = materialize(
        assign_folds(build_training_table(InputTables.read(spark, data_dir)), folds)
    )

    def build_fold_dataset(fold: int) -> DataFrame:
        train_df = df.filter(F.col("fold") != fold)
        holdout_df = df.filter(F.col("fold") == fold)
        encoding = FeatureEncoding.mean_filled(train_df, STANDARD_FEATURES)
        role = F.when(F.col("sample_no") > 0, "synthetic").otherwise("train")
        oversampled_df = oversample(encoding.points(train_df)).select(
            role.alias("role"), "*"
        )
        holdout_vectors = encoding.points(holdout_df).withColumn(
            "role", F.lit("held_out")
        )
        return oversampled_df.drop("sample_no").unionByName(
            holdout_vectors, allowMissingColumns=True
        )

    fold_dfs = map_concurrently(spark, build_fold_dataset, range(folds))
    return union_with_source(dict(enumerate(fold_dfs)), "held_out_fold")
