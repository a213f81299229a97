"""Feature selection and target encoding jobs, plus an interpretable baseline for the boosted trees."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.blocks import (
    build_train_test_table,
    build_feature_table,
    get_scoring_split,
    get_train_split,
)
from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.features.files import TEST_FILE, TRAIN_FILE
from riskloom.functions.scores import has_valid_label
from riskloom.functions.values import all_not_null, round_double
from riskloom.learning.scorecard import RANKED_DECIMALS, Scorecard
from riskloom.operators.classes import FOLDS, ClassCounts, assign_folds
from riskloom.operators.correlation import pairwise_correlation
from riskloom.operators.metrics import count_classes_by, compute_auc_totals
from riskloom.operators.reshape import create_local_df, unpivot_features
from riskloom.operators.skew import skew_join
from riskloom.sources.csv_files import write_csv
from riskloom.sources.folders import Folder, materialize, output_folder
from riskloom.sources.inputs import InputTables

_COMPARED_DECIMALS = 9


def _iter_pruning_decisions(
    ranked: Sequence[str],
    non_constant: set[str],
    correlations: Mapping[frozenset, float],
    limit: float,
) -> Iterator[tuple[str, str | None, float | None]]:
    """Yield ``(status, replaced_by, correlation)`` per feature; the last two are None unless it is redundant."""
    selected: list[str] = []
    for feature in ranked:
        pairs = [
            (other, correlations[frozenset((feature, other))] or 0.0)
            for other in selected
        ]
        correlated = [
            pair for pair in pairs if round(abs(pair[1]), _COMPARED_DECIMALS) >= limit
        ]
        if feature not in non_constant:
            yield "constant", None, None
        elif correlated:
            yield "redundant", *correlated[0]
        else:
            selected.append(feature)
            yield "kept", None, None


def prune_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_correlation: float = 0.95,
) -> DataFrame:
    """Drop constant features and those highly correlated with a stronger one, and write the rest.

    Features are evaluated by descending ``strength``, the distance of their univariate AUC from 0.5.
    The selected names and reduced feature files are written to the output folder for the recipes to use.
    """
    folder = output_folder(spark, output_dir)
    features_df = build_train_test_table(InputTables.read(spark, data_dir, output_dir))
    train_df = get_train_split(features_df).filter(has_valid_label())
    long_df = unpivot_features(train_df, ["label"], STANDARD_FEATURES)
    long_df = long_df.withColumn("value", round_double("value", RANKED_DECIMALS))
    class_counts = materialize(count_classes_by(long_df, "feature", "value"))
    non_constant = {
        name
        for name, count in class_counts.groupBy("feature").count().collect()
        if count > 1
    }
    aucs = compute_auc_totals(
        class_counts.filter(all_not_null("value")), "value", ["feature"]
    ).filter(all_not_null("auc"))
    strengths = dict.fromkeys(STANDARD_FEATURES, 0.0)
    strengths.update({row.feature: abs(row.auc - 0.5) for row in aucs.collect()})
    correlations = {
        frozenset((row.feature_a, row.feature_b)): row.correlation
        for row in pairwise_correlation(train_df, STANDARD_FEATURES).collect()
    }

    ranked = sorted(
        strengths, key=lambda name: -round(strengths[name], _COMPARED_DECIMALS)
    )
    decisions = dict(
        zip(
            ranked,
            _iter_pruning_decisions(
                ranked, non_constant, correlations, max_correlation
            ),
        )
    )
    selected = [name for name in STANDARD_FEATURES if decisions[name][0] == "kept"]
    write_csv(
        folder,
        TRAIN_FILE,
        get_train_split(features_df).select("uid", "label", *selected),
    )
    write_csv(
        folder, TEST_FILE, get_scoring_split(features_df).select("uid", *selected)
    )
    folder.write_json("kept_features.json", selected)
    return create_local_df(
        spark,
        [
            (name, rank, strengths[name], *decisions[name])
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, position int, strength double, status string, replaced_by string, "
        "correlation double",
    )


def _out_of_fold_label_counts() -> Column:
    """Aggregate out-of-fold labelled and risky counts per fold, with a final entry covering all folds."""
    label, fold = F.col("known_label"), F.col("fold")
    counts = [
        F.struct(
            F.count_if(fold != excluded_fold).alias("n"),
            F.count_if((fold != excluded_fold) & (label == 1)).alias("risky"),
        )
        for excluded_fold in range(FOLDS + 1)
    ]
    return F.array(*counts).alias("teachers")


def encode_site_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prior_users: int = 20,
) -> DataFrame:
    """Build per-user site risk features, using out-of-fold target encoding to avoid label leakage.

    A site's risk is the share of risky users among its labelled visitors from the other folds,
    smoothed towards the average risk with a weight of ``prior_users``. The risks computed over all
    labelled users are saved for later scoring runs.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    visits = (
        inputs.log("wa").select("uid", "wa_name").filter(all_not_null("uid", "wa_name"))
    )
    user_sites = materialize(visits.distinct())
    labels = inputs.known_labels().join(user_sites.select("uid").distinct(), "uid")
    user_folds = materialize(
        assign_folds(labels.toDF("uid", "label")).toDF(*labels.columns, "fold")
    )
    priors = [
        risky / n if n else 0.0
        for n, risky in user_folds.agg(_out_of_fold_label_counts()).first()[0]
    ]

    def smoothed_risk(fold: Column) -> Column:
        counts = F.col("teachers")[fold]
        return (counts["risky"] + prior_users * F.lit(priors)[fold]) / (
            counts["n"] + prior_users
        )

    labelled_df = materialize(skew_join(user_sites, user_folds, "uid", "left"))
    site_counts = materialize(
        labelled_df.groupBy("wa_name").agg(_out_of_fold_label_counts())
    )
    folder.write(
        "site_risk.parquet",
        site_counts.select("wa_name", smoothed_risk(F.lit(FOLDS)).alias("risk")),
    )
    folder.write_json("site_risk_prior.json", priors[FOLDS])

    fold_index = F.coalesce("fold", F.lit(FOLDS))
    encoded_df = skew_join(labelled_df, site_counts, "wa_name").withColumn(
        "risk", smoothed_risk(fold_index)
    )
    return encoded_df.groupBy("uid", "known_label", "fold").agg(
        F.count("*").alias("sites"),
        F.lit(priors)[fold_index].alias("prior"),
        F.avg("risk").alias("risk_mean"),
        F.max("risk").alias("risk_max"),
        F.min("risk").alias("risk_min"),
    )


def fit_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save an interpretable additive scorecard, and return per-feature points for each test user.

    With ``model_dir``, a saved scorecard is applied and no labels are read. If either class has no
    rows, the model cannot be fitted and every column except ``uid`` is null.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    if model_dir is not None:
        scoring_df = build_feature_table(inputs.scoring_users(), inputs.logs())
        return Scorecard.load(Folder(spark, model_dir)).score(scoring_df)
    features_df = build_train_test_table(inputs)
    train_df = get_train_split(features_df).filter(has_valid_label())
    scoring_df = get_scoring_split(features_df)
    if min(ClassCounts.of(train_df)) == 0:
        dtypes = {"intercept": "double", "points": "array<double>", "score": "double"}
        return scoring_df.select(
            "uid", *[F.lit(None).cast(dtypes[name]).alias(name) for name in dtypes]
        )
    Scorecard.fit(train_df, STANDARD_FEATURES).save(folder)
    return Scorecard.load(folder).score(scoring_df)
