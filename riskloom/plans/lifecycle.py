"""Model lifecycle jobs: batch scoring, retraining and backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features.blocks import (
    build_feature_table,
    build_point_in_time_features,
    build_training_table,
)
from riskloom.features.catalog import STANDARD_FEATURES, explode_codes
from riskloom.functions.clock import event_day
from riskloom.functions.scores import is_flagged
from riskloom.functions.values import all_not_null
from riskloom.learning.model import Learner, RiskModel, max_concurrent_fits
from riskloom.learning.registry import ModelRegistry
from riskloom.learning.settings import COMPACT_SETTINGS, TreeSettings
from riskloom.operators.classes import FOLD_SEED, FOLDS, ClassCounts, assign_folds
from riskloom.operators.metrics import binary_metrics
from riskloom.operators.reshape import category_counts, union_with_source, union_all
from riskloom.plans.incremental import WEEK, week_end
from riskloom.plans.modelling import saved_model
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.csv_files import RANKING_FILE, write_ranking, write_report
from riskloom.sources.folders import Folder, materialize, output_folder
from riskloom.sources.inputs import InputTables, read_raw_lines, read_text_lines
from riskloom.sources.lines import ParsedLines
from riskloom.sources.schemas import LOGS

# Maps each batch in the raw lines table to its log split.
_RAW_BATCHES = {"a": "train", "b": "test"}
_SHOWN_FEATURES = ("voice_opp_num_count", "sms_opp_num_count", "wa_name_count")
_COMPARISON_FILE = "comparison.json"
_BACKTEST_COLUMNS = ("cutoff_day", "uid", "label", "log_rows", "fold")


def _score_batch(
    model: RiskModel, parsed: ParsedLines, split: str, folder: Folder
) -> DataFrame:
    in_split = F.col("source_file").isin([f"{log}_{split}" for log in LOGS])
    write_report(folder, "refused_lines", parsed.refused().filter(in_split))
    logs = InputTables(parsed.table).logs([split])
    code_counts = category_counts(explode_codes(logs), "block", "code")
    in_model = F.concat_ws("_", "block", "code").isin(model.encoding.features)
    write_report(folder, "unlisted_codes", code_counts.filter(~in_model))

    features_df = build_feature_table(
        logs["wa"].select("uid").distinct(), logs, model.catalog
    )
    scores = materialize(model.score(features_df, "uid", *_SHOWN_FEATURES))
    return write_ranking(folder, RANKING_FILE, scores)


def score_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = COMPACT_SETTINGS,
    model_dir: str | None = None,
    batch: str = "",
    voice_file: str = "voice_test.txt",
    sms_file: str = "sms_test.txt",
    wa_file: str = "wa_test.txt",
) -> DataFrame:
    """Apply a saved model to batches of raw log files, and rank each batch's users by risk.

    If ``batch`` is set, the three named text files are read directly from ``data_dir``. Otherwise,
    the train and test logs in the raw lines table are scored as batches ``a`` and ``b``. Each batch
    gets its own folder with its ranking, rejected lines and the codes unknown to the model.
    The model is resolved as in ``predict_proba``.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    if batch:
        files = {"voice_test": voice_file, "sms_test": sms_file, "wa_test": wa_file}
        lines, batch_splits = read_text_lines(Folder(spark, data_dir), files), {
            batch: "test"
        }
    else:
        lines, batch_splits = read_raw_lines(spark, data_dir), _RAW_BATCHES
    model = RiskModel.load(saved_model(inputs, folder, settings, model_dir))
    parsed = ParsedLines.parse(lines).stored()

    def score(name: str) -> DataFrame:
        return _score_batch(model, parsed, batch_splits[name], folder / f"batch-{name}")

    return union_with_source(
        dict(zip(batch_splits, map_concurrently(spark, score, batch_splits))), "batch"
    )


def _load_newly_labelled_users(
    spark: SparkSession, data_dir: str, known: DataFrame, seed: int
) -> DataFrame:
    """Build features for users labelled only in the raw lines, marking a third as ``held_out``."""
    new_inputs = InputTables(
        ParsedLines.parse(read_raw_lines(spark, data_dir)).stored().table
    )
    new_users = new_inputs.known_labels().join(
        known.select("uid").distinct(), "uid", "left_anti"
    )
    user_folds = assign_folds(
        new_users.withColumnRenamed("known_label", "label"), 3, seed
    )
    users = user_folds.select("uid", "label", (F.col("fold") == 0).alias("held_out"))
    return materialize(build_feature_table(users, new_inputs.logs()))


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = COMPACT_SETTINGS,
    candidate: str = "candidate",
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Retrain with newly labelled users and promote the candidate only if it beats the current model.

    The new users come from the raw lines. A third of them are held out, and the models are compared
    by blended score on that holdout set. The output folder is a ``ModelRegistry`` that can be passed
    to the scoring jobs as ``model_dir``. Use a unique ``candidate`` name for each retraining run:
    reusing a name repeats the earlier comparison and does not publish anything twice.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    registry = ModelRegistry(output_folder(spark, output_dir))
    existing_df, new_df = run_concurrently(
        spark,
        lambda: build_training_table(inputs),
        lambda: _load_newly_labelled_users(spark, data_dir, inputs.labels, seed),
    )
    learner = Learner(STANDARD_FEATURES, settings)
    is_held_out = F.col("held_out")
    combined_df = existing_df.unionByName(new_df.filter(~is_held_out).drop("held_out"))

    previous_comparison = registry.place_of(candidate).finished_json(_COMPARISON_FILE)
    current = (
        previous_comparison["against"]
        if previous_comparison
        else ["initial", *registry.published()][-1]
    )
    current_model, candidate_model = run_concurrently(
        spark,
        lambda: registry.obtain(current, lambda: learner.fit(existing_df)),
        lambda: registry.obtain(candidate, lambda: learner.fit(combined_df)),
    )
    registry.publish(current)

    scored_df = current_model.score(new_df, *new_df.columns).withColumnRenamed(
        "score", "current_score"
    )
    scored_df = candidate_model.score(
        scored_df, "uid", "label", "held_out", "current_score"
    )
    scored_df = materialize(scored_df.withColumnRenamed("score", "candidate_score"))

    def compute_blended(score_column: str) -> float | None:
        holdout_df = scored_df.filter(is_held_out).withColumnRenamed(
            score_column, "score"
        )
        return binary_metrics(holdout_df).agg(F.max("blended")).first()[0]

    current_metric, candidate_metric = map_concurrently(
        spark, compute_blended, ["current_score", "candidate_score"]
    )
    promoted = (
        None not in (current_metric, candidate_metric)
        and candidate_metric > current_metric
    )
    metrics = {"current_blended": current_metric, "candidate_blended": candidate_metric}
    comparison = {"against": current, **metrics, "promoted": promoted}
    registry.place_of(candidate).write_json(_COMPARISON_FILE, comparison)
    if promoted:
        registry.publish(candidate)
    metric_columns = {
        name: F.lit(value).cast("double") for name, value in metrics.items()
    }
    return scored_df.withColumns({**metric_columns, "promoted": F.lit(promoted)})


def _score_by_fold(
    df: DataFrame, learner: Learner, concurrent_fits: int
) -> list[DataFrame]:
    """Return out-of-fold scores for the features at a single cutoff, one DataFrame per fold."""

    def score_fold(fold: int) -> DataFrame:
        holdout_df = df.filter(F.col("fold") == fold)
        train_df = df.filter(F.col("fold") != fold)
        if min(ClassCounts.of(train_df)) == 0:
            return _with_null_scores(holdout_df)
        return materialize(
            learner.fit(train_df, concurrent_fits).score(holdout_df, *_BACKTEST_COLUMNS)
        )

    return map_concurrently(df.sparkSession, score_fold, range(FOLDS))


def _with_null_scores(df: DataFrame) -> DataFrame:
    return df.select(*_BACKTEST_COLUMNS, F.lit(None).cast("double").alias("score"))


def _score_by_cutoff(table: DataFrame, learner: Learner) -> DataFrame:
    """Return out-of-fold scores for each cutoff in a materialized table, starting the largest fits first."""
    spark = table.sparkSession
    row_counts = dict(table.groupBy("cutoff_day").count().collect())
    train_row_count = (FOLDS - 1) * max(row_counts.values(), default=0)
    concurrency = min(
        max_concurrent_fits(train_row_count, spark.sparkContext.defaultParallelism),
        len(row_counts) or 1,
    )

    def score_cutoff(day: int) -> list[DataFrame]:
        return _score_by_fold(
            table.filter(F.col("cutoff_day") == day), learner, FOLDS * concurrency
        )

    results = map_concurrently(
        spark, score_cutoff, sorted(row_counts, reverse=True), concurrency
    )
    return union_all(
        [
            _with_null_scores(table.limit(0)),
            *(df for fold_dfs in results for df in fold_dfs),
        ]
    )


def backtest_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = COMPACT_SETTINGS,
) -> DataFrame:
    """Backtest how early risky users are detected, using only the logs available at each weekly cutoff.

    Each labelled user stays in one fold and is scored at every cutoff by a model trained on the other two.
    Reports give the out-of-fold metrics and the cumulative flagged users per class at each cutoff.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    event_days = union_all(
        df.select("uid", event_day(log).alias("day_no"))
        for log, df in inputs.logs().items()
    )
    last_day = event_days.filter(all_not_null("uid")).agg(
        F.max("day_no").alias("day_no")
    )
    last_cutoff = (
        last_day.select(F.when(all_not_null("day_no"), week_end())).first()[0] or 0
    )
    user_folds = assign_folds(
        inputs.known_labels().withColumnRenamed("known_label", "label")
    )
    features_df = build_point_in_time_features(
        user_folds, inputs.logs(), range(WEEK, last_cutoff + 1, WEEK)
    )
    features_df = materialize(features_df, partition_by=["cutoff_day"])

    scored_df = _score_by_cutoff(features_df, Learner(STANDARD_FEATURES, settings))
    flagged_day = F.when(is_flagged(), F.col("cutoff_day"))
    first_flagged_day = F.min(flagged_day).over(
        Window.partitionBy("uid").orderBy("cutoff_day")
    )
    result = folder.store(
        "backtest.parquet", scored_df.withColumn("first_flagged_day", first_flagged_day)
    )

    metrics = binary_metrics(result, ["cutoff_day"]).select(
        "cutoff_day", "auc", "f1", "blended"
    )
    write_report(folder, "backtest_metrics", metrics.orderBy("cutoff_day"))
    flagged_counts = result.groupBy("cutoff_day", "label").agg(
        F.count("*").alias("users"),
        F.count("first_flagged_day").alias("flagged_so_far"),
    )
    write_report(
        folder, "backtest_flagged", flagged_counts.orderBy("cutoff_day", "label")
    )
    return result
