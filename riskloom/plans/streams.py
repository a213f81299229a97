"""Streaming jobs that process all available data in stored tables and then stop.

Each job streams its input in about ``batches`` micro-batches and returns the persisted result.
When rerun with the same ``output_dir``, it resumes from its checkpoint and reads only new files.
Results are independent of batch boundaries and restarts, and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.model import INPUTS_FILE, RiskModel
from riskloom.learning.settings import COMPACT_SETTINGS, TreeSettings
from riskloom.plans.modelling import MODEL, saved_model
from riskloom.sources.folders import Folder, materialize, output_folder
from riskloom.sources.inputs import InputTables
from riskloom.streaming import features, ingest, scoring
from riskloom.streaming.runtime import StreamSink, replay_table

BATCHES = 3


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream raw lines into typed tables and a quarantine; return counts by file and status."""
    folder = output_folder(spark, output_dir)
    lines = replay_table(Folder(spark, data_dir), "raw_lines", folder, batches)
    ingest.start_ingest(lines, StreamSink(folder)).awaitTermination()
    return (
        ingest.read_ingested_lines(folder)
        .groupBy("source_file", "status")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count_distinct("uid").alias("users"),
        )
    )


def _refresh_live_table(
    table: features.LiveTable, agg_df: DataFrame, folder: Folder
) -> DataFrame:
    table.follow(agg_df, StreamSink(folder)).awaitTermination()
    return table.read(folder)


def stream_voice_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update per-user call features from the train voice log."""
    folder = output_folder(spark, output_dir)
    calls = replay_table(Folder(spark, data_dir), "voice_train", folder, batches)
    counters = _refresh_live_table(
        features.CALL_COUNTERS, features.call_counters(calls), folder
    )
    return features.pivot_call_counters(counters)


def stream_web_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain running statistics of each user's visits, duration and traffic in the train log."""
    folder = output_folder(spark, output_dir)
    visits = replay_table(Folder(spark, data_dir), "wa_train", folder, batches)
    return _refresh_live_table(
        features.WEB_PROFILE, features.web_profile(visits), folder
    )


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Aggregate the train call and message streams into daily counts per user."""
    input_folder = Folder(spark, data_dir)
    folder = output_folder(spark, output_dir)
    calls = replay_table(input_folder, "voice_train", folder, batches)
    messages = replay_table(input_folder, "sms_train", folder, batches)
    return _refresh_live_table(
        features.DAILY_ACTIVITY, features.daily_activity(calls, messages), folder
    )


def stream_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Queue each unlabelled user for scoring once, when first seen in the test web log."""
    folder = output_folder(spark, output_dir)
    visits = replay_table(Folder(spark, data_dir), "wa_test", folder, batches)
    labelled_users = materialize(
        InputTables.read(spark, data_dir).known_labels().select("uid")
    )
    scoring.start_queueing(
        visits, labelled_users, StreamSink(folder)
    ).awaitTermination()
    return scoring.read_queue(folder)


def stream_score_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor a model's F1, error and log loss as confirmed outcomes arrive."""
    folder = output_folder(spark, output_dir)
    outcomes = replay_table(Folder(spark, data_dir), "past_scores", folder, batches)
    scoring.start_monitoring(outcomes, StreamSink(folder)).awaitTermination()
    return scoring.read_latest_metrics(folder)


def stream_score_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    settings: TreeSettings = COMPACT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore users with a saved model whenever they have new rows in the test web log.

    If ``model_dir`` is omitted, the first run fits and saves a model, which restarts reuse.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    if model_dir is None and (folder / MODEL).finished_json(INPUTS_FILE):
        model_dir = folder.path_of(MODEL)
    model = RiskModel.load(saved_model(inputs, folder, settings, model_dir))
    visits = replay_table(Folder(spark, data_dir), "wa_test", folder, batches)
    scoring.start_rescoring(
        visits, model, inputs, StreamSink(folder)
    ).awaitTermination()
    return scoring.read_scores(folder)
