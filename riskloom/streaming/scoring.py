"""Streaming jobs that queue new users, rescore users and monitor model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.blocks import (
    join_feature_blocks,
    build_feature_blocks,
    build_web_summary,
)
from riskloom.features.store import AffectedUsers, web_history
from riskloom.functions.scores import (
    predicted_label,
    f1_score,
    is_flagged,
    has_valid_label_and_score,
    is_above_even_odds,
    row_log_loss,
)
from riskloom.learning.model import RiskModel
from riskloom.session import map_concurrently
from riskloom.sources.batch_tables import AppendTable, UpsertTable
from riskloom.sources.clustered import ClusteredHistory, ClusteredTable
from riskloom.sources.folders import Folder, scratch_folder, scratch_scope
from riskloom.sources.inputs import InputTables
from riskloom.sources.schemas import CONTACT_LOGS
from riskloom.streaming.runtime import StreamSink, deduplicate_stream

QUEUE = "scoring_queue"
METRICS = "score_metrics"
SCORES = "scores"

# Features stored with each score to show how much data it is based on.
REPORTED_FEATURES = ("wa_name_count", "wa_down_flow_median")


def start_queueing(
    visits: DataFrame, known_users: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Append each user not in ``known_users`` to the scoring queue once, when first seen."""
    new_users = deduplicate_stream(visits.select("uid").dropna()).join(
        known_users, "uid", "left_anti"
    )
    return sink.start(new_users, "append", QUEUE)


def read_queue(folder: Folder) -> DataFrame:
    return folder.read(QUEUE, "uid string")


def running_metrics(outcomes: DataFrame) -> DataFrame:
    """Aggregate all outcomes so far into one row of confusion counts, F1, error and log loss."""
    is_valid = has_valid_label_and_score()
    is_positive = F.col("label") == 1
    flagged = is_flagged()
    true_positives = F.count_if(is_valid & is_positive & flagged)
    false_positives = F.count_if(is_valid & ~is_positive & flagged)
    true_class_prob = F.when(is_positive, F.col("score")).otherwise(1 - F.col("score"))
    return outcomes.agg(
        (F.count("*") - F.count_if(is_valid)).alias("skipped"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.count_if(is_valid & is_positive & ~flagged).alias("false_negatives"),
        F.count_if(is_valid & ~is_positive & ~flagged).alias("true_negatives"),
        f1_score(
            true_positives, false_positives, F.count_if(is_valid & is_positive)
        ).alias("f1"),
        F.avg(
            F.when(is_valid, (is_above_even_odds() != is_positive).cast("int"))
        ).alias("error"),
        F.avg(F.when(is_valid, row_log_loss(true_class_prob))).alias("log_loss"),
    )


def start_monitoring(outcomes: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append the running metrics after each micro-batch, retaining earlier rows as history."""
    history = AppendTable(sink.folder / METRICS)
    metrics = running_metrics(outcomes)
    return sink.start(
        metrics,
        "complete",
        lambda batch_df, batch_id: history.write(batch_id, batch_df),
    )


def read_latest_metrics(folder: Folder) -> DataFrame:
    history = AppendTable(folder / METRICS)
    return history.read(history.batches()[-1:]).drop("batch")


def start_rescoring(
    visits: DataFrame, model: RiskModel, static_tables: InputTables, sink: StreamSink
) -> StreamingQuery:
    """Rescore every user with new web log rows, using that user's full history.

    ``static_tables`` supplies all calls and messages and the training split of the web log. The
    model needs exact medians, which cannot be computed from bounded streaming state, so incoming
    rows are appended to a table and the affected users' features are recomputed from it. All
    tables are clustered by user at startup, so a micro-batch reads only its users' files.
    """
    spark = visits.sparkSession
    contact_logs = {log: static_tables.log(log) for log in CONTACT_LOGS}
    static_history, *feature_blocks = map_concurrently(
        spark,
        lambda df: ClusteredTable(scratch_folder(spark)).write(df),
        [
            web_history(static_tables.table("wa_train")),
            *build_feature_blocks(contact_logs, model.catalog),
        ],
    )
    stream_history = ClusteredHistory(sink.folder / "web_history")
    scores = UpsertTable(sink.folder / SCORES, ["uid"])

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            affected = AffectedUsers.by(
                stream_history.append(batch_id, web_history(batch_df))
            )
            streamed_df = stream_history.read(batch_id, affected.slots).drop("batch")
            web_df = affected.summarise(
                static_history.read(affected.slots).unionByName(streamed_df),
                build_web_summary(),
            )
            contact_dfs = [
                affected.wanted.apply(block.read(affected.slots))
                for block in feature_blocks
            ]
            scored_df = model.score(
                join_feature_blocks(web_df, contact_dfs), "uid", *REPORTED_FEATURES
            )
            scores.upsert(batch_id, scored_df.withColumn("label", predicted_label()))

    return sink.start(visits, "append", rescore_batch)


def read_scores(folder: Folder) -> DataFrame:
    return UpsertTable(folder / SCORES, ["uid"]).read().drop("changed_in")
