"""Tests for streaming jobs, including crashes between batch write and commit, and new input files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.features.blocks import build_feature_table
from riskloom.learning.model import RiskModel
from riskloom.learning.settings import TreeSettings
from riskloom.plans import streams, streams_sql
from riskloom.sources.batch_tables import AppendTable
from riskloom.sources.inputs import InputTables
from riskloom.streaming import scoring
from riskloom.streaming.runtime import StreamSink, read_parquet_stream
from tests.samples import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    modification_times,
    recorded_lookups,
    inject_crash,
    write_table,
    write_tables,
)


def write_stream_batches(data_dir: Path, *chunk_ids: int) -> str:
    """Split each edge-case table into three chunks and write one file per selected chunk."""
    for table, rows in EDGE_CASE_TABLES.items():
        for chunk_id in chunk_ids:
            write_table(
                data_dir / f"{table}.parquet" / f"{chunk_id}.parquet",
                table,
                rows[chunk_id::3],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest_lines",
        "stream_voice_features",
        "stream_web_profile",
        "stream_daily_activity",
        "stream_score_metrics",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, folder, as_if_large, name
):
    job = getattr(streams, name)
    with inject_crash(AppendTable, "write", 1, after=True), pytest.raises(
        StreamingQueryException
    ):
        job(spark, write_stream_batches(tmp_path, 0, 1), folder.path)
    data_dir = write_stream_batches(tmp_path, 2)
    result_df = job(spark, data_dir, folder.path)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_restart_does_not_enqueue_duplicate_users(spark, tmp_path, folder):
    initial_rows = streams.stream_new_users(
        spark, write_stream_batches(tmp_path, 0), folder.path
    ).collect()
    write_table(
        tmp_path / "wa_test.parquet" / "all.parquet",
        "wa_test",
        EDGE_CASE_TABLES["wa_test"],
    )
    queue_df = streams.stream_new_users(spark, str(tmp_path), folder.path)
    assert 0 < len(initial_rows) < queue_df.count()
    assert_matches_sql(queue_df, streams_sql.STREAM_NEW_USERS, tmp_path)


def test_single_file_is_replayed_in_batches_exactly_once(spark, awkward_dir, folder):
    for _ in range(2):
        result_df = streams.stream_score_metrics(
            spark, awkward_dir, folder.path, batches=4
        )
    assert AppendTable(folder / scoring.METRICS).batches() == [0, 1, 2, 3]
    assert_matches_sql(result_df, streams_sql.STREAM_SCORE_METRICS, awkward_dir)


def test_running_query_processes_new_files(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    write_table(landing_dir / "0.parquet", "past_scores", [("u1", 1, 0.9)])
    outcomes_df = read_parquet_stream(spark, str(landing_dir), "past_scores")
    query = scoring.start_monitoring(
        outcomes_df, StreamSink(folder, every="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert scoring.read_latest_metrics(folder).first().f1 == 1
        write_table(tmp_path / "1.parquet", "past_scores", [("u2", 0, 0.5)])
        (tmp_path / "1.parquet").rename(landing_dir / "1.parquet")
        # The first call may return after a trigger that listed the folder before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert scoring.read_latest_metrics(folder).first().f1 == pytest.approx(2 / 3)
    finally:
        query.stop()


def test_streaming_scores_match_batch_scores_after_restart(spark, awkward_dir, folder):
    settings = TreeSettings(rounds=4, num_leaves=4, min_rows_per_leaf=2)
    with inject_crash(AppendTable, "write", 1, after=True), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_score_users(spark, awkward_dir, folder.path, settings=settings)
    model_mtimes = modification_times(folder.path_of("model"))
    streamed_rows = streams.stream_score_users(
        spark, awkward_dir, folder.path
    ).collect()
    assert modification_times(folder.path_of("model")) == model_mtimes

    inputs = InputTables.read(spark, awkward_dir)
    features_df = build_feature_table(inputs.scoring_users().dropna(), inputs.logs())
    batch_df = RiskModel.load(folder / "model").score(
        features_df, "uid", *scoring.REPORTED_FEATURES
    )
    assert_same_rows(
        streamed_rows, [(*row, int(row.score >= 0.5)) for row in batch_df.collect()]
    )
    assert len({row.score for row in streamed_rows}) > 1


def test_single_user_batch_reads_one_file_per_table(
    spark, tmp_path, folder, as_if_large
):
    tables = {**EDGE_CASE_TABLES, "wa_test": [("u7", "site", 1, 1, 1, 1, 0, "01")]}
    data_dir = write_tables(tmp_path / "in", tables)
    settings = TreeSettings(rounds=1, max_depth=1)
    with recorded_lookups() as lookups:
        scores_df = streams.stream_score_users(
            spark, data_dir, folder.path, 1, settings
        )
    assert [row.uid for row in scores_df.collect()] == ["u7"]
    assert sorted(lookups) == [(1, 1), (1, 3), (1, 3), (1, 3)]


def test_stream_limits_batch_bytes_and_preserves_session_config(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr("riskloom.streaming.runtime.BATCH_BYTES", 1)
    original_conf = spark.conf.getAll
    data_dir = write_stream_batches(tmp_path, 0, 1, 2)
    result_df = streams.stream_score_metrics(spark, data_dir, folder.path, batches=1)
    assert AppendTable(folder / scoring.METRICS).batches() == [0, 1, 2]
    assert_matches_sql(result_df, streams_sql.STREAM_SCORE_METRICS, data_dir)
    assert "RocksDB" in Path(folder.path_of("checkpoint/offsets/0")).read_text()
    assert spark.conf.getAll == original_conf
