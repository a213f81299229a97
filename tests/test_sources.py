"""Tests for parsing, file formats, batch tables and shared storage."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from riskloom.operators.reshape import create_local_df
from riskloom.plans import evaluation, ingest
from riskloom.sources.batch_tables import AppendTable, UpsertTable
from riskloom.sources.csv_files import (
    RANKING_FILE,
    read_csv,
    read_users,
    write_csv,
    write_users,
)
from riskloom.sources.folders import Folder, materialize, scratch_scope, shared_folder
from riskloom.sources.inputs import read_table
from riskloom.sources.lines import parse_lines
from riskloom.sources.schemas import SOURCE_TABLES
from tests.samples import EDGE_CASE_UIDS, MALFORMED_LINES, SMALL_TABLES
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    read_report_rows,
    session_settings,
    write_tables,
)

LINES_SCHEMA = "source_file string, raw_text string"


def test_malformed_lines_get_expected_status(spark):
    parsed_df = parse_lines(
        create_local_df(spark, MALFORMED_LINES, f"{LINES_SCHEMA}, expected string")
    )
    assert parsed_df.filter("status != expected").collect() == []


def test_parsing_preserves_strings_and_pads_missing_fields(spark):
    lines_df = create_local_df(
        spark, [("voice_test", " U1 \tN/A\t01\t011.00\t0112\r")], LINES_SCHEMA
    )
    row = parse_lines(lines_df).select(*SOURCE_TABLES["voice_test"], "label").first()
    assert tuple(row) == (" U1 ", None, "01", 11, "0112", None, None, None, None)


def test_ingestion_is_idempotent(spark, awkward_dir, folder):
    ingest.ingest_log_files(spark, awkward_dir, folder.path)
    lines_df = ingest.ingest_log_files(spark, awkward_dir, folder.path)

    for table, columns in SOURCE_TABLES.items():
        valid_df = lines_df.filter(f"source_file = '{table}' AND status = 'ok'").select(
            *columns
        )
        assert_same_rows(
            read_table(spark, folder.path, table).collect(), valid_df.collect()
        )
    rejected_df = lines_df.filter("status NOT IN ('ok', 'blank')").select(
        "line_id", "status"
    )
    expected_df = read_table(spark, awkward_dir, "raw_lines").join(
        rejected_df, "line_id"
    )
    assert_same_rows(folder.read("quarantine.parquet").collect(), expected_df.collect())


def test_ingests_text_files_without_raw_lines_table(spark, tmp_path, folder):
    # Synthetic data with an unexpected header and a blank line.
    (tmp_path / "user_labels.txt").write_text("uid\tlabel\nu1\t1\n\nu1\t1\n")
    (tmp_path / "wa_test.tsv").write_text("u2\tsite\n")
    lines_df = ingest.ingest_log_files(spark, str(tmp_path), folder.path)

    assert lines_df.select("line_id").distinct().count() == 5
    assert read_table(spark, folder.path, "user_labels").collect() == [("u1", 1)] * 2
    rejected_rows = folder.read("quarantine.parquet").drop("line_id").collect()
    assert rejected_rows == [("user_labels", "uid\tlabel", "bad_number")]


def test_union_logs_preserves_rows_and_partitions_by_day(spark, small_dir, folder):
    for _ in range(2):
        ingest.union_logs(spark, small_dir, folder.path)
    stored_df = folder.read("wa.parquet")
    for side in ("train", "test"):
        side_df = stored_df.filter(f"side = '{side}'").drop("side", "day_no")
        assert_same_rows(side_df.collect(), SMALL_TABLES[f"wa_{side}"])
    assert {"day_no=1", "day_no=16"} < set((folder / "wa.parquet").entries())


def test_union_logs_rejects_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, SMALL_TABLES)
    missing_column_table = pq.read_table(tmp_path / "sms_test.parquet").drop_columns(
        "in_out"
    )
    pq.write_table(missing_column_table, tmp_path / "sms_test.parquet")
    with pytest.raises(ValueError, match="in_out"):
        ingest.union_logs(spark, data_dir)


def test_union_logs_rejects_extra_column_on_one_side(spark, tmp_path):
    data_dir = write_tables(tmp_path, SMALL_TABLES)
    extra_column_table = pq.read_table(tmp_path / "sms_test.parquet").append_column(
        "carrier", [["x"]]
    )
    pq.write_table(extra_column_table, tmp_path / "sms_test.parquet")
    with pytest.raises(ValueError, match="only one side"):
        ingest.union_logs(spark, data_dir)


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="voice_train"):
        read_table(spark, str(tmp_path), "voice_train")


def test_read_table_rejects_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, SMALL_TABLES)
    path = tmp_path / "wa_train.parquet"
    pq.write_table(pq.read_table(path).drop_columns("down_flow"), path)
    with pytest.raises(ValueError, match="wa_train lacks.*down_flow"):
        read_table(spark, data_dir, "wa_train")


def test_read_table_uses_custom_paths_and_reports_rejected_lines(
    spark, small_dir, tmp_path, folder
):
    # Synthetic data with one malformed line.
    (tmp_path / "labels of May").write_text("u1\t1\nu2\tone\n")
    paths = {"user_labels": "labels of May", "wa_test": f"{small_dir}/wa_train.parquet"}
    (tmp_path / "paths.json").write_text(
        json.dumps({**paths, "sms_test": "absent.txt"})
    )

    assert read_table(spark, str(tmp_path), "wa_test").count() == 5
    assert read_table(spark, str(tmp_path), "user_labels", folder.path).collect() == [
        ("u1", 1)
    ]
    [rejected_row] = read_report_rows(folder.path, "refused_user_labels")
    assert (rejected_row["raw_text"], rejected_row["status"]) == (
        "u2\tone",
        "bad_number",
    )
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        read_table(spark, str(tmp_path), "sms_test")


@pytest.mark.parametrize(("uid", "split"), [("a,b", True), ("a\nb", False)])
def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, uid, split):
    (tmp_path / "rows.csv").write_text("uid,value\n" + f'"{uid}",1\n' * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(
            Folder(spark, str(tmp_path)), "rows.csv", {"uid": "string"}, "bigint"
        )
        assert df.collect() == [(uid, 1)] * 1000
        assert (df.rdd.getNumPartitions() > 1) == split


def test_csv_round_trip_preserves_edge_case_values(spark, folder):
    rows = [
        (uid, value)
        for uid in [None, *EDGE_CASE_UIDS]
        for value in (None, 0, 2**62 + 1)
    ]
    write_csv(
        folder, "rows.csv", create_local_df(spark, rows, "uid string, value bigint")
    )
    assert_same_rows(
        read_csv(folder, "rows.csv", {"uid": "string"}, "bigint").collect(), rows
    )


def test_user_list_round_trip_preserves_null_and_blank_uids(spark, folder):
    rows = [(uid,) for uid in [None, "uid", "\\", *EDGE_CASE_UIDS]]
    write_users(folder, "users.csv", create_local_df(spark, rows, "uid string"))
    assert_same_rows(read_users(folder, "users.csv").collect(), rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_file_is_sorted_by_position(
    spark, data_root, tmp_path, as_if_large, single_file
):
    ranked_df = evaluation.write_ranked(
        spark, str(data_root / "sf0.01"), str(tmp_path), single_file
    )
    expected = [f"{row.uid or ''},{row.label}" for row in sorted(ranked_df.collect())]
    assert read_csv_lines(tmp_path / RANKING_FILE) == expected
    assert (len(list((tmp_path / RANKING_FILE).glob("part-*"))) == 1) == single_file


def test_write_does_not_overwrite_unrelated_files(spark, folder):
    notes_path = Path(folder.path, "table", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        folder.write("table", spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_finished_json_returns_none_for_truncated_or_missing_file(folder):
    Path(folder.path).mkdir()
    Path(folder.path, "cut.json").write_text('{"error": 0.')
    folder.write_json("whole.json", {"error": 0.5})
    documents = [
        folder.finished_json(f"{name}.json") for name in ("cut", "absent", "whole")
    ]
    assert documents == [None, None, {"error": 0.5}]


def test_append_table_overwrites_replayed_batch_and_ignores_uncommitted_batch(
    spark, folder
):
    table = AppendTable(folder)
    for batch_id, n_rows in [(0, 2), (1, 5), (1, 3)]:
        table.write(batch_id, spark.range(n_rows))
    Path(folder.path, "batch=2", "_temporary").mkdir(parents=True)
    assert table.batches() == [0, 1]
    assert table.read().count() == 5


def test_upsert_table_returns_latest_rows_across_snapshots(spark, folder):
    table = UpsertTable(folder, ["key"], snapshot_every=2)
    expected = {}
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, ["a", None]),
        (3, "c"),
        (4, [None]),
    ]:
        rows = [(key, None if batch_id == 2 else batch_id * 10) for key in keys]
        table.upsert(batch_id, create_local_df(spark, rows, "key string, value int"))
        expected.update({key: (key, value, batch_id) for key, value in rows})
        assert_same_rows(table.read().collect(), expected.values())


def test_materialize_writes_to_shared_folder(spark):
    root = shared_folder(spark).path.removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
