"""Tests for batch scoring, model retraining and backtesting, using few boosting rounds."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from riskloom.learning.registry import ModelRegistry, resolve_model_folder
from riskloom.learning.settings import COMPACT_SETTINGS, TreeSettings
from riskloom.plans import lifecycle
from tests.samples import SMALL_TABLES, as_line
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    modification_times,
    read_report_rows,
    write_tables,
)

FAST_SETTINGS = replace(COMPACT_SETTINGS, rounds=4)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_ranks_batches_from_raw_lines_or_custom_files(
    spark, data_dir, tmp_path, folder
):
    rows = lifecycle.score_delivery(
        spark, data_dir, folder.path, FAST_SETTINGS
    ).collect()
    for batch in "ab":
        ranked = sorted(
            (row for row in rows if row.batch == batch), key=lambda row: row.position
        )
        assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
        assert [row.score for row in ranked] == sorted(
            (row.score for row in ranked), reverse=True
        )
        assert (
            len(read_csv_lines(folder.path_of(f"batch-{batch}/ranking.csv")))
            == len(ranked)
            > 0
        )
    mtimes_before = modification_times(folder.path)

    files = {
        f"{log}_file": tmp_path / f"{log} of June" for log in ("voice", "sms", "wa")
    }
    # Synthetic input: one call with an unknown type and one malformed line.
    files["voice_file"].write_text("u5\tn\t1\t11\t\t\t77\t0\nu5\tn\t1\televen\n")
    files["sms_file"].write_text("")
    files["wa_file"].write_text("\n".join(map(as_line, SMALL_TABLES["wa_test"])))
    options = {name: str(path) for name, path in files.items()}
    options.update(
        batch="june", output_dir=folder.path, model_dir=folder.path_of("model")
    )
    june_df = lifecycle.score_delivery(spark, str(tmp_path / "nothing"), **options)
    assert {row[:5] for row in june_df.collect()} == {
        ("june", "u5", 1, None, 2),
        ("june", "u6", None, None, 1),
    }
    [rejected_line], [unknown_code] = (
        read_report_rows(folder.path_of("batch-june"), name)
        for name in ("refused_lines", "unlisted_codes")
    )
    assert (rejected_line["status"], unknown_code["code"]) == ("bad_number", "77")
    assert mtimes_before.items() < modification_times(folder.path).items()
    with pytest.raises(FileNotFoundError, match="absent"):
        lifecycle.score_delivery(spark, data_dir, **{**options, "sms_file": "absent"})


def test_promotion_requires_better_candidate_and_is_idempotent(spark, data_dir, folder):
    rows, rerun_rows = (
        lifecycle.retrain_and_promote(
            spark, data_dir, folder.path, FAST_SETTINGS
        ).collect()
        for _ in "12"
    )
    assert_same_rows(rows, rerun_rows)
    for label in (0, 1):
        held_out = [row.held_out for row in rows if row.label == label]
        assert sum(held_out) == math.ceil(len(held_out) / 3)
    promoted = rows[0].promoted
    assert promoted == (rows[0].candidate_blended > rows[0].current_blended)
    published = ModelRegistry(folder).published()
    assert published == ["initial", "candidate"][: 1 + promoted]
    assert resolve_model_folder(folder).path.endswith(published[-1])


def test_backtest_does_not_leak_future_data(spark, tmp_path, folder):
    # Risky users are indistinguishable from the rest until their visit on day 9.
    labels = [(f"u{n}", int(n < 6)) for n in range(24)]
    visits = [(uid, "site", 1, 1, 1, 1, 0, "02") for uid, _ in labels]
    visits += [(uid, "site", 1, 1, 1, 1, 0, "09") for uid, label in labels if label]
    data_dir = write_tables(
        tmp_path / "in", {"user_labels": labels, "wa_train": visits}
    )
    settings = TreeSettings(rounds=2, max_depth=1, min_rows_per_leaf=2)
    result = lifecycle.backtest_detection(spark, data_dir, folder.path, settings)

    expected = [(7, uid, label, 1, None) for uid, label in labels]
    expected += [
        (14, uid, label, 1 + label, 14 if label else None) for uid, label in labels
    ]
    assert_same_rows(result.drop("fold", "score").collect(), expected)
    assert result.select("uid", "fold").distinct().count() == len(labels)
    assert [
        row["auc"] for row in read_report_rows(folder.path, "backtest_metrics")
    ] == ["0.5", "1.0"]
