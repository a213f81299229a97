from __future__ import annotations

from dataclasses import replace

import pytest

from riskloom import cli


def test_writes_or_prints_job_result(spark, small_dir, folder, capsys):
    cli.main(
        ["stratified_folds", small_dir, "--folds", "2", "--result-dir", folder.path]
    )
    assert {row.fold for row in folder.read("stratified_folds.parquet").collect()} == {
        0,
        1,
    }
    cli.main(["class_report", small_dir])
    assert "75.00%" in capsys.readouterr().out


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
