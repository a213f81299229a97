from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.operators.skew import BROADCAST_SETTING
from riskloom.session import build_session
from riskloom.sources.folders import Folder
from tests.samples import EDGE_CASE_TABLES, SMALL_TABLES
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def nothing_broadcast(
    spark: SparkSession, as_if_large: None, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    monkeypatch.setattr("riskloom.operators.skew._MOST_NAMED_KEYS", 0)
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        yield
