"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.skew import HOT_KEY_SETTING
from riskloom.sources.clustered import ClusteredTable
from riskloom.sources.schemas import TABLES

# Force large-data code paths on small tables: hot keys, multiple partitions and shuffle joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def write_table(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables as Parquet; any missing from ``tables`` are written empty."""
    for table in TABLES:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection.sql(sql)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    schema = list(zip(expected.columns, types))
    assert result_df.dtypes == schema, f"found {result_df.dtypes}, expected {schema}"
    assert_same_rows(result_df.collect(), expected.fetchall())


def pair_counting_auc(predictions: Iterable[tuple[int, float]]) -> float:
    """Compute the AUC of ``(label, score)`` rows by comparing every positive-negative pair."""
    labels, scores = np.array([tuple(row) for row in predictions], dtype=float).T
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv_lines(path: str | Path) -> list[str]:
    """Read the lines of a CSV table's part files in filename order."""
    parts = sorted(Path(path).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def read_report_rows(output_dir: str | Path, name: str) -> list[dict[str, str]]:
    parts = sorted(Path(output_dir, "reports", f"{name}.csv").glob("part-*"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def modification_times(path: str | Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_lookups() -> Iterator[list[tuple[int, int]]]:
    """Record the number of files scanned and total files for each clustered table lookup."""
    lookups, original_read = [], ClusteredTable.read

    def read_spy(self, *args):
        df = original_read(self, *args)
        if args:
            lookups.append(
                (len(df.inputFiles()), len(original_read(self).inputFiles()))
            )
        return df

    with mock.patch.object(ClusteredTable, "read", read_spy):
        yield lookups


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    target_class: type, method_name: str, trigger_arg: object, after: bool = False
):
    """Patch a method to raise ``SimulatedCrash`` when its first argument equals ``trigger_arg``.

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original = getattr(target_class, method_name)

    def crashing_method(self, first_arg, *args, **kwargs):
        if first_arg != trigger_arg:
            return original(self, first_arg, *args, **kwargs)
        if after:
            original(self, first_arg, *args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(target_class, method_name, crashing_method)
