"""Locate, validate and read the tables in an input folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.reshape import union_with_source
from riskloom.sources.csv_files import write_report
from riskloom.sources.folders import Folder, output_folder
from riskloom.sources.lines import ParsedLines
from riskloom.sources.schemas import (
    CONTACT_LOGS,
    SOURCE_TABLES,
    LOGS,
    SPLITS,
    TABLES,
    get_schema,
)

logger = logging.getLogger(__name__)

TABLE_SUFFIX = ".parquet"
TEXT_SUFFIXES = (".txt", ".tsv")

# Optional file in the input folder that overrides table paths, which may be relative to that
# folder. Paths ending in ``.parquet`` are read as Parquet, and all others as text.
PATHS_FILE = "paths.json"


def _resolve_table_entries(folder: Folder, table: str) -> list[str]:
    """Return a table's path override if set, otherwise the folder entries matching its name."""
    if folder.has(PATHS_FILE) and (path := folder.read_json(PATHS_FILE).get(table)):
        if not folder.has(path):
            raise FileNotFoundError(f"{table} is not at {folder.path_of(path)}")
        return [path.rstrip("/")]
    suffixes = (
        (TABLE_SUFFIX, *TEXT_SUFFIXES) if table in SOURCE_TABLES else (TABLE_SUFFIX,)
    )
    return [table + suffix for suffix in suffixes if folder.has(table + suffix)]


def find_input(folder: Folder, table: str) -> str:
    """Return the entry for a table, preferring Parquet; source tables may also be text."""
    if entries := _resolve_table_entries(folder, table):
        return entries[0]
    raise FileNotFoundError(
        f"{folder.path} has no {table}, and no {PATHS_FILE} that names it"
    )


def read_text_lines(folder: Folder, entries: Mapping[str, str]) -> DataFrame:
    """Read text files into ``raw_text`` rows, with each line's table name in ``source_file``."""
    if missing := [
        folder.path_of(entry) for entry in entries.values() if not folder.has(entry)
    ]:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")
    lines_by_table = {
        table: folder.spark.read.text(folder.path_of(entry), lineSep="\n").toDF(
            "raw_text"
        )
        for table, entry in entries.items()
    }
    return union_with_source(lines_by_table, "source_file")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_lines``, falling back to the folder's text files with generated line IDs."""
    folder = Folder(spark, data_dir)
    text_entries = {
        table: entry
        for table in SOURCE_TABLES
        for entry in _resolve_table_entries(folder, table)
        if not entry.endswith(TABLE_SUFFIX)
    }
    if not text_entries or _resolve_table_entries(folder, "raw_lines"):
        return read_table(spark, data_dir, "raw_lines")
    return read_text_lines(folder, text_entries).select(
        F.monotonically_increasing_id().alias("line_id"), "*"
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, raising if a column is missing.

    For headerless TSV input, invalid lines and their rejection reasons are written to the
    ``refused_TABLE`` report in the output folder.
    """
    folder = Folder(spark, data_dir)
    entry = find_input(folder, table)
    if entry.endswith(TABLE_SUFFIX):
        get_validated_columns(folder, table)
        return folder.read(entry, get_schema(table))
    parsed = ParsedLines.parse(read_text_lines(folder, {table: entry})).stored()
    if n_rejected := parsed.refused().count():
        report_folder = output_folder(spark, output_dir)
        write_report(report_folder, f"refused_{table}", parsed.refused())
        logger.warning(
            "%s: refused %d lines, listed in %s", entry, n_rejected, report_folder.path
        )
    return parsed.table(table)


def get_validated_columns(folder: Folder, table: str) -> set[str]:
    """Return a table's actual columns, raising if any declared column is missing.

    Without this check, a column missing from a Parquet file would silently be read as null.
    """
    entry = find_input(folder, table)
    expected_columns = set(TABLES[table])
    actual_columns = (
        set(folder.read(entry).columns)
        if entry.endswith(TABLE_SUFFIX)
        else expected_columns
    )
    if missing := expected_columns - actual_columns:
        raise ValueError(f"{table} lacks the columns {sorted(missing)}")
    return actual_columns


def check_log_columns(folder: Folder, log: str) -> None:
    """Raise if the train and test splits of a log have different columns."""
    train_columns, test_columns = (
        get_validated_columns(folder, f"{log}_{split}") for split in SPLITS
    )
    if train_columns != test_columns:
        raise ValueError(
            f"{log}: only one side has the columns {sorted(train_columns ^ test_columns)}"
        )


@dataclass(frozen=True)
class InputTables:
    """Lazily loaded input tables: the labels and the train and test splits of the three logs."""

    table: Callable[[str], DataFrame]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> InputTables:
        """Load tables lazily from ``data_dir``, reporting rejected lines in ``output_dir``."""
        return cls(cache(partial(read_table, spark, data_dir, output_dir=output_dir)))

    @property
    def labels(self) -> DataFrame:
        return self.table("user_labels")

    def log(self, log: str, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Union a log's splits, keeping duplicates and recording each row's split in ``side``."""
        return union_with_source(
            {split: self.table(f"{log}_{split}") for split in splits}, "side"
        )

    def logs(self, splits: Sequence[str] = SPLITS) -> dict[str, DataFrame]:
        return {log: self.log(log, splits) for log in LOGS}

    def contacts(self, *columns: str) -> DataFrame:
        """Union the given columns of all calls and messages, recording the source in ``log``."""
        return union_with_source(
            {log: self.log(log).select(*columns) for log in CONTACT_LOGS}, "log"
        )

    def scoring_users(self) -> DataFrame:
        """Return the users to score: every distinct uid in the test web log, including null."""
        return self.table("wa_test").select("uid").distinct()

    def known_labels(self) -> DataFrame:
        """Return one ``known_label`` per user with a valid label; conflicts resolve to risky."""
        valid_labels = self.labels.filter(
            F.isnotnull("uid") & F.col("label").isin(0, 1)
        )
        return valid_labels.groupBy("uid").agg(F.max("label").alias("known_label"))
