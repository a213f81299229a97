"""Readers and writers for the CSV files consumed by other teams and downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import predicted_label, ranking_order
from riskloom.functions.values import quoted
from riskloom.operators.ordering import sort_and_number
from riskloom.sources.folders import Folder

logger = logging.getLogger(__name__)

RANKING_FILE = "ranking.csv"

# RFC 4180 quoting. Leading and trailing whitespace is significant in a uid.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is read as null regardless of nullValue. Using a sentinel that never occurs in
# the data prevents quoted empty strings from being read as null too.
_READ_OPTIONS = {
    **_DIALECT,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\0null\0",
}


def write_csv(folder: Folder, name: str, df: DataFrame, header: bool = True) -> None:
    """Write CSV part files, encoding nulls as empty fields."""
    folder.write(name, df, "csv", header=header, **_DIALECT)


def read_csv(
    folder: Folder, name: str, dtypes: Mapping[str, str], default_dtype: str
) -> DataFrame:
    """Read a CSV table, taking the column names from its header.

    The types are declared rather than inferred, which saves a pass and preserves leading zeros.
    The read fails if a value does not match its type or a part file has a different header.
    """
    path = folder.path_of(name)
    header = folder.spark.read.options(**_READ_OPTIONS).csv(path).columns
    schema = ", ".join(
        f"{quoted(column)} {dtypes.get(column, default_dtype)}" for column in header
    )
    # Enabling multiLine prevents Spark from splitting a file across tasks.
    multiline = folder.is_folder(name) or _has_unclosed_quotes(
        folder.spark.read.text(path)
    )
    options = {**_READ_OPTIONS, "multiLine": multiline}
    return folder.spark.read.options(**options).schema(schema).csv(path)


def _has_unclosed_quotes(lines: DataFrame) -> bool:
    """Return whether any line ends inside a quoted field."""
    return not lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def write_users(folder: Folder, name: str, users: DataFrame) -> None:
    """Write a single-column CSV with the header ``uid``.

    CSV tools skip blank lines, so a null uid is written as a quoted empty field. To avoid
    ambiguity, a uid that is empty or starts with a backslash is escaped with a leading backslash.
    """
    escaped_uid = F.coalesce(F.regexp_replace("uid", r"^(?=\\|\z)", r"\\"), F.lit(""))
    write_csv(folder, name, users.select(escaped_uid.alias("uid")))


def read_users(folder: Folder, name: str) -> DataFrame:
    """Read a file written by ``write_users``, restoring null and escaped uids."""
    users = (
        folder.spark.read.options(**_READ_OPTIONS)
        .schema("uid string")
        .csv(folder.path_of(name))
    )
    return users.select(
        F.regexp_replace(F.nullif("uid", F.lit("")), r"^\\", "").alias("uid")
    )


def write_ranking(
    folder: Folder, name: str, scored_df: DataFrame, single_file: bool = False
) -> DataFrame:
    """Write headerless ``uid,label`` rows in descending risk order, without the scores.

    Reading the part files in name order gives the full ranking. ``single_file`` writes in one
    task instead and is intended for datasets small enough to export as one file. Returns the
    scored rows with ``position`` and ``label`` columns, from the same sort as the written output.
    """
    ranked_df = sort_and_number(scored_df, ranking_order(), "position").withColumn(
        "label", predicted_label()
    )
    output_df = (
        ranked_df.repartition(1).sortWithinPartitions("position")
        if single_file
        else ranked_df
    )
    write_csv(folder, name, output_df.select("uid", "label"), header=False)
    return ranked_df


def write_report(folder: Folder, name: str, summary: DataFrame) -> None:
    """Write a human-readable summary to ``reports/NAME.csv``."""
    write_csv(folder / "reports", f"{name}.csv", summary)
    logger.info("wrote report %s", folder.path_of(f"reports/{name}.csv"))


def write_json_report(folder: Folder, name: str, summary: object) -> None:
    """Log a run summary and write it to ``reports/NAME.json``."""
    (folder / "reports").write_json(f"{name}.json", summary)
    logger.info("%s: %s", name, summary)
