"""Parse tab-separated lines into typed columns and record why invalid lines are rejected."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import map_values
from riskloom.sources.folders import materialize
from riskloom.sources.schemas import SOURCE_TABLES

# Tokens that represent null in the source files.
MISSING_TOKENS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")

# Exports that cast integers to floating point write 3 as 3.0.
_INTEGER_PATTERN = r"^(-?[0-9]+)(?:\.0+)?\z"

PARSED_COLUMNS = {
    column: dtype
    for columns in SOURCE_TABLES.values()
    for column, dtype in columns.items()
}
_NUMERIC_COLUMNS = {
    column: dtype for column, dtype in PARSED_COLUMNS.items() if dtype != "string"
}

QUARANTINE = "quarantine"


def _place(column: str) -> Column:
    """Return the column's zero-based index in the line's source file, or -1 if absent."""
    layouts = [list(columns) for columns in SOURCE_TABLES.values()]
    indices = [layout.index(column) if column in layout else -1 for layout in layouts]
    return F.get(F.lit(indices), "file_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed columns to a DataFrame with ``source_file`` and ``raw_text``.

    The status is the first match among ``unknown_file``, ``blank``, ``extra_fields``,
    ``bad_number`` and ``ok``. Typed columns are null unless it is ``ok``. Fields are neither
    unquoted nor trimmed, and missing trailing fields are null.
    """
    fields = F.transform(
        F.split(F.regexp_replace("raw_text", r"\r\z", ""), "\t"),
        lambda field: F.when(~field.isin(*MISSING_TOKENS), field),
    )
    file_index = map_values(
        "source_file", {name: index for index, name in enumerate(SOURCE_TABLES)}
    )
    max_fields = F.get(
        F.lit([len(columns) for columns in SOURCE_TABLES.values()]), "file_no"
    )
    numeric_casts = {
        f"{column}_number": F.regexp_extract(column, _INTEGER_PATTERN, 1).try_cast(
            dtype
        )
        for column, dtype in _NUMERIC_COLUMNS.items()
    }
    cast_failures = [
        F.isnotnull(column) & F.isnull(f"{column}_number")
        for column in _NUMERIC_COLUMNS
    ]
    status = (
        F.when(F.isnull("file_no"), "unknown_file")
        .when(F.col("raw_text").isin("", "\r"), "blank")
        .when(F.size("fields") > max_fields, "extra_fields")
        .when(reduce(or_, cast_failures), "bad_number")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    typed_columns = [
        F.when(
            is_valid,
            F.col(f"{column}_number" if column in _NUMERIC_COLUMNS else column),
        ).alias(column)
        for column in PARSED_COLUMNS
    ]
    return (
        lines.withColumns({"fields": fields, "file_no": file_index})
        .withColumns(
            {column: F.get("fields", _place(column)) for column in PARSED_COLUMNS}
        )
        .withColumns(numeric_casts)
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_columns)
    )


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines, routed by ``destination`` to their source table or the quarantine."""

    rows: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame) -> ParsedLines:
        is_valid = F.col("status") == "ok"
        routing_columns = {
            "raw_text": F.when(~is_valid, F.col("raw_text")),
            "destination": F.when(is_valid, F.col("source_file")).otherwise(QUARANTINE),
        }
        return cls(parse_lines(lines).withColumns(routing_columns))

    def stored(self) -> ParsedLines:
        """Materialize the rows by destination to avoid reparsing and enable partition pruning."""
        return ParsedLines(materialize(self.rows, partition_by=["destination"]))

    def table(self, name: str, *extra_columns: str) -> DataFrame:
        """Return one table's valid rows, with any ``extra_columns`` before its schema columns."""
        table_df = self.rows.filter(F.col("destination") == name)
        return table_df.select(*extra_columns, *SOURCE_TABLES[name])

    def refused(self) -> DataFrame:
        """Return the rejected lines, with their raw text and the reason in ``status``."""
        rejected_df = self.rows.filter(F.col("destination") == QUARANTINE)
        return rejected_df.drop("destination", *PARSED_COLUMNS)

    def refusals(self) -> DataFrame:
        """Count rejected lines by source file and reason."""
        return (
            self.refused()
            .groupBy("source_file", "status")
            .agg(F.count("*").alias("n_lines"))
        )
