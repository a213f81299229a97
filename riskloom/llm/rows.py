"""Row key and struct packing helpers that work with any schema and do not rely on input ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import quoted
from riskloom.operators.skew import skew_join

ROW = "row"
ROW_KEY = "row_key"


def hash128(*columns: Column) -> Column:
    """Hash columns into a 128-bit key with negligible collision risk at realistic row counts."""
    # Spark's hash skips nulls, so add null flags to distinguish (null, x) from (x, null).
    parts = [part for column in columns for part in (column.isNull(), column)]
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *parts)), 16, "0") for salt in (0, 1)
    ]
    return F.unhex(F.concat(*hex_hashes))


def row_key(df: DataFrame) -> Column:
    """Hash all columns into a key shared only by exact duplicate rows."""
    return hash128(*[F.col(quoted(name)).cast("string") for name in df.columns]).alias(
        ROW_KEY
    )


def pack_row(df: DataFrame, *derived_cols: Column | str) -> DataFrame:
    """Nest the input columns in the ``row`` struct to avoid name clashes with derived columns."""
    return df.select(F.struct("*").alias(ROW), *derived_cols)


def unpack_row(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and append ``results``, replacing columns with the same name."""
    columns = {
        name.lower(): F.col(ROW)[name].alias(name)
        for name in _get_input_column_names(packed_df)
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in (results or {}).items()}
    )
    return packed_df.select(*columns.values())


def _get_input_column_names(packed_df: DataFrame) -> list[str]:
    return packed_df.schema[ROW].dataType.names


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Spark may inline a regular column's expression at each reference, even inside a lambda that
    runs for every array element. Wrapping the expression in a generator prevents inlining.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def fetch_rows_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join the materialized ``keys_df`` to ``df`` on ``row_key``, adding each match as ``row``.

    Input rows are deduplicated before their only shuffle.
    """
    deduplicated_df = pack_row(df, row_key(df)).dropDuplicates([ROW_KEY])
    return skew_join(keys_df, deduplicated_df, ROW_KEY)


def storage_order(df: DataFrame) -> list[Column]:
    """Return ``shard`` (Parquet part number) and ``shard_row`` (row index within that part).

    Spark reads part files in arbitrary order, so these are needed to recover a table's sort order.
    Falls back to partition ids and monotonically increasing ids if ``df`` is not read directly
    from Parquet.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        part_number = F.regexp_extract(
            metadata["file_name"], r"^part-([0-9]+)", 1
        ).try_cast("int")
        order_cols = [
            part_number.alias("shard"),
            metadata["row_index"].alias("shard_row"),
        ]
        df.select(*order_cols)
        return order_cols
    except AnalysisException:
        fallback_cols = F.spark_partition_id(), F.monotonically_increasing_id()
        return [fallback_cols[0].alias("shard"), fallback_cols[1].alias("shard_row")]
