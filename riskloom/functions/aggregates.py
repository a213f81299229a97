"""Aggregate expressions for building features, and their null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistics computed for each measure, in feature column order.
STATISTICS = ("std", "max", "min", "median", "mean", "sum")
FRACTIONAL_STATISTICS = ("std", "median", "mean")


def statistic_names(prefix: str) -> list[str]:
    return [f"{prefix}_{statistic}" for statistic in STATISTICS]


def alias_with_prefix(prefix: str, columns: Mapping[object, Column]) -> list[Column]:
    """Alias each expression as ``PREFIX_KEY``."""
    return [column.alias(f"{prefix}_{key}") for key, column in columns.items()]


def unique_count(column: str) -> Column:
    """Count distinct values exactly, including null, since a withheld number is still a contact."""
    return F.count_distinct(F.struct(column))


def safe_sum(column: str) -> Column:
    """Sum a column, returning 0 if it has no values and null instead of a 64-bit overflow error."""
    return F.when(F.count(column) > 0, F.try_sum(column)).otherwise(0)


def partial_sum(column: str) -> Column:
    """Compute a partial sum as a decimal to avoid overflow. Only the final sum needs narrowing."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(38, 0)")), F.lit(0))


def code_counts(column: str, codes: Iterable[int]) -> dict[int, Column]:
    """Count rows per code: 0 for an absent code, or null if all of the group's codes are null."""
    source = F.col(column)
    has_any_code = F.count(column) > 0
    return {code: F.when(has_any_code, F.count_if(source == code)) for code in codes}


def mergeable_statistics(column: str) -> dict[str, Column]:
    """Return the statistics that need only fixed-size state per group (all except the median)."""
    return {
        "std": F.stddev_samp(column),
        "max": F.max(column),
        "min": F.min(column),
        "mean": F.avg(column),
        "sum": safe_sum(column),
    }


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle pair if needed; null if empty."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def std_of_sorted(values: Column, mean: Column) -> Column:
    """The sample deviation of a sorted array; null below two values.

    Adding up in sorted order gives the same bits however the rows arrived, so users with equal
    activity fall on the same side of every tree split.
    """
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.when(F.size(values) > 1, F.sqrt(sum_of_squares / (F.size(values) - 1)))
