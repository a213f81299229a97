"""Small scalar helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for SQL, since names derived from data may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def map_values(column: str, mapping: Mapping[object, object]) -> Column:
    """Map a column's values through a small dictionary. Unmapped values become null."""
    source = F.col(column)
    return F.coalesce(*[F.when(source == key, value) for key, value in mapping.items()])


def double_array(columns: Sequence[str]) -> Column:
    """Numeric columns packed into one ``array<double>``, nulls kept."""
    return F.expr(
        f"array({', '.join(f'double({quoted(column)})' for column in columns)})"
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_double(column: str, decimals: int) -> Column:
    """Round a double, skipping Spark's slow decimal rounding for whole numbers (most features)."""
    value = F.col(column)
    return F.when(value == F.rint(value), value).otherwise(F.round(value, decimals))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of floating-point division."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent_text(count: Column, total: Column) -> Column:
    """Format a ratio of counts as a percentage such as ``7.50%``, rounding half up."""
    basis_points = integer_divide(count * 20_000 + total, total * 2)
    return F.format_string(
        "%d.%02d%%", integer_divide(basis_points, 100), basis_points % 100
    )
