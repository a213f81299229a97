"""Imputation and encoding of missing feature values, which Spark's tree models do not support."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import quoted
from riskloom.operators.reshape import unpivot_features

# Features derive from 64-bit integers, so these sentinels are outside the range of any feature.
LOW_FILL = -1e30
HIGH_FILL = 1e30

# These 24-bit digits cover 64-bit integers and 14 decimal places, and can be summed over 5e11
# rows without overflow.
_RADIX = 2.0**24
_PLACE_VALUES = [_RADIX**power for power in range(-2, 3)]


def feature_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the mean of each feature in input order, omitting features with no non-null values.

    The low bits of a floating-point sum depend on the partitioning, which is enough to change
    neighbour tie-breaking and therefore the synthetic rows. To stay deterministic, values are
    split into fixed-point digits that are summed as integers.
    """
    long_df = unpivot_features(df, [], features).filter(F.isnotnull("value"))
    digit_sums = [
        F.sum((F.col("value") / unit % _RADIX).cast("bigint")) for unit in _PLACE_VALUES
    ]
    totals = long_df.groupBy("position").agg(F.count("*"), *digit_sums).collect()
    return {
        features[position - 1]: math.fsum(map(mul, sums, _PLACE_VALUES)) / count
        for position, count, *sums in sorted(totals)
    }


def _build_fill_sql(feature: str, fill_value: float | None) -> str:
    cast_sql = f"double({quoted(feature)})"
    return (
        cast_sql
        if fill_value is None
        else f"coalesce({cast_sql}, {float(fill_value)!r}D)"
    )


def fill_missing(
    df: DataFrame, features: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast features to double and fill nulls; features without a fill value keep their nulls."""
    fill_exprs = {
        name: f"{_build_fill_sql(name, fill_values.get(name))} AS {quoted(name)}"
        for name in features
    }
    return df.selectExpr(*[fill_exprs.get(name, quoted(name)) for name in df.columns])


def missing_cells(features: Sequence[str]) -> Column:
    """Count how many of the given features are null in each row."""
    null_checks = ", ".join(f"{quoted(feature)} IS NULL" for feature in features)
    return F.size(
        F.array_remove(F.expr(f"array({null_checks})").cast("array<boolean>"), False)
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Ordered model inputs, each a feature name paired with its fill value for nulls."""

    inputs: Sequence[tuple[str, float]]

    @classmethod
    def constant(cls, features: Sequence[str], fill_value: float) -> FeatureEncoding:
        return cls([(feature, fill_value) for feature in features])

    @classmethod
    def two_sided(cls, features: Sequence[str]) -> FeatureEncoding:
        """Encode each feature losslessly as two copies, filled with the low and high sentinels.

        A tree split can then send missing values to either side by choosing a copy. This is
        missingness incorporated in attributes (MIA; Twala, Jones and Hand, 2008).
        """
        return cls(
            [
                (feature, fill_value)
                for fill_value in (LOW_FILL, HIGH_FILL)
                for feature in features
            ]
        )

    @classmethod
    def mean_filled(cls, df: DataFrame, features: Sequence[str]) -> FeatureEncoding:
        """Impute each feature with its mean in ``df``, or with 0 if it has no non-null values."""
        means = feature_means(df, features)
        return cls([(feature, means.get(feature, 0.0)) for feature in features])

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(feature for feature, _ in self.inputs))

    def array(self) -> Column:
        """The inputs of a row as an ``array<double>`` without nulls."""
        return F.expr(
            f"array({', '.join(_build_fill_sql(*pair) for pair in self.inputs)})"
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Select ``uid``, ``label`` and the encoded inputs as ``features``."""
        return df.select("uid", "label", self.array().alias("features"))
