"""Class balancing with synthetic minority rows (SMOTE; Chawla et al., 2002).

The input has ``uid``, ``label`` and ``features``, an array without nulls. It is read several
times, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.classes import ClassCounts, class_shares
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshape import union_with_source
from riskloom.operators.skew import HotKeys
from riskloom.sources.folders import materialize

DEFAULT_NEIGHBOURS = 5
SAMPLING_SEED = 1234


def _index_minority_rows(df: DataFrame, label: int) -> DataFrame:
    """Select one class and assign a 1-based ``id`` in uid order, independent of partitioning."""
    minority = df.filter(F.col("label") == label).select(
        "uid", F.col("features").alias("point")
    )
    return materialize(with_row_number(minority, ["uid", "point"], "id"))


def _join_pair_features(
    pairs: DataFrame, minority: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join the ``uid`` and ``point`` of both the base row and its neighbour onto each pair."""
    neighbours = minority.toDF(*[f"neighbour_{column}" for column in minority.columns])
    return hot_keys.join(pairs, neighbours, "neighbour_id").join(minority, "id")


def neighbours_within_class(
    df: DataFrame, label: int, k: int = DEFAULT_NEIGHBOURS, slack: float = 0.0
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours within a class, breaking ties by the lower uid."""
    minority = _index_minority_rows(df, label)
    pairs = materialize(nearest_neighbours(minority, k, slack))
    enriched_pairs = _join_pair_features(
        pairs, minority, HotKeys.find(pairs, "neighbour_id")
    )
    return enriched_pairs.select("uid", "neighbour_no", "neighbour_uid", "distance")


def _random_bits(seed: int, salt: str) -> Column:
    """Derive 64 deterministic pseudorandom bits from the seed, salt and ``sample_no`` alone."""
    return F.xxhash64(F.lit(seed), F.lit(salt), "sample_no")


def _generate_synthetic_rows(
    df: DataFrame, counts: ClassCounts, k: int, seed: int
) -> DataFrame:
    minority = _index_minority_rows(df, counts.minority)
    # Materialize so the planner knows this table is small when a tiny minority class needs a very
    # large number of synthetic rows.
    pairs = materialize(nearest_neighbours(minority, k))
    samples = df.sparkSession.range(1, max(counts) - min(counts) + 1).toDF("sample_no")
    random_draws = samples.withColumns(
        {
            "id": F.pmod(_random_bits(seed, "base"), F.lit(min(counts))) + 1,
            "neighbour_no": F.pmod(
                _random_bits(seed, "neighbour"), F.lit(min(k, min(counts) - 1))
            )
            + 1,
            "gap": F.shiftrightunsigned(_random_bits(seed, "gap"), 11) / 2.0**53,
        }
    )
    sampled_pairs = random_draws.join(pairs, ["id", "neighbour_no"])
    interpolated = F.zip_with(
        "point", "neighbour_point", lambda a, b: a + F.col("gap") * (b - a)
    )
    return _join_pair_features(
        sampled_pairs, minority, HotKeys.find(pairs, "neighbour_id")
    ).select(
        F.lit(counts.minority).alias("label"),
        "sample_no",
        F.col("uid").alias("base_uid"),
        "neighbour_uid",
        "gap",
        interpolated.alias("features"),
    )


def oversample(
    df: DataFrame, k: int = DEFAULT_NEIGHBOURS, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Balance the classes by appending numbered synthetic rows; originals get ``sample_no`` 0.

    A synthetic row has a null uid. It is interpolated a random fraction ``gap`` of the way from a
    minority row, ``base_uid``, to one of its ``k`` nearest minority neighbours, ``neighbour_uid``.
    With fewer than two minority rows nothing is added.
    """
    null_uid = F.lit(None).cast("string")
    originals = df.select(
        "uid",
        "label",
        F.lit(0).cast("bigint").alias("sample_no"),
        null_uid.alias("base_uid"),
        null_uid.alias("neighbour_uid"),
        F.lit(None).cast("double").alias("gap"),
        "features",
    )
    counts = ClassCounts.of(df)
    if min(counts) < 2 or min(counts) == max(counts):
        return originals
    return originals.unionByName(
        _generate_synthetic_rows(df, counts, k, seed), allowMissingColumns=True
    )


def compare_class_shares(oversampled: DataFrame) -> DataFrame:
    """Return the class proportions before and after oversampling."""
    originals = oversampled.filter(F.col("sample_no") == 0)
    return union_with_source(
        {"before": class_shares(originals), "after": class_shares(oversampled)}, "stage"
    )
