"""Exact per-key summaries: distinct counts and six statistics, including the median."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import (
    median_of_sorted,
    mergeable_statistics,
    alias_with_prefix,
    statistic_names,
    std_of_sorted,
    unique_count,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import join_null_safe, unpivot_features
from riskloom.operators.skew import HotKeys
from riskloom.sources.folders import materialize


@dataclass(frozen=True)
class SummarySpec:
    """Aggregations to compute per key. Output columns follow the order of these fields.

    Attributes:
        distinct: output name -> column to count distinct values of; null counts as one value.
        aggregates: output name -> any aggregate with a fixed-size state.
        measures: prefix -> numeric column to compute the six statistics for.
    """

    distinct: Mapping[str, str] = field(default_factory=dict)
    aggregates: Mapping[str, Column] = field(default_factory=dict)
    measures: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        stat_columns = [
            name for prefix in self.measures for name in statistic_names(prefix)
        ]
        return [*self.distinct, *self.aggregates, *stat_columns]


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    spec: SummarySpec,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Aggregate to one row per key combination, dropping rows whose first key is null.

    Non-hot keys need a single shuffle. Hot values of the first key, detected here unless provided,
    use partial aggregation so that no task processes all rows of a key. That takes several
    passes, so their rows are materialized first: pass only the required columns.
    """
    partition_key = keys[0]
    df = df.filter(F.isnotnull(partition_key))
    hot_keys = HotKeys.find(df, partition_key) if hot_keys is None else hot_keys
    if not hot_keys:
        return _summarise_small_keys(df, keys, spec)
    non_hot_df, hot_df = hot_keys.split(df, partition_key)
    return _summarise_small_keys(non_hot_df, keys, spec).unionByName(
        _summarise_with_partial_aggregates(materialize(hot_df), keys, spec)
    )


def summarise_at_cutoffs(
    df: DataFrame,
    key: str,
    spec: SummarySpec,
    cutoffs: Sequence[int],
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute the ``summarise`` result per cutoff, over rows with ``day_no <= cutoff_day``.

    Rows of non-hot keys are shuffled and collected once, regardless of the number of cutoffs.
    """
    df = df.filter(F.isnotnull(key))
    cutoff_days = F.lit(list(cutoffs)).cast("array<int>")
    if not hot_keys:
        return _summarise_small_keys_at_cutoffs(df, key, spec, cutoff_days)
    non_hot_df, hot_df = hot_keys.split(df, key)
    exploded_df = materialize(hot_df).withColumn("cutoff_day", F.explode(cutoff_days))
    as_of_df = exploded_df.filter(F.col("day_no") <= F.col("cutoff_day"))
    return _summarise_small_keys_at_cutoffs(
        non_hot_df, key, spec, cutoff_days
    ).unionByName(
        _summarise_with_partial_aggregates(as_of_df, [key, "cutoff_day"], spec)
    )


def _summarise_small_keys_at_cutoffs(
    df: DataFrame, key: str, spec: SummarySpec, cutoff_days: Column
) -> DataFrame:
    """Summarise non-hot keys as of each cutoff day by collecting their rows into arrays."""
    history = F.collect_list(F.struct(*df.drop(key).columns)).alias("_history")
    history_df = df.repartition(key).groupBy(key).agg(history)

    def build_snapshot(cutoff_day: Column) -> Column:
        as_of_rows = F.filter("_history", lambda row: row["day_no"] <= cutoff_day)
        return F.struct(cutoff_day.alias("cutoff_day"), as_of_rows.alias("_known"))

    snapshots_df = history_df.select(
        key, F.inline(F.transform(cutoff_days, build_snapshot))
    )
    as_of_rows = F.col("_known")
    array_stats = {
        name: F.size(F.array_distinct(as_of_rows[column])).cast("bigint")
        for name, column in spec.distinct.items()
    }
    aggregates = [column.alias(name) for name, column in spec.aggregates.items()]
    sorted_arrays, means = {}, {}
    for prefix, column in spec.measures.items():
        mergeable_stats = mergeable_statistics(column)
        del mergeable_stats["std"]
        aggregates += alias_with_prefix(prefix, mergeable_stats)
        values_col = f"_{prefix}_values"
        mean_col = f"_{prefix}_mean"
        sorted_arrays[values_col] = F.sort_array(F.array_compact(as_of_rows[column]))
        total = F.aggregate(values_col, F.lit(0.0), lambda acc, x: acc + x)
        means[mean_col] = F.try_divide(total, F.size(values_col))
        array_stats[f"{prefix}_std"] = std_of_sorted(F.col(values_col), F.col(mean_col))
        array_stats[f"{prefix}_median"] = median_of_sorted(F.col(values_col))

    # Keep arrays out of the aggregation so that Spark does not have to sort the exploded rows.
    stats_df = (
        snapshots_df.withColumns(sorted_arrays)
        .withColumns(means)
        .withColumns(array_stats)
    )
    exploded_df = stats_df.select(key, "cutoff_day", *array_stats, F.inline(as_of_rows))
    aggregates += [F.first(name).alias(name) for name in array_stats]
    aggregated_df = exploded_df.groupBy(key, "cutoff_day").agg(*aggregates)
    return aggregated_df.select(key, "cutoff_day", *spec.columns)


def _summarise_small_keys(
    df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Summarise non-hot keys by collecting their values into arrays.

    Logs are stored in arrival order, so a map task sees few rows per non-hot key and partial
    aggregates would be larger than their input. The raw rows are shuffled instead.
    """
    aggregates = [column.alias(name) for name, column in spec.aggregates.items()]
    for name, column in spec.distinct.items():
        has_null = (F.count(column) < F.count("*")).cast("bigint")
        aggregates.append((F.size(F.collect_set(column)) + has_null).alias(name))

    array_stats = {}
    for prefix, column in spec.measures.items():
        mergeable_stats = mergeable_statistics(column)
        del mergeable_stats["std"]
        aggregates += alias_with_prefix(
            prefix, {**mergeable_stats, "values": F.sort_array(F.collect_list(column))}
        )
        sorted_values = F.col(f"{prefix}_values")
        array_stats[f"{prefix}_std"] = std_of_sorted(
            sorted_values, F.col(f"{prefix}_mean")
        )
        array_stats[f"{prefix}_median"] = median_of_sorted(sorted_values)

    aggregated_df = df.repartition(keys[0]).groupBy(*keys).agg(*aggregates)
    return aggregated_df.withColumns(array_stats).select(*keys, *spec.columns)


def _summarise_with_partial_aggregates(
    df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Summarise keys of any size using partial aggregation."""
    aggregates = [column.alias(name) for name, column in spec.aggregates.items()]
    for prefix, column in spec.measures.items():
        aggregates += alias_with_prefix(prefix, mergeable_statistics(column))
    result_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *aggregates)

    # Compute distinct counts separately to avoid holding all other aggregates per distinct value.
    if spec.distinct:
        distinct_counts = [
            unique_count(column).alias(name) for name, column in spec.distinct.items()
        ]
        result_df = join_null_safe(
            result_df, df.groupBy(*keys).agg(*distinct_counts), keys
        )
    if spec.measures:
        result_df = join_null_safe(
            result_df, exact_medians(df, keys, spec.measures), keys, "left"
        )
    return result_df.select(*keys, *spec.columns)


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute ``PREFIX_median`` for each key with a non-null value, without collecting values.

    Builds a histogram, then averages the values that have at most half of the rows on either
    side. That condition selects either the single middle value or the middle pair.
    """
    unpivoted_df = unpivot_features(df, keys, list(measures.values())).filter(
        F.isnotnull("value")
    )
    histogram_df = unpivoted_df.groupBy(*keys, "position", "value").agg(
        F.count("*").alias("n")
    )
    cumulative_df = with_running_totals(
        histogram_df, ["value"], ["n"], by=[*keys, "position"]
    )
    count_below = F.col("n_so_far") - F.col("n")
    count_above = F.col("n_total") - F.col("n_so_far")
    middle_df = cumulative_df.filter(
        2 * F.greatest(count_below, count_above) <= F.col("n_total")
    )
    medians = [
        F.avg(F.when(F.col("position") == position, F.col("value"))).alias(
            f"{prefix}_median"
        )
        for position, prefix in enumerate(measures, start=1)
    ]
    return middle_df.groupBy(*keys).agg(*medians)
