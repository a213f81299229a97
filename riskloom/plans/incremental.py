"""Resumable jobs that upsert or backfill stored features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.store import WebFeatureStore
from riskloom.functions.aggregates import median_of_sorted, partial_sum
from riskloom.functions.clock import event_day
from riskloom.functions.values import all_not_null
from riskloom.operators.reshape import union_with_source, union_all
from riskloom.operators.skew import HotKeys
from riskloom.operators.summary import exact_medians
from riskloom.session import map_concurrently
from riskloom.sources.folders import materialize, output_folder
from riskloom.sources.inputs import InputTables, read_table
from riskloom.sources.schemas import LOGS

WEEK = 7

# Completion marker, written last to each cut-off partition. Holds the snapshot's input row count.
_COVERED = "_log_rows.json"

# Maps each log to its counterparty column and the name prefix of its two count features.
_PARTIES = {
    "voice": ("opp_num", "voice_opp_num"),
    "sms": ("opp_num", "sms_opp_num"),
    "wa": ("wa_name", "wa_name"),
}
_COUNTS = {
    f"{prefix}_{count}": (log, count)
    for log, (_, prefix) in _PARTIES.items()
    for count in ("unique_count", "count")
}
_SNAPSHOT_KEYS = ["uid", "cutoff_day"]
_SNAPSHOT_COLUMNS = [
    "cutoff_day",
    "uid",
    *_COUNTS,
    "wa_down_flow_median",
    "wa_down_flow_sum",
]


def upsert_web_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_name: str = "wa_test",
) -> DataFrame:
    """Upsert the test web log into a stored feature table, updating only the affected users.

    A new table is initialised from the train web log. ``delivery_name`` is the idempotency key, so
    a batch submitted twice is applied once. Returns the updated table.
    """
    store = WebFeatureStore(output_folder(spark, output_dir) / "web_features")
    if not store.deliveries():
        store.merge("wa_train", read_table(spark, data_dir, "wa_train"))
    store.merge(delivery_name, read_table(spark, data_dir, "wa_test"))
    return store.read()


def week_end() -> Column:
    """Return the first weekly cut-off on or after ``day_no``."""
    return (F.greatest(F.ceil(F.col("day_no") / WEEK), F.lit(1)) * WEEK).cast("int")


def _read_log_with_week_end(delivery: InputTables, log: str) -> DataFrame:
    """Read log rows with a non-null user and day, adding the first cut-off that includes each."""
    down_flow = F.col("down_flow") if log == "wa" else F.lit(None).cast("bigint")
    events_df = (
        delivery.log(log)
        .withColumn("day_no", event_day(log))
        .filter(all_not_null("uid", "day_no"))
    )
    return events_df.select(
        "uid",
        week_end().alias("week_end"),
        F.col(_PARTIES[log][0]).alias("party"),
        down_flow.alias("flow"),
    )


def _expand_to_cutoffs(df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``cutoff_day`` on or after its ``week_end``."""
    exploded_df = df.withColumn(
        "cutoff_day", F.explode(F.lit(list(cutoffs)).cast("array<int>"))
    )
    return exploded_df.filter(F.col("week_end") <= F.col("cutoff_day"))


def _compute_cumulative_totals(
    events_df: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute cumulative counts and download traffic at each cut-off from weekly aggregates.

    A counterparty counts as new only in the week it is first seen, so distinct counts are additive.
    """
    first_seen_df = events_df.groupBy("uid", "log", "party").agg(
        F.min("week_end").alias("week_end")
    )
    first_seen_df = first_seen_df.drop("party").withColumn("debut", F.lit(True))
    weekly_df = (
        events_df.unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy("uid", "log", "week_end")
        .agg(
            F.count("debut").alias("unique_count"),
            F.count("party").alias("count"),
            partial_sum("flow").alias("flow"),
        )
    )

    def sum_for_log(log: str, column: str) -> Column:
        return F.sum(F.when(F.col("log") == log, F.col(column))).try_cast("bigint")

    counts = [sum_for_log(*source).alias(name) for name, source in _COUNTS.items()]
    # A user has at most 15 weeks per log here. Repartition first to avoid shuffling exploded rows.
    grouped = _expand_to_cutoffs(weekly_df.repartition("uid"), cutoffs).groupBy(
        *_SNAPSHOT_KEYS
    )
    return grouped.agg(*counts, sum_for_log("wa", "flow").alias("wa_down_flow_sum"))


def _compute_cumulative_medians(
    visits_df: DataFrame, cutoffs: Sequence[int], hot: HotKeys
) -> DataFrame:
    """Compute the exact traffic median per cut-off, sorting each non-hot key's values only once."""
    traffic_df = visits_df.filter(all_not_null("flow")).select(
        "uid", "week_end", "flow"
    )
    non_hot_df, hot_df = hot.split(traffic_df, "uid")
    sorted_visits = F.sort_array(F.collect_list(F.struct("flow", "week_end")))
    user_visits_df = (
        non_hot_df.repartition("uid")
        .groupBy("uid")
        .agg(sorted_visits.alias("visits"), F.min("week_end").alias("week_end"))
    )
    visits_to_cutoff = F.filter(
        "visits", lambda visit: visit["week_end"] <= F.col("cutoff_day")
    )
    medians_df = (
        _expand_to_cutoffs(user_visits_df, cutoffs)
        .withColumn("flows", visits_to_cutoff["flow"])
        .select(
            *_SNAPSHOT_KEYS,
            median_of_sorted(F.col("flows")).alias("wa_down_flow_median"),
        )
    )
    if not hot:
        return medians_df
    exploded_hot_df = _expand_to_cutoffs(hot_df, cutoffs)
    return medians_df.unionByName(
        exact_medians(exploded_hot_df, _SNAPSHOT_KEYS, {"wa_down_flow": "flow"})
    )


def _snapshots(
    logs: Mapping[str, DataFrame], cutoffs: Sequence[int], hot: HotKeys
) -> DataFrame:
    """Compute every user's features as of each cut-off, sharing log scans across cut-offs."""
    totals_df = _compute_cumulative_totals(union_with_source(logs, "log"), cutoffs)
    return totals_df.join(
        _compute_cumulative_medians(logs["wa"], cutoffs, hot), _SNAPSHOT_KEYS, "left"
    )


def backfill_weekly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill end-of-week snapshots of each user's features for point-in-time training.

    Later data never leaks into an earlier snapshot. Each cut-off has its own partition, and a
    restart skips completed ones. A partition is recomputed if rows up to its cut-off have been
    added since it was written, as happens with an incomplete week or late-arriving data.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir) / "weekly_features"
    logs = {log: _read_log_with_week_end(inputs, log) for log in LOGS}
    weekly_counts = dict(union_all(logs.values()).groupBy("week_end").count().collect())
    if not weekly_counts:
        return _snapshots(logs, [], HotKeys()).select(*_SNAPSHOT_COLUMNS)

    partitions = {
        cutoff: f"cutoff_day={cutoff}"
        for cutoff in range(WEEK, max(weekly_counts) + 1, WEEK)
    }
    cumulative_counts = dict(
        zip(
            partitions,
            accumulate(weekly_counts.get(cutoff, 0) for cutoff in partitions),
        )
    )
    processed_counts = {
        cutoff: (folder / name).finished_json(_COVERED)
        for cutoff, name in partitions.items()
    }
    if pending_cutoffs := [
        cutoff
        for cutoff in partitions
        if processed_counts[cutoff] != cumulative_counts[cutoff]
    ]:
        hot_keys = HotKeys.find(inputs.log("wa"), "uid")
        snapshots_df = materialize(
            _snapshots(logs, pending_cutoffs, hot_keys), partition_by=["cutoff_day"]
        )

        def write_partition(cutoff: int) -> None:
            partition_df = snapshots_df.filter(F.col("cutoff_day") == cutoff)
            folder.write(partitions[cutoff], partition_df.drop("cutoff_day"))
            (folder / partitions[cutoff]).write_json(
                _COVERED, cumulative_counts[cutoff]
            )

        map_concurrently(spark, write_partition, pending_cutoffs)
    return folder.read_partitions(partitions.values()).select(*_SNAPSHOT_COLUMNS)
