"""Jobs that profile the timing, regularity and contacts of user activity.

Window functions run over data pre-aggregated by day, hour or second, so partition size is
bounded by the time range rather than by a user's event volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features.blocks import SOURCE_COLUMNS, build_web_summary
from riskloom.functions.aggregates import partial_sum, safe_sum
from riskloom.functions.clock import (
    SECONDS_PER_DAY,
    event_day,
    extract_hour,
    to_seconds,
)
from riskloom.functions.values import all_not_null, integer_divide
from riskloom.operators.reshape import category_counts, pivot_counts, union_all
from riskloom.operators.skew import HotKeys
from riskloom.operators.summary import SummarySpec, summarise
from riskloom.sources.inputs import InputTables

HOURS = 24
ROLLING_MEASURES = ("visit_cnt", "up_flow", "down_flow")

_ROLLING_SUMS = ("wa_name_count", *(f"wa_{name}_sum" for name in ROLLING_MEASURES))
_VISITS_PER_TASK = 400_000


def call_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise call duration in seconds per user and direction.

    Calls with an invalid time or a negative duration count towards ``calls`` only.
    """
    raw_duration = to_seconds("end_time") - to_seconds("start_time")
    calls_df = (
        InputTables.read(spark, data_dir)
        .log("voice")
        .select("uid", "in_out", raw_duration.alias("raw"))
    )
    calls_df = calls_df.withColumn("duration", F.when(F.col("raw") >= 0, F.col("raw")))
    spec = SummarySpec(
        aggregates={"calls": F.count("*"), "timed_calls": F.count("duration")},
        measures={"duration": "duration"},
    )
    return summarise(calls_df, ["uid", "in_out"], spec)


def _count_call_gaps(call_counts_df: DataFrame) -> DataFrame:
    """Return rows of ``uid``, ``gap`` and frequency ``n`` from call counts per user and second.

    Calls are sorted within each day. Gaps between days come from each day's first and last call.
    """
    call_counts_df = call_counts_df.withColumn(
        "day_no", integer_divide(F.col("second"), SECONDS_PER_DAY)
    )
    day_window = Window.partitionBy("uid", "day_no").orderBy("second")
    intraday_df = call_counts_df.select(
        "uid",
        (F.col("second") - F.lag("second").over(day_window)).alias("gap"),
        F.lit(1).alias("n"),
    )
    day_bounds_df = call_counts_df.groupBy("uid", "day_no").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    interday_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy("uid").orderBy("day_no")
    )
    interday_df = day_bounds_df.select(
        "uid", interday_gap.alias("gap"), F.lit(1).alias("n")
    )
    same_second_df = call_counts_df.filter(F.col("n_rows") > 1).select(
        "uid", F.lit(0).alias("gap"), (F.col("n_rows") - 1).alias("n")
    )
    # Keep the null gap before a user's first day, so that users with one call still get a row.
    return union_all(
        [intraday_df.filter(F.isnotnull("gap")), interday_df, same_second_df]
    )


def call_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the seconds between a user's outgoing calls; short gaps indicate rapid dialling.

    A user's gaps sum to less than 100 days, so they have fewer than 4,200 distinct values.
    This bounds the aggregation state of the exact median and keeps the sum of squares exact.
    """
    outgoing_df = (
        InputTables.read(spark, data_dir).log("voice").filter(F.col("in_out") == 0)
    )
    start_times_df = outgoing_df.select("uid", to_seconds("start_time").alias("second"))
    gaps_df = _count_call_gaps(category_counts(start_times_df, "uid", "second"))

    gap, frequency = F.col("gap"), F.col("n")
    gap_count = F.sum(frequency) - 1
    gap_sum = F.sum(gap * frequency)
    variance_numerator = (
        gap_count.cast("double") * F.sum(gap * gap * frequency) - gap_sum * gap_sum
    )
    return gaps_df.groupBy("uid").agg(
        F.sum(frequency).alias("calls"),
        F.when(
            gap_count > 1, F.sqrt(variance_numerator / gap_count / (gap_count - 1))
        ).alias("gap_std"),
        F.max(gap).alias("gap_max"),
        F.min(gap).alias("gap_min"),
        F.percentile(gap, 0.5, frequency).alias("gap_median"),
        F.try_divide(gap_sum, gap_count).alias("gap_mean"),
        F.coalesce(gap_sum, F.lit(0)).alias("gap_sum"),
    )


def hourly_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's calls and messages by hour of day, and find the peak hour."""
    events_df = InputTables.read(spark, data_dir).contacts("uid", "start_time")
    slot = extract_hour("start_time") + F.when(F.col("log") == "sms", HOURS).otherwise(
        0
    )
    count_cols = [
        f"{event_type}_{hour}"
        for event_type in ("calls", "messages")
        for hour in range(HOURS)
    ]
    pivoted_df = pivot_counts(
        events_df.withColumn("slot", slot), "uid", "slot", dict(enumerate(count_cols))
    )
    call_cols = count_cols[:HOURS]
    message_cols = count_cols[HOURS:]
    hourly_totals = F.expr(
        f"array({', '.join(f'{a} + {b}' for a, b in zip(call_cols, message_cols))})"
    )
    return pivoted_df.select(
        "uid",
        F.array(*call_cols).alias("calls_by_hour"),
        F.array(*message_cols).alias("messages_by_hour"),
        (F.array_position(hourly_totals, F.array_max(hourly_totals)) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def daily_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's active days, longest streak and daily row counts across all logs."""
    logs = InputTables.read(spark, data_dir).logs()
    events_df = union_all(
        df.select("uid", event_day(log).alias("day_no")) for log, df in logs.items()
    )
    daily_counts_df = category_counts(events_df, "uid", "day_no")

    day = F.col("day_no")
    user_window = Window.partitionBy("uid").orderBy("day_no")
    is_consecutive = F.lag(day).over(user_window).eqNullSafe(day - 1)
    streak_length = day - F.max(F.when(~is_consecutive, day)).over(user_window) + 1
    return (
        daily_counts_df.withColumn("streak", streak_length)
        .groupBy("uid")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.max("streak").alias("longest_streak"),
            F.max("n_rows").alias("daily_rows_max"),
            F.avg("n_rows").alias("daily_rows_mean"),
            F.stddev_samp("n_rows").alias("daily_rows_std"),
        )
    )


def _with_distinct_name_deltas(visits_df: DataFrame, span_days: int) -> DataFrame:
    """Expand each visit into +1 and -1 ``change`` rows for a rolling distinct count of names.

    The +1 falls on the visit day, and the -1 when the visit leaves the window or the name is next
    visited, whichever comes first. This avoids replicating a row for every day in its window.
    """
    day = F.col("day_no")
    is_start = F.col("change") == 1
    next_visit_day = F.lead(day).over(Window.partitionBy("uid", "wa_name").orderBy(day))
    intervals_df = visits_df.withColumn(
        "leaves", F.least(day + span_days, next_visit_day)
    )
    return intervals_df.withColumn("change", F.explode(F.lit([1, -1]))).select(
        "uid",
        F.when(is_start, day).otherwise(F.col("leaves")).alias("day_no"),
        "change",
        *[F.when(is_start, F.col(name)).alias(name) for name in _ROLLING_SUMS],
    )


def _compute_rolling_features(visits_df: DataFrame, span_days: int) -> DataFrame:
    grouped_deltas = _with_distinct_name_deltas(visits_df, span_days).groupBy(
        "uid", "day_no"
    )
    daily_df = grouped_deltas.agg(
        (F.max("change") == 1).alias("active"),
        safe_sum("change").alias("change"),
        *[partial_sum(name).alias(name) for name in _ROLLING_SUMS],
    )
    cumulative_window = Window.partitionBy("uid").orderBy("day_no")
    rolling_window = cumulative_window.rangeBetween(1 - span_days, 0)
    rolling_df = daily_df.select(
        "uid",
        "day_no",
        "active",
        F.sum("change").over(cumulative_window).alias("wa_name_unique_count"),
        *[
            F.sum(name).over(rolling_window).try_cast("bigint").alias(name)
            for name in _ROLLING_SUMS
        ],
    )
    return rolling_df.filter("active").drop("active")


def rolling_web_features(
    spark: SparkSession, data_dir: str, span_days: int = 7
) -> DataFrame:
    """Build web features over the last ``span_days`` calendar days for each user and active day.

    Non-hot keys are shuffled once, with a partition count that scales with the input to bound
    per-task memory. Hot keys are pre-aggregated by name and day across multiple tasks.
    """
    web_df = InputTables.read(spark, data_dir).log("wa")
    measures = [F.isnotnull("wa_name").cast("int"), *map(F.col, ROLLING_MEASURES)]
    visits_df = web_df.withColumns(
        {"day_no": event_day("wa"), **dict(zip(_ROLLING_SUMS, measures))}
    )
    keys = ["uid", "wa_name", "day_no"]
    visits_df = visits_df.filter(all_not_null("uid", "day_no")).select(
        *keys, *_ROLLING_SUMS
    )

    row_count = web_df.count()
    num_partitions = max(
        math.ceil(row_count / _VISITS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    if not (
        hot_keys := HotKeys.find(web_df.filter(all_not_null("uid")), "uid", row_count)
    ):
        return _compute_rolling_features(
            visits_df.repartition(num_partitions, "uid"), span_days
        )
    non_hot_df, hot_df = hot_keys.split(visits_df, "uid")
    hot_df = hot_df.groupBy(*keys).agg(
        *[partial_sum(name).alias(name) for name in _ROLLING_SUMS]
    )
    return _compute_rolling_features(
        non_hot_df.repartition(num_partitions, "uid"), span_days
    ).unionByName(_compute_rolling_features(hot_df, span_days))


def web_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute web features per user and traffic type: site, app or unknown."""
    visits_df = (
        InputTables.read(spark, data_dir)
        .log("wa")
        .select(*SOURCE_COLUMNS["wa"], "wa_type")
    )
    return summarise(visits_df, ["uid", "wa_type"], build_web_summary())


def contact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the call/SMS overlap, reciprocity and concentration of each user's contacts.

    A large number of outgoing-only contacts is typical of bulk dialling.
    """
    events_df = InputTables.read(spark, data_dir).contacts("uid", "opp_num", "in_out")
    contacts_df = (
        events_df.filter(all_not_null("uid", "opp_num"))
        .groupBy("uid", "opp_num")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(F.col("log") == "voice").alias("called"),
            F.bool_or(F.col("log") == "sms").alias("texted"),
            F.bool_or(F.col("in_out").eqNullSafe(0)).alias("outgoing"),
            F.bool_or(F.col("in_out").eqNullSafe(1)).alias("incoming"),
        )
    )
    has_outgoing = F.col("outgoing")
    has_incoming = F.col("incoming")
    return contacts_df.groupBy("uid").agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("called") & F.col("texted")).alias("both_logs"),
        F.count_if(has_outgoing & has_incoming).alias("two_way"),
        F.count_if(has_outgoing & ~has_incoming).alias("outgoing_only"),
        (F.max("n_rows") / F.sum("n_rows")).alias("top_contact_share"),
    )
