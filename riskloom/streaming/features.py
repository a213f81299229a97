"""Per-user features updated incrementally from log streams.

Spark manages all state: running aggregates with partial aggregation before the shuffle, and one
state row per distinct value for exact distinct counts. The cost of a micro-batch scales with its
row count rather than with a user's history, and only changed rows are upserted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.catalog import STANDARD_CATALOG, Catalog, Feature, explode_codes
from riskloom.functions.aggregates import mergeable_statistics, alias_with_prefix
from riskloom.functions.clock import event_day
from riskloom.functions.values import all_not_null
from riskloom.operators.reshape import union_with_source
from riskloom.sources.batch_tables import UpsertTable
from riskloom.sources.folders import Folder
from riskloom.sources.schemas import WEB_MEASURES
from riskloom.streaming.runtime import StreamSink, deduplicate_stream


@dataclass(frozen=True)
class LiveTable:
    """A named table that materializes a streaming aggregation."""

    name: str
    keys: Sequence[str]

    def follow(self, agg_df: DataFrame, sink: StreamSink) -> StreamingQuery:
        """Start a query that upserts the changed rows of ``agg_df`` in each micro-batch."""
        table = UpsertTable(sink.folder / self.name, self.keys)
        return sink.start(
            agg_df,
            "update",
            lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
        )

    def read(self, folder: Folder) -> DataFrame:
        return UpsertTable(folder / self.name, self.keys).read().drop("changed_in")


CALL_COUNTERS = LiveTable("call_counters", ["uid", "counter", "code"])
WEB_PROFILE = LiveTable("web_profile", ["uid"])
DAILY_ACTIVITY = LiveTable("daily_activity", ["uid", "day_no"])


def call_counters(calls: DataFrame) -> DataFrame:
    """Aggregate call features into one ``value`` per ``uid``, ``counter`` and ``code``.

    The long format handles previously unseen codes without a schema or state migration.
    """
    calls = calls.filter(F.isnotnull("uid"))
    contact_columns = [
        F.col(name).alias(f"voice_{name}_unique_count")
        for name in ("opp_num", "opp_head")
    ]
    distinct_contacts = deduplicate_stream(
        calls.unpivot("uid", contact_columns, "counter", "party")
    ).drop("party")
    calls_with_number = calls.filter(F.isnotnull("opp_num")).select(
        "uid", F.lit("voice_opp_num_count").alias("counter")
    )
    codes = explode_codes({"voice": calls}).withColumnRenamed("block", "counter")
    increments = codes.unionByName(
        distinct_contacts.unionByName(calls_with_number), allowMissingColumns=True
    )
    return increments.groupBy(*CALL_COUNTERS.keys).agg(F.count("*").alias("value"))


def pivot_call_counters(
    counters: DataFrame, catalog: Catalog = STANDARD_CATALOG
) -> DataFrame:
    """Pivot stored call counters into the catalog's feature columns."""
    counter = F.col("counter")
    code = F.col("code")
    value = F.col("value")

    def build_feature_expr(feature: Feature) -> Column:
        if feature.block is None:
            return F.when(counter == feature.name, value).otherwise(0)
        return F.when(
            counter == feature.block, F.when(code == feature.code, value).otherwise(0)
        )

    agg_exprs = [
        F.sum(build_feature_expr(feature)).alias(feature.name)
        for feature in catalog.features(["voice"])
    ]
    return counters.groupBy("uid").agg(*agg_exprs)


def web_profile(visits: DataFrame) -> DataFrame:
    """Compute each user's row count and running statistics for every web measure."""
    statistics = [
        statistic
        for measure in WEB_MEASURES
        for statistic in alias_with_prefix(
            f"wa_{measure}", mergeable_statistics(measure)
        )
    ]
    by_user = visits.filter(F.isnotnull("uid")).groupBy(*WEB_PROFILE.keys)
    return by_user.agg(F.count("*").alias("n_rows"), *statistics)


def daily_activity(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Count calls, messages and distinct contacts per user and event day, including late rows."""
    keys = list(DAILY_ACTIVITY.keys)
    events_by_kind = {
        kind: events.select("uid", event_day(log).alias("day_no"), "opp_num")
        for kind, log, events in (
            ("calls", "voice", calls),
            ("messages", "sms", messages),
        )
    }
    events = union_with_source(events_by_kind, "kind").filter(all_not_null(*keys))
    distinct_contacts = deduplicate_stream(
        events.drop("kind").filter(F.isnotnull("opp_num"))
    )
    increments = events.unionByName(
        distinct_contacts.withColumn("kind", F.lit("contacts"))
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in (*events_by_kind, "contacts")
    ]
    return increments.groupBy(*keys).agg(*counts)
