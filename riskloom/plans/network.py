"""Network analysis jobs: shared sites, shared phone numbers and risk propagation between users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.values import all_not_null
from riskloom.operators.graph import find_connected_components, propagate_labels
from riskloom.operators.skew import HotKeys, skew_join
from riskloom.operators.summary import SummarySpec, summarise
from riskloom.sources.folders import materialize
from riskloom.sources.inputs import InputTables

MOBILE_NUMBER_LENGTH = 11


def _user_label_aggregates() -> list[Column]:
    """Return user count and risky share aggregates. Expects one row per user, with ``known_label``."""
    labelled_count = F.count("known_label")
    risky_count = F.count_if(F.col("known_label") == 1)
    return [
        F.count("uid").alias("users"),
        labelled_count.alias("labelled_users"),
        risky_count.alias("risky_users"),
        F.try_divide(risky_count, labelled_count).alias("risky_share"),
    ]


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site or app: visitor counts, traffic and the share of visitors labelled risky."""
    inputs = InputTables.read(spark, data_dir)
    visits = inputs.log("wa").filter(F.isnotnull("wa_name"))
    visitors = visits.groupBy("wa_name", "uid").agg(F.count("*").alias("n_rows"))
    labelled_df = HotKeys.find(visits, "uid").join(
        visitors, inputs.known_labels(), "uid", "left"
    )
    visitor_stats = labelled_df.groupBy("wa_name").agg(
        F.sum("n_rows").alias("n_rows"), *_user_label_aggregates()
    )
    downloads = visits.select("wa_name", "down_flow")
    traffic_stats = summarise(
        downloads, ["wa_name"], SummarySpec(measures={"down_flow": "down_flow"})
    )
    return visitor_stats.join(traffic_stats, "wa_name")


def number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each counterparty number: calls, messages, user counts and share of risky users."""
    inputs = InputTables.read(spark, data_dir)
    contacts = inputs.contacts("uid", "opp_num").filter(F.isnotnull("opp_num"))
    pair_counts = contacts.groupBy("opp_num", "uid").agg(
        F.count_if(F.col("log") == "voice").alias("calls"),
        F.count_if(F.col("log") == "sms").alias("messages"),
    )
    labelled_df = HotKeys.find(contacts, "uid").join(
        pair_counts, inputs.known_labels(), "uid", "left"
    )
    return labelled_df.groupBy("opp_num").agg(
        F.sum("calls").alias("calls"),
        F.sum("messages").alias("messages"),
        *_user_label_aggregates(),
    )


def _build_mobile_edges(delivery: InputTables) -> DataFrame:
    """Return distinct user-contact edges for mobile numbers only; service numbers would link nearly everyone."""
    contacts = delivery.contacts("uid", "opp_num", "opp_len")
    mobile_df = contacts.filter(
        all_not_null("uid", "opp_num") & (F.col("opp_len") == MOBILE_NUMBER_LENGTH)
    )
    return materialize(
        mobile_df.select("uid", F.col("opp_num").alias("contact")).distinct()
    )


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected through shared mobile contacts, and count each group's risky users.

    Each group is a connected component, identified by its lowest uid.
    """
    inputs = InputTables.read(spark, data_dir)
    members = materialize(find_connected_components(_build_mobile_edges(inputs)))
    labelled_df = members.join(inputs.known_labels(), "uid", "left")
    group_stats = labelled_df.groupBy("group").agg(
        F.min("uid").alias("group_uid"),
        F.count("*").alias("group_users"),
        F.count_if(F.col("known_label") == 1).alias("risky_users"),
    )
    return skew_join(members, group_stats, "group").drop("group")


def contact_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's exposure to risky users through shared mobile contacts.

    ``labelled_ties`` and ``risky_ties`` count the edges from other labelled and other risky users
    to the user's contacts. ``risky_contacts`` counts the contacts shared with at least one other
    risky user. A user's own label is always excluded from that user's counts.
    """
    inputs = InputTables.read(spark, data_dir)
    edges = _build_mobile_edges(inputs)
    indicators = {
        "labelled": F.isnotnull("known_label").cast("int"),
        "risky": F.coalesce("known_label", F.lit(0)),
    }
    labelled_df = materialize(skew_join(edges, inputs.known_labels(), "uid", "left"))
    contact_totals = labelled_df.groupBy("contact").agg(
        *[F.sum(indicators[name]).alias(name) for name in indicators]
    )
    neighbour_counts = {name: F.col(name) - indicators[name] for name in indicators}
    return (
        skew_join(labelled_df, contact_totals, "contact")
        .groupBy("uid")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(neighbour_counts["risky"] > 0).alias("risky_contacts"),
            F.sum(neighbour_counts["labelled"]).alias("labelled_ties"),
            F.sum(neighbour_counts["risky"]).alias("risky_ties"),
        )
        .withColumn("risky_share", F.try_divide("risky_ties", "labelled_ties"))
    )


def risk_propagation(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Score unlabelled users by label propagation over shared mobile contacts."""
    inputs = InputTables.read(spark, data_dir)
    return propagate_labels(_build_mobile_edges(inputs), inputs.known_labels(), steps)
