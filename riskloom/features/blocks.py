"""Compute per-log features and join them to users to build wide feature tables.

Passing ``catalog=None`` infers the code columns from the codes present in the logs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.catalog import CODE_COLUMNS, STANDARD_CATALOG, Catalog
from riskloom.functions.aggregates import code_counts
from riskloom.functions.clock import event_day
from riskloom.functions.scores import has_valid_label
from riskloom.operators.prefilter import KeyFilter
from riskloom.operators.reshape import union_with_source
from riskloom.operators.skew import SALT_COLUMN, HotKeys, skew_join
from riskloom.operators.summary import SummarySpec, summarise, summarise_at_cutoffs
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.folders import materialize
from riskloom.sources.inputs import InputTables
from riskloom.sources.schemas import WEB_MEASURES

# Source columns required to compute each log's features.
SOURCE_COLUMNS = {
    **{
        log: ("uid", "opp_num", "opp_head", *columns)
        for log, columns in CODE_COLUMNS.items()
    },
    "wa": ("uid", "wa_name", *WEB_MEASURES),
}


def build_contact_summary(log: str, catalog: Catalog) -> SummarySpec:
    """Build the call or SMS aggregation spec: contact counts, prefix counts and rows per code."""
    aggregates = {f"{log}_opp_num_count": F.count("opp_num")}
    for column in CODE_COLUMNS[log]:
        block = f"{log}_{column}"
        for code, count in code_counts(column, catalog.codes.get(block, ())).items():
            aggregates[f"{block}_{code}"] = count
    distinct = {
        f"{log}_{column}_unique_count": column for column in ("opp_num", "opp_head")
    }
    return SummarySpec(distinct, aggregates)


def build_web_summary() -> SummarySpec:
    """Build the web usage aggregation spec: site and app counts, and six statistics per measure."""
    return SummarySpec(
        distinct={"wa_name_unique_count": "wa_name"},
        aggregates={"wa_name_count": F.count("wa_name")},
        measures={f"wa_{measure}": measure for measure in WEB_MEASURES},
    )


def _profile_contact_log(log: str, df: DataFrame) -> tuple[Catalog, HotKeys]:
    """Discover a contact log's catalog and hot uids in one scan of its uid and code columns."""
    spark = df.sparkSession
    code_columns = CODE_COLUMNS[log]
    sampled_uid = F.when(
        F.rand(seed=0) < HotKeys.probe_rate(spark), F.col("uid")
    ).alias("probed")
    projected_df = df.filter(F.isnotnull("uid")).select(sampled_uid, *code_columns)
    counts_df = materialize(projected_df.groupBy("probed", *code_columns).count())
    user_counts_df = (
        counts_df.filter(F.isnotnull("probed")).groupBy("probed").sum("count")
    )
    catalog, hot_keys = run_concurrently(
        spark,
        lambda: Catalog.discover({log: counts_df.withColumn("uid", F.lit("someone"))}),
        lambda: HotKeys.from_probe(user_counts_df),
    )
    return catalog, hot_keys


def compute_log_features(
    log: str,
    df: DataFrame,
    catalog: Catalog | None = None,
    user_filter: KeyFilter | None = None,
) -> DataFrame:
    """Aggregate a log to one feature row per user, inferring the catalog if none is given.

    Takes one narrow scan and one wide scan, plus a second wide scan if there are hot uids. Users
    excluded by ``user_filter`` are dropped before the shuffle, but their codes still get columns.
    """
    if log == "wa" or catalog:
        hot_keys = HotKeys.find(df.filter(F.isnotnull("uid")), "uid")
    else:
        catalog, hot_keys = _profile_contact_log(log, df)
    df = df.select(*SOURCE_COLUMNS[log])
    df = user_filter.apply(df) if user_filter else df
    if log == "wa":
        return summarise(df, ["uid"], build_web_summary(), hot_keys)
    block_df = summarise(df, ["uid"], build_contact_summary(log, catalog), hot_keys)
    return block_df.select("uid", *catalog.names([log]))


def build_feature_blocks(
    logs: Mapping[str, DataFrame],
    catalog: Catalog | None,
    user_filter: KeyFilter | None = None,
) -> list[DataFrame]:
    """Build one feature block per log, scanning the logs for codes and hot keys concurrently."""
    spark = next(iter(logs.values())).sparkSession
    return map_concurrently(
        spark,
        lambda log: compute_log_features(log, logs[log], catalog, user_filter),
        logs,
    )


def join_feature_blocks(
    users_df: DataFrame, blocks: Iterable[DataFrame], hot_keys: HotKeys = HotKeys()
) -> DataFrame:
    """Left join per-user feature blocks onto ``users_df``, salting any uids in ``hot_keys``.

    Users missing from a block keep nulls, which distinguishes making no calls at all from making
    no calls of a given type. All joins share the same partitioning.
    """
    if not hot_keys:
        return reduce(
            lambda acc, block_df: acc.join(block_df, "uid", "left"), blocks, users_df
        )
    salted_df = hot_keys.scatter(users_df, "uid")
    for block_df in blocks:
        salted_df = salted_df.join(
            hot_keys.replicate(block_df, "uid"), ["uid", SALT_COLUMN], "left"
        )
    return salted_df.drop(SALT_COLUMN)


def build_feature_table(
    users_df: DataFrame,
    logs: Mapping[str, DataFrame],
    catalog: Catalog | None = STANDARD_CATALOG,
) -> DataFrame:
    """Build features for distinct users, reducing each log to one row per user before joining."""
    users_df = materialize(users_df)
    return join_feature_blocks(
        users_df, build_feature_blocks(logs, catalog, KeyFilter.of(users_df, "uid"))
    )


def build_active_user_features(
    logs: Mapping[str, DataFrame], catalog: Catalog = STANDARD_CATALOG
) -> DataFrame:
    """Build and materialize features for every user who appears in at least one log."""
    blocks = build_feature_blocks(logs, catalog)
    return materialize(
        reduce(lambda acc, block_df: acc.join(block_df, "uid", "full"), blocks)
    )


def build_point_in_time_features(
    users_df: DataFrame,
    logs: Mapping[str, DataFrame],
    cutoffs: Sequence[int],
    catalog: Catalog = STANDARD_CATALOG,
) -> DataFrame:
    """Build features and a ``log_rows`` count for distinct users as of each ``cutoff_day``.

    Users have no rows for cut-offs before their first event. All cut-offs share the same log scans.
    """
    users_df = materialize(users_df)
    join_keys = ["uid", "cutoff_day"]
    user_filter = KeyFilter.of(users_df, "uid")

    def build_block(log: str) -> DataFrame:
        spec = (
            build_web_summary() if log == "wa" else build_contact_summary(log, catalog)
        )
        spec_with_count = replace(
            spec, aggregates={**spec.aggregates, f"_{log}_rows": F.count("*")}
        )
        hot_keys = HotKeys.find(logs[log].filter(F.isnotnull("uid")), "uid")
        events_df = user_filter.apply(logs[log]).select(
            *SOURCE_COLUMNS[log], event_day(log).alias("day_no")
        )
        return summarise_at_cutoffs(
            events_df, "uid", spec_with_count, cutoffs, hot_keys
        )

    blocks = map_concurrently(users_df.sparkSession, build_block, logs)
    active_df = reduce(
        lambda acc, block_df: acc.join(block_df, join_keys, "full"), blocks
    )
    log_rows = sum(F.coalesce(f"_{log}_rows", F.lit(0)) for log in logs).alias(
        "log_rows"
    )
    feature_names = catalog.names(list(logs))
    return active_df.join(users_df, "uid").select(
        "cutoff_day", *users_df.columns, log_rows, *feature_names
    )


def _build_features_with_duplicate_uids(
    inputs: InputTables, users_df: DataFrame, catalog: Catalog | None
) -> DataFrame:
    """Join features onto ``users_df``, which includes the label rows and so may repeat uids."""
    blocks, hot_keys = run_concurrently(
        users_df.sparkSession,
        lambda: build_feature_blocks(inputs.logs(), catalog),
        lambda: HotKeys.find(inputs.labels, "uid"),
    )
    feature_names = [name for block_df in blocks for name in block_df.columns[1:]]
    return join_feature_blocks(users_df, blocks, hot_keys).select(
        *users_df.columns, *feature_names
    )


def build_labelled_table(
    inputs: InputTables, catalog: Catalog | None = STANDARD_CATALOG
) -> DataFrame:
    """Append feature columns to every label row, including duplicates and null uids."""
    return _build_features_with_duplicate_uids(inputs, inputs.labels, catalog)


def build_train_test_table(
    inputs: InputTables, catalog: Catalog | None = STANDARD_CATALOG
) -> DataFrame:
    """Materialize the label rows (``split`` train) and scoring users (test) with their features.

    Both splits share a single pass over the logs.
    """
    unlabelled_df = inputs.scoring_users().withColumn("label", F.lit(None).cast("int"))
    users_df = union_with_source(
        {"train": inputs.labels, "test": unlabelled_df}, "split"
    )
    return materialize(_build_features_with_duplicate_uids(inputs, users_df, catalog))


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train").drop("split")


def get_scoring_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test").drop("split", "label")


def build_training_table(
    inputs: InputTables, active_df: DataFrame | None = None
) -> DataFrame:
    """Materialize the rows with a valid label and their features, keeping duplicates.

    Pass the output of ``build_active_user_features`` as ``active_df`` to avoid rereading the logs.
    """
    if active_df is None:
        return materialize(build_labelled_table(inputs).filter(has_valid_label()))
    return materialize(
        skew_join(inputs.labels.filter(has_valid_label()), active_df, "uid", "left")
    )
