"""Jobs that build feature tables from the logs.

The train and test splits of each log are unioned. Stored tables have a column for every code in
the data, while returned wide tables use the standard codes to keep their schema stable.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features.blocks import (
    build_feature_table,
    build_labelled_table,
    compute_log_features,
)
from riskloom.features.catalog import STANDARD_CATALOG, Catalog, explode_codes
from riskloom.features.files import USERS_FILE, FeatureFiles
from riskloom.functions.values import all_not_null, quoted
from riskloom.operators import reshape
from riskloom.sources.csv_files import read_users, write_report, write_users
from riskloom.sources.folders import Folder, materialize, output_folder
from riskloom.sources.inputs import InputTables
from riskloom.sources.schemas import CONTACT_LOGS, SPLITS


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring pipelines' train and test feature files from the labels and six logs.

    Also writes the list of test users and the feature catalog. Reads both feature files back
    and returns their values in long format.
    """
    files = FeatureFiles.build_from(
        Folder(spark, data_dir), output_folder(spark, output_dir)
    )
    return files.cells()


def train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one wide row of call, message and web features for each label row."""
    features_df = build_labelled_table(
        InputTables.read(spark, data_dir, output_dir), catalog=None
    )
    stored_df = output_folder(spark, output_dir).store(
        "train_features.parquet", features_df
    )
    return STANDARD_CATALOG.conform(stored_df)


def scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the same features as in the training table for each user to be scored."""
    inputs = InputTables.read(spark, data_dir, output_dir)
    features_df = build_feature_table(
        inputs.scoring_users(), inputs.logs(), catalog=None
    )
    stored_df = output_folder(spark, output_dir).store(
        "scoring_features.parquet", features_df
    )
    return STANDARD_CATALOG.conform(stored_df)


def _write_feature_block(data_dir: str, log: str, folder: Folder) -> DataFrame:
    inputs = InputTables.read(folder.spark, data_dir, folder.path)
    stored_df = folder.store(
        f"{log}_features.parquet", compute_log_features(log, inputs.log(log))
    )
    return STANDARD_CATALOG.conform(stored_df, [log])


def voice_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's contacts and prefixes, and calls by number length, type and direction."""
    return _write_feature_block(data_dir, "voice", output_folder(spark, output_dir))


def sms_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's SMS contacts and prefixes, and messages by number length and direction."""
    return _write_feature_block(data_dir, "sms", output_folder(spark, output_dir))


def web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's sites and apps, with exact statistics of visits, duration and traffic."""
    return compute_log_features("wa", InputTables.read(spark, data_dir).log("wa"))


def scoring_spine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of users to be scored (all users in the test web log) and read it back."""
    folder = output_folder(spark, output_dir)
    write_users(folder, USERS_FILE, InputTables.read(spark, data_dir).scoring_users())
    return read_users(folder, USERS_FILE)


def _read_contact_logs(
    delivery: InputTables, splits: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    return {log: delivery.log(log, splits) for log in CONTACT_LOGS}


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's calls and messages per code, in long format to support any set of codes.

    ``share`` is the fraction of the user's rows in that feature block that have the code.
    """
    codes_df = explode_codes(_read_contact_logs(InputTables.read(spark, data_dir)))
    counts_df = reshape.category_counts(codes_df, "uid", "block", "code")
    block_total = F.sum("n_rows").over(Window.partitionBy("uid", "block"))
    return counts_df.withColumn("share", F.col("n_rows") / block_total)


def _build_prefix_column_names(prefixes: Sequence[str]) -> dict[str, str]:
    """Map prefixes to column names, adding a numeric suffix on case-insensitive collisions."""
    prefix_counts: Counter[str] = Counter()
    column_names = {}
    for prefix in prefixes:
        prefix_counts[prefix.lower()] += 1  # Spark column names are case-insensitive.
        occurrence = prefix_counts[prefix.lower()]
        column_names[prefix] = f"voice_opp_head_{prefix}" + (
            f"#{occurrence}" if occurrence > 1 else ""
        )
    return column_names


def pivot_prefix_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each user's call counts on every number prefix in the data, in lexicographic order.

    The stored table has a column per prefix; the result holds the same counts as an array.
    """
    calls_df = (
        InputTables.read(spark, data_dir)
        .log("voice")
        .filter(all_not_null("uid", "opp_head"))
    )
    prefixes = [
        row.opp_head
        for row in reshape.collect_pivot_values(calls_df.select("opp_head"))
    ]
    columns = _build_prefix_column_names(prefixes)
    pivoted_df = reshape.pivot_counts(calls_df, "uid", "opp_head", columns)
    stored_df = output_folder(spark, output_dir).store(
        "prefix_counts.parquet", pivoted_df
    )

    counts = F.expr(f"array({', '.join(map(quoted, columns.values()))})").cast(
        "array<bigint>"
    )
    total_calls = F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return stored_df.withColumn("counts", counts).select(
        "uid", total_calls.alias("calls"), "counts"
    )


def _catalog_to_df(spark: SparkSession, catalog: Catalog) -> DataFrame:
    rows = [
        (position, *feature)
        for position, feature in enumerate(catalog.features(), start=1)
    ]
    schema = "position int, feature string, data_type string, block string, code int"
    return reshape.create_local_df(spark, rows, schema)


def feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover and save the feature catalog, and return it with each code's row count per split.

    A code that appears in only one split yields a feature that a model cannot learn or cannot use.
    """
    codes_df = explode_codes(
        _read_contact_logs(InputTables.read(spark, data_dir)), "side"
    )
    split_counts = [
        F.count_if(F.col("side") == split).alias(f"{split}_rows") for split in SPLITS
    ]
    code_counts_df = materialize(codes_df.groupBy("block", "code").agg(*split_counts))
    catalog = Catalog.of(
        reshape.collect_pivot_values(code_counts_df.select("block", "code"))
    )
    catalog.save(output_folder(spark, output_dir))
    catalog_df = _catalog_to_df(spark, catalog).join(
        code_counts_df, ["block", "code"], "left"
    )
    return catalog_df.select(
        "feature", "position", "data_type", "code", "train_rows", "test_rows"
    )


def read_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the saved feature files to validate them before training.

    ``data_dir`` holds either the feature files or the inputs to build them from. Fails if the
    two files differ in the names or order of their features.
    """
    files = FeatureFiles.obtain(
        Folder(spark, data_dir), output_folder(spark, output_dir)
    )
    tables = {"train": files.train, "test": files.test}
    long_dfs = {
        split: reshape.unpivot_features(df, [], df.columns[1:])
        for split, df in tables.items()
    }
    profile = reshape.union_with_source(long_dfs, "split").groupBy(
        "split", F.col("feature").alias("column_name")
    )
    profile = profile.agg(
        F.count("value").alias("filled"),
        F.count_if(F.isnull("value")).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    header_dfs = {
        split: reshape.create_names_df(spark, df.columns, "column_name")
        for split, df in tables.items()
    }
    columns_df = reshape.union_with_source(header_dfs, "split").filter(
        F.col("position") > 1
    )
    return columns_df.join(profile, ["split", "column_name"], "left").fillna(
        0, ["filled", "missing"]
    )


def new_batch_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Build features for a new batch (the test logs) using the model's training schema.

    The catalog is loaded from ``catalog_dir``; if that is omitted, it is first built from the
    train logs and saved. Codes missing from the catalog get no column and are reported.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)
    if catalog_dir is None:
        Catalog.discover(_read_contact_logs(inputs, ["train"])).save(folder)
    catalog = Catalog.load(
        folder if catalog_dir is None else Folder(spark, catalog_dir)
    )

    batch_logs = inputs.logs(["test"])
    code_counts_df = reshape.category_counts(explode_codes(batch_logs), "block", "code")
    unseen_codes_df = code_counts_df.join(
        _catalog_to_df(spark, catalog), ["block", "code"], "left_anti"
    )
    write_report(folder, "unlisted_codes", unseen_codes_df)

    users_df = inputs.scoring_users().filter(F.isnotnull("uid"))
    return reshape.unpivot_features(
        build_feature_table(users_df, batch_logs, catalog), ["uid"], catalog.names()
    )
