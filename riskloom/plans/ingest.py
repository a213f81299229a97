"""Jobs that ingest source data and store it as typed tables.

Raw lines are read from the ``raw_lines`` table, falling back to the source text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.files import FeatureFiles
from riskloom.functions.clock import event_day
from riskloom.operators.reshape import union_with_source
from riskloom.session import map_concurrently
from riskloom.sources.csv_files import write_report
from riskloom.sources.folders import Folder, output_folder
from riskloom.sources.inputs import (
    TABLE_SUFFIX,
    InputTables,
    check_log_columns,
    read_raw_lines,
)
from riskloom.sources.lines import PARSED_COLUMNS, QUARANTINE, ParsedLines
from riskloom.sources.schemas import SOURCE_TABLES, LOGS, SPLITS


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into one typed table per source file and quarantine invalid lines.

    The output folder can serve as the input of any other job. Blank lines are skipped rather
    than quarantined. Returns every line with its status and parsed columns.
    """
    folder = output_folder(spark, output_dir)
    parsed = ParsedLines.parse(read_raw_lines(spark, data_dir)).stored()
    tables = {name: parsed.table(name) for name in SOURCE_TABLES}
    tables[QUARANTINE] = parsed.refused().filter(F.col("status") != "blank")
    map_concurrently(
        spark, lambda name: folder.write(name + TABLE_SUFFIX, tables[name]), tables
    )
    return parsed.rows.select("line_id", "source_file", "status", *PARSED_COLUMNS)


def features_from_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature job on raw text input whose category codes are not known in advance.

    Rejected lines are excluded and reported per file. Returns the feature values in long format.
    """
    folder = output_folder(spark, output_dir)
    parsed = ParsedLines.parse(read_raw_lines(spark, data_dir).drop("line_id")).stored()
    write_report(folder, "refused_lines", parsed.refusals())
    return FeatureFiles.build(InputTables(parsed.table), folder).cells()


def union_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the train and test splits of each log and write it partitioned by day.

    This lets downstream jobs prune partitions. Rows without a valid day go to the null
    partition. Returns row counts per split and the distinct user count for each log and day.
    """
    inputs = InputTables.read(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir)

    def write_log(log: str) -> DataFrame:
        check_log_columns(Folder(spark, data_dir), log)
        # Rebalancing splits skewed partitions and coalesces small ones to even out file sizes.
        events_df = (
            inputs.log(log)
            .withColumn("day_no", event_day(log))
            .hint("rebalance", "day_no")
        )
        return folder.store(log + TABLE_SUFFIX, events_df, ["day_no"]).select(
            "day_no", "side", "uid"
        )

    stored_df = union_with_source(
        dict(zip(LOGS, map_concurrently(spark, write_log, LOGS))), "log_name"
    )
    return stored_df.groupBy("log_name", "day_no").agg(
        *[
            F.count_if(F.col("side") == split).alias(f"{split}_rows")
            for split in SPLITS
        ],
        F.count_distinct("uid").alias("users"),
    )
