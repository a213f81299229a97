"""Streaming ingestion of raw lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.reshape import union_with_source
from riskloom.session import map_concurrently
from riskloom.sources.batch_tables import AppendTable
from riskloom.sources.folders import Folder, scratch_scope
from riskloom.sources.lines import QUARANTINE, ParsedLines
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.streaming.runtime import StreamSink


def start_ingest(lines: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Start a query that appends each line exactly once to its typed table or the quarantine."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = ParsedLines(batch_df).stored()
            tables = {name: parsed.table(name, "line_id") for name in SOURCE_TABLES}
            tables[QUARANTINE] = parsed.refused()
            map_concurrently(
                batch_df.sparkSession,
                lambda name: AppendTable(sink.folder / name).write(
                    batch_id, tables[name]
                ),
                tables,
            )

    return sink.start(ParsedLines.parse(lines).rows, "append", write_batch)


def read_ingested_lines(folder: Folder) -> DataFrame:
    """Return ``source_file``, ``line_id``, ``uid`` and ``status`` for every ingested line."""
    ok_status = F.lit("ok").alias("status")
    typed_tables = {
        name: AppendTable(folder / name).read().select("line_id", "uid", ok_status)
        for name in SOURCE_TABLES
    }
    rejected_df = (
        AppendTable(folder / QUARANTINE)
        .read()
        .select("source_file", "line_id", "status")
    )
    return union_with_source(typed_tables, "source_file").unionByName(
        rejected_df, allowMissingColumns=True
    )
