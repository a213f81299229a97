"""Helpers to read streams, replay stored tables as streams, and start streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.folders import Folder
from riskloom.sources.inputs import (
    TABLE_SUFFIX,
    get_validated_columns,
    find_input,
    read_table,
)
from riskloom.sources.schemas import get_schema

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on start, so starts that modify it must not run concurrently.
_query_start_lock = threading.Lock()

BATCH_BYTES = 16 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema of an input table.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file. Remaining files
    are deferred to later micro-batches.
    """
    reader = spark.readStream.schema(get_schema(table_name)).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def replay_table(
    inputs: Folder, table_name: str, workspace: Folder, n_batches: int
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a job's state.

    More micro-batches are used if one would otherwise exceed ``BATCH_BYTES``.

    A multi-file table is read in place, and files added later are picked up by the next run.
    A single-file table is first repartitioned into the workspace. This happens only once: a
    restart must see the same files, or it would reprocess their rows as new data.
    """
    spark = inputs.spark
    source = inputs
    entry_name = find_input(inputs, table_name)
    if entry_name.endswith(TABLE_SUFFIX) and inputs.is_folder(entry_name):
        get_validated_columns(inputs, table_name)
    else:
        source = workspace / "replayed"
        entry_name = table_name + TABLE_SUFFIX
        if not source.has_table(entry_name):
            df = read_table(spark, inputs.path, table_name, workspace.path)
            source.write(
                entry_name, df.repartition(max(n_batches, df.rdd.getNumPartitions()))
            )
    n_bytes, *_ = source.stamp(entry_name)
    return read_parquet_stream(
        spark,
        source.path_of(entry_name),
        table_name,
        min(n_bytes // n_batches + 1, BATCH_BYTES),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Streaming deduplication shuffles every row. Deduplicating within each Arrow batch first
    prevents a heavily duplicated row from skewing the shuffle towards one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


@dataclass(frozen=True)
class StreamSink:
    """Output location, checkpoint location and trigger of a streaming job.

    Attributes:
        every: a trigger interval such as ``"5 minutes"``. If unset, the job processes all
            available data and stops, which suits scheduled runs.
    """

    folder: Folder
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        sink: Callable[[DataFrame, int], None] | str,
    ) -> StreamingQuery:
        """Start or resume a checkpointed query into a ``foreachBatch`` function or a named table.

        There is no watermark, so late rows always count and state is retained for every key.
        Unless the session overrides it, state is stored off-heap in RocksDB with changelog
        checkpointing, so each micro-batch uploads only its changes.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self.folder.path_of("checkpoint"))
        with _default_settings(stream.sparkSession, _STATE_STORE_DEFAULTS):
            if callable(sink):
                return writer.foreachBatch(sink).start()
            return writer.format("parquet").start(self.folder.path_of(sink))


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for the config keys that are unset in the session."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
