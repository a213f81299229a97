"""Tables clustered by ``uid`` hash bucket, so that user lookups can skip unrelated files."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.folders import Folder

# Number of uid hash buckets used to cluster rows.
N_BUCKETS = 2**20

_BUCKET_COLUMN = "_slot"
_ROWS_TABLE = "rows"
_INDEX_FILE = "index.json"


def _slot() -> Column:
    return F.pmod(F.hash("uid"), F.lit(N_BUCKETS))


def get_user_buckets(users: DataFrame) -> list[int]:
    """Return the users' distinct bucket IDs in ascending order (at most ``N_BUCKETS`` values)."""
    return sorted(users.select(_slot()).distinct().toArrow()[0].to_pylist())


@dataclass(frozen=True)
class ClusteredTable:
    """A table sorted by ``uid`` hash bucket, with a per-file min/max bucket index."""

    folder: Folder

    def write(self, df: DataFrame) -> ClusteredTable:
        # Salt with the source partition ID so that a skewed uid can span several files.
        bucketed_df = df.withColumns(
            {_BUCKET_COLUMN: _slot(), "_origin": F.spark_partition_id()}
        )
        sorted_df = bucketed_df.repartitionByRange(
            _BUCKET_COLUMN, "_origin"
        ).sortWithinPartitions(_BUCKET_COLUMN)
        stored_df = self.folder.store(_ROWS_TABLE, sorted_df.drop("_origin"))
        by_file = stored_df.select("_metadata.file_name", _BUCKET_COLUMN).groupBy(
            "file_name"
        )
        file_stats = by_file.agg(F.min(_BUCKET_COLUMN), F.max(_BUCKET_COLUMN)).collect()
        self.folder.write_json(
            _INDEX_FILE, {"schema": stored_df.schema.jsonValue(), "files": file_stats}
        )
        return self

    def read(self, buckets: Sequence[int] = range(N_BUCKETS)) -> DataFrame:
        """Read all rows in ``buckets``, which must be sorted in ascending order.

        The result also includes rows from intervening buckets in the scanned files.
        """
        index = self.folder.read_json(_INDEX_FILE)
        paths = [
            self.folder.path_of(f"{_ROWS_TABLE}/{name}")
            for name, min_bucket, max_bucket in index["files"]
            if bisect_left(buckets, min_bucket) < bisect_left(buckets, max_bucket + 1)
        ]
        schema = StructType.fromJson(index["schema"])
        if not paths:
            return self.folder.read(_ROWS_TABLE, schema).limit(0).drop(_BUCKET_COLUMN)
        df = self.folder.spark.read.schema(schema).parquet(*paths)
        return df.filter(F.col(_BUCKET_COLUMN).between(buckets[0], buckets[-1])).drop(
            _BUCKET_COLUMN
        )


@dataclass(frozen=True)
class ClusteredHistory:
    """A batch history stored as sorted runs, with each row's batch ID in ``batch``.

    Every ``fan_in`` runs of equal batch count are compacted into one. Both the runs opened per
    lookup and the rewrites per row are therefore logarithmic in the number of batches.
    """

    folder: Folder
    fan_in: int = 8

    def append(self, batch: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its rows; it must be the next batch or a retry of the latest."""
        stored_df = (
            self._run(batch, 1).write(df.withColumn("batch", F.lit(batch))).read()
        )
        run_length = self.fan_in
        while (batch + 1) % run_length == 0:
            first_batch, step = batch + 1 - run_length, run_length // self.fan_in
            dfs = [
                self._run(start, step).read()
                for start in range(first_batch, batch + 1, step)
            ]
            self._run(first_batch, run_length).write(reduce(DataFrame.unionByName, dfs))
            run_length *= self.fan_in
        return stored_df

    def read(
        self, through: int, buckets: Sequence[int] = range(N_BUCKETS)
    ) -> DataFrame:
        """Read batches up to ``through`` (inclusive), pruned as in ``ClusteredTable.read``."""
        dfs, end, run_length = [], through + 1, 1
        while end:
            while end % (run_length * self.fan_in):
                end -= run_length
                dfs.append(self._run(end, run_length).read(buckets))
            run_length *= self.fan_in
        return reduce(DataFrame.unionByName, dfs)

    def _run(self, first_batch: int, run_length: int) -> ClusteredTable:
        return ClusteredTable(
            self.folder / f"batches-{first_batch}-{first_batch + run_length - 1}"
        )
