"""Parquet tables written incrementally by batch ID.

Each batch has its own partition directory, so retrying a batch overwrites it idempotently, and
readers never see a partially written batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.reshape import union_all
from riskloom.sources.folders import Folder


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of committed batches, partitioned by the ``batch`` column."""

    folder: Folder

    def write(self, batch: int, df: DataFrame) -> None:
        self.folder.write(f"batch={batch}", df)

    def batches(self, through: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally up to ``through`` (inclusive)."""
        committed = [
            name for name in self.folder.entries() if self.folder.has_table(name)
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in committed)
        return [
            batch_id for batch_id in batch_ids if through is None or batch_id <= through
        ]

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        batch_ids = self.batches() if batches is None else batches
        if not batch_ids:
            raise FileNotFoundError(f"{self.folder.path} holds no finished batch")
        return self.folder.read_partitions(
            f"batch={batch_id}" for batch_id in batch_ids
        )


class UpsertTable:
    """A merge-on-read table that returns the row from the latest batch for each key.

    Each batch writes only changed rows. A full snapshot is written every ``snapshot_every``
    batches, which bounds the number of versions that a reader has to merge.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], snapshot_every: int = 20):
        self._changes = AppendTable(folder / "changes")
        self._snapshots = AppendTable(folder / "snapshots")
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, batch: int, updates_df: DataFrame) -> None:
        self._changes.write(batch, updates_df)
        if (batch + 1) % self._snapshot_every == 0:
            snapshot_df = self._merge(self._snapshots.batches(batch - 1), batch)
            self._snapshots.write(batch, snapshot_df)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the latest row per key, with the batch that last updated it in ``changed_in``."""
        return self._merge(self._snapshots.batches(through), through)

    def _merge(self, snapshot_ids: list[int], through: int | None) -> DataFrame:
        base = snapshot_ids[-1:]
        delta_ids = [
            batch
            for batch in self._changes.batches(through)
            if not base or batch > base[0]
        ]
        dfs = [self._snapshots.read(base).drop("batch")] if base else []
        if delta_ids or not base:
            dfs.append(
                self._changes.read(delta_ids).withColumnRenamed("batch", "changed_in")
            )
        versions = union_all(dfs)
        values = F.struct(
            *[column for column in versions.columns if column not in self._keys]
        )
        latest_df = versions.groupBy(*self._keys).agg(
            F.max_by(values, "changed_in").alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*")
