"""Web feature store, updated incrementally as deliveries arrive."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.blocks import SOURCE_COLUMNS, build_web_summary
from riskloom.operators.prefilter import KeyFilter
from riskloom.operators.summary import SummarySpec, summarise
from riskloom.sources.batch_tables import UpsertTable
from riskloom.sources.clustered import ClusteredHistory, get_user_buckets
from riskloom.sources.folders import Folder, materialize, scratch_scope


def web_history(df: DataFrame) -> DataFrame:
    """Select the raw web data to retain, as exact medians and distinct counts are not mergeable."""
    return df.filter(F.isnotnull("uid")).select(*SOURCE_COLUMNS["wa"])


@dataclass(frozen=True)
class AffectedUsers:
    """The users in an incoming batch and their buckets in clustered tables."""

    users: DataFrame
    slots: list[int]
    wanted: KeyFilter

    @classmethod
    def by(cls, batch_df: DataFrame) -> AffectedUsers:
        users_df = materialize(batch_df.select("uid").distinct())
        return cls(users_df, get_user_buckets(users_df), KeyFilter.of(users_df, "uid"))

    def summarise(self, history_df: DataFrame, spec: SummarySpec) -> DataFrame:
        """Aggregate only these users, scanning the history once to prefilter it to their rows."""
        affected_df = materialize(self.wanted.apply(history_df))
        return summarise(affected_df, ["uid"], spec).join(
            self.users, "uid", "left_semi"
        )


class WebFeatureStore:
    """A persistent web feature table that merges named deliveries one at a time.

    A merge appends the delivery to the history, upserts the affected users' features and then
    commits by recording the delivery name in the ledger. Uncommitted writes are invisible and are
    redone on retry, so merges are idempotent and an interruption loses no data. A merge reads only
    the history files that contain an affected user.
    """

    def __init__(self, folder: Folder):
        self._ledger = folder / "ledger"
        self._history = ClusteredHistory(folder / "history")
        self._features = UpsertTable(folder / "features", ["uid"])

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        names: list[str] = []
        while (entry := self._ledger.finished_json(f"{len(names)}.json")) is not None:
            names.append(entry["delivery"])
        return names

    def merge(self, name: str, df: DataFrame) -> bool:
        """Merge a delivery and return True, or return False if its name is already committed."""
        committed_names = self.deliveries()
        if name in committed_names:
            return False
        batch_id = len(committed_names)
        batch_df = self._history.append(batch_id, web_history(df))
        spec = build_web_summary()
        spec = replace(spec, aggregates={**spec.aggregates, "added_in": F.min("batch")})
        with scratch_scope():
            if committed_names:
                affected = AffectedUsers.by(batch_df)
                updates_df = affected.summarise(
                    self._history.read(batch_id, affected.slots), spec
                )
            else:
                updates_df = summarise(batch_df, ["uid"], spec)
            self._features.upsert(batch_id, updates_df)
        self._ledger.write_json(f"{batch_id}.json", {"delivery": name})
        return True

    def read(self) -> DataFrame:
        """Return the current features with each user's change type in the latest delivery."""
        latest_batch_id = len(self.deliveries()) - 1
        last_change = (
            F.when(F.col("added_in") == latest_batch_id, "inserted")
            .when(F.col("changed_in") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        current_df = self._features.read(through=latest_batch_id)
        return current_df.select(
            "uid", last_change.alias("last_change"), *build_web_summary().columns
        )
