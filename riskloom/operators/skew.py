"""Skew handling for keys that account for a large share of the rows.

Typical hot keys are gateway lines, service numbers and the null uid. Hot key detection never
changes a result: it only determines which of two exact code paths processes a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.folders import materialize

HOT_KEY_SETTING = "spark.riskloom.hotKeyRows"
BROADCAST_SETTING = "spark.riskloom.broadcastRows"
DEFAULT_HOT_KEY_ROWS = 50_000
DEFAULT_BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 32 * 2**20

# Expected number of sampled rows for a key at the hot key threshold. At this size, the
# probability of missing a key with twice the threshold is below 1e-50.
_PROBE_ROWS = 500

# Up to this many hot keys are inlined as literals, which avoids a join and allows scan pruning.
_MOST_NAMED_KEYS = 64

# Number of salt buckets for joining a hot key table that is too large to broadcast.
_LOOKUP_SALT_BUCKETS = 256

SALT_COLUMN = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is distributed across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _try_broadcast(df: DataFrame) -> DataFrame | None:
    """Return the data with a broadcast hint, or None if it exceeds the row or byte limit."""
    spark = df.sparkSession
    max_rows = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > BROADCAST_BYTES:
        return None
    return F.broadcast(spark.createDataFrame(arrow_table, df.schema))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare a join input that is expected, but not guaranteed, to be small.

    It is broadcast if it fits the row and byte limits. Otherwise it is materialized for a
    shuffle join, where adaptive query execution can split skewed partitions.
    """
    broadcast_df = _try_broadcast(df)
    return materialize(df) if broadcast_df is None else broadcast_df


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with its partition ID, so that duplicate rows are also distributed.

    Unlike a random salt, the hash is stable across task retries.
    """
    return F.xxhash64(F.struct(df["*"]), F.spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task. Falsy if there are none.

    Attributes:
        named: (hot key, salt bucket count) pairs, if there are few enough to inline.
        table: the same pairs as a DataFrame, if there are too many to inline.
        lookup_salts: number of salt buckets for the join to ``table``; 1 if it is broadcast.
    """

    named: Sequence[tuple[object, int]] = ()
    table: DataFrame | None = None
    lookup_salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys in one scan of the key column, unless ``row_count`` rules them out."""
        if row_count is not None and row_count <= get_hot_key_threshold(
            df.sparkSession
        ):
            return cls()
        sample_df = df.select(key).sample(
            fraction=cls.probe_rate(df.sparkSession), seed=0
        )
        return cls.from_probe(sample_df.groupBy(key).count())

    @staticmethod
    def probe_rate(spark: SparkSession) -> float:
        """Return the sampling fraction needed to estimate row counts per key."""
        return min(1.0, _PROBE_ROWS / get_hot_key_threshold(spark))

    @classmethod
    def from_probe(cls, counts_df: DataFrame) -> HotKeys:
        """Detect hot keys from the (key, count) rows of a sample taken at ``probe_rate``."""
        spark = counts_df.sparkSession
        num_buckets = F.ceil(
            F.col("count") / (cls.probe_rate(spark) * get_hot_key_threshold(spark))
        )
        buckets_df = counts_df.toDF("_hot_key", "count").select(
            "_hot_key", num_buckets.alias("_pieces")
        )
        buckets_df = buckets_df.filter(F.col("_pieces") > 1)
        top_keys = buckets_df.orderBy(F.desc("_pieces")).take(_MOST_NAMED_KEYS + 1)
        if len(top_keys) <= _MOST_NAMED_KEYS:
            return cls(named=top_keys)
        if (broadcast_df := _try_broadcast(buckets_df)) is not None:
            return cls(table=broadcast_df)
        return cls(table=materialize(buckets_df), lookup_salts=_LOOKUP_SALT_BUCKETS)

    def __bool__(self) -> bool:
        return bool(self.named) or self.table is not None

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (rows with non-hot keys, rows with hot keys)."""
        if self.table is not None:
            tagged_df = self._with_pieces(df, key)
            is_non_hot = F.col("_pieces") == 1
            return tagged_df.filter(is_non_hot).drop("_pieces"), tagged_df.filter(
                ~is_non_hot
            ).drop("_pieces")
        hot_values = [value for value, _ in self.named]
        in_hot_values = F.col(key).isin(
            [value for value in hot_values if value is not None]
        )
        is_hot = (
            F.isnull(key) | in_hot_values
            if None in hot_values
            else F.isnotnull(key) & in_hot_values
        )
        return df.filter(~is_hot), df.filter(is_hot)

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets."""
        salted_df = self._with_pieces(df, key).withColumn(
            SALT_COLUMN, F.pmod(_row_hash(df), "_pieces")
        )
        return salted_df.drop("_pieces")

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's rows once per salt value that ``scatter`` can assign."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return self._with_pieces(df, key).withColumn(SALT_COLUMN, salts).drop("_pieces")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join skewed data to a lookup table with few rows per key (inner, left, semi or anti)."""
        if not self:
            return df.join(lookup_df, key, how)
        joined_df = self.scatter(df, key).join(
            self.replicate(lookup_df, key), [key, SALT_COLUMN], how
        )
        return joined_df.drop(SALT_COLUMN)

    def _with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        default_buckets = F.lit(1).cast("bigint")
        key_equals = F.col(key).eqNullSafe
        if self.table is None:
            cases = [
                F.when(key_equals(F.lit(value)), num_buckets)
                for value, num_buckets in self.named
            ]
            return df.withColumn("_pieces", F.coalesce(*cases, default_buckets))
        salts = F.explode(F.sequence(F.lit(0), F.lit(self.lookup_salts - 1)))
        row_salt = (
            F.pmod(_row_hash(df), self.lookup_salts)
            if self.lookup_salts > 1
            else F.lit(0)
        )
        tagged_df = df.withColumn("_own_salt", row_salt).join(
            self.table.withColumn("_hot_salt", salts),
            key_equals(F.col("_hot_key")) & (F.col("_own_salt") == F.col("_hot_salt")),
            "left",
        )
        tagged_df = tagged_df.drop("_hot_key", "_hot_salt", "_own_salt")
        return tagged_df.withColumn("_pieces", F.coalesce("_pieces", default_buckets))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``df``, which should be cheap to scan, and salt them for the join."""
    return HotKeys.find(df, key).join(df, lookup_df, key, how)
