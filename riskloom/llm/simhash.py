"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.batches import map_groups, map_texts
from riskloom.llm.bit_slices import (
    WORD_BITS,
    unpack_bits,
    find_hamming_pairs,
    pack_bits,
)
from riskloom.llm.components import UnionFind, with_component_leader
from riskloom.llm.rows import ROW_KEY, fetch_rows_by_key, row_key, unpack_row
from riskloom.operators.reshape import create_local_df, union_all
from riskloom.operators.skew import skew_join
from riskloom.sources.folders import materialize

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """Links documents whose 64-bit fingerprints differ in at most ``radius`` bits.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then
    bucketed using the pigeonhole principle: when split into ``radius + 2`` blocks, two matching
    fingerprints agree on at least two whole blocks. Buckets larger than ``bucket_limit`` are split
    recursively on their remaining bits. No match is missed, and no bucket exceeds the limit.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle. Null
            texts and texts without words get fingerprint zero, which is matched like any other.
    """

    shingle_words: int = 3
    radius: int = 2
    bucket_limit: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_limit < 4 << self.radius
        ):
            raise ValueError(
                f"needs shingles, a radius, and buckets of 2^(radius + 2): {self}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a bigint fingerprint as the strict bitwise majority of the shingle hashes."""
        return map_texts(text, self._fingerprints, "bigint")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the connected component, or null if all are null.
        """
        fingerprints = materialize(
            docs.select("doc_id", self.fingerprint("text").alias("node"))
        )
        leaders = materialize(
            self._leaders(fingerprints, F.col("doc_id")).drop("first")
        )
        return skew_join(fingerprints, leaders, "node").select(
            "doc_id",
            F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
            F.col("leader").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the smallest id in each component, preserving all columns.

        Null ids sort last, and ties are broken by row hash.
        """
        fingerprints = docs.select(
            "doc_id", row_key(docs), self.fingerprint("text").alias("node")
        )
        ranked = self._leaders(
            fingerprints, F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY)
        )
        leader_keys = ranked.filter(F.col("first") == F.col("leader")).select(
            f"leader.{ROW_KEY}"
        )
        return unpack_row(fetch_rows_by_key(docs, materialize(leader_keys)))

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges that connect all matches among distinct fingerprints.

        Each bucket emits only a spanning forest, so it produces fewer edges than it has members.
        """
        return map_groups(
            self.buckets(nodes), "bucket", self._search, "node bigint, other bigint"
        )

    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Return (``bucket``, ``node``) rows where any two matching fingerprints share a bucket."""
        initial_masks = F.explode(F.lit(self._finer_masks(0)).cast("array<bigint>"))
        members = _with_bucket(nodes.select("node", initial_masks.alias("mask")))
        finalized_dfs = []
        while True:
            bucket_sizes = members.groupBy("mask", "bucket").count()
            oversized = materialize(
                bucket_sizes.filter(F.col("count") > self.bucket_limit)
            )
            # Safe to collect: the number of distinct masks is bounded regardless of row count.
            masks = [row.mask for row in oversized.select("mask").distinct().collect()]
            if not masks:
                return union_all([*finalized_dfs, members]).select("bucket", "node")
            flagged = materialize(
                skew_join(members, oversized.drop("mask"), "bucket", "left")
            )
            finalized_dfs.append(flagged.filter(F.isnull("count")).drop("count"))
            # Deduplicate, since different masks can produce the same refined mask.
            members = self._deal(flagged.filter(F.isnotnull("count")), masks).distinct()

    def _deal(self, members: DataFrame, masks: list[int]) -> DataFrame:
        """Assign each fingerprint to one sub-bucket per two-block extension of its mask."""
        mask_pairs = [
            (mask, refined) for mask in masks for refined in self._finer_masks(mask)
        ]
        mask_lookup = create_local_df(
            members.sparkSession, mask_pairs, "mask bigint, finer bigint"
        )
        expanded = members.join(F.broadcast(mask_lookup), "mask")
        return _with_bucket(expanded.select("node", F.col("finer").alias("mask")))

    def _finer_masks(self, mask: int) -> list[int]:
        free_bits = np.flatnonzero(unpack_bits(np.array([mask]))[0] == 0)
        n_blocks = self.radius + 2
        block_masks = [
            int(np.sum(1 << free_bits[block::n_blocks])) for block in range(n_blocks)
        ]
        return [mask | left | right for left, right in combinations(block_masks, 2)]

    def _leaders(self, fingerprints: DataFrame, rank: Column) -> DataFrame:
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min(rank).alias("first"))
        )
        return with_component_leader(nodes, self.links(nodes))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        fingerprint_bits = np.zeros((len(texts), WORD_BITS), bool)
        for bits, text in zip(fingerprint_bits, texts.to_pylist()):
            # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
            words = text.lower().split()
            width = min(self.shingle_words, len(words))
            shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bits[:] = (
                unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
            )
        return pa.array(pack_bits(fingerprint_bits).ravel().astype(np.int64))

    def _search(self, members: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        fingerprints = members["node"].to_numpy()
        union_find = UnionFind(len(fingerprints))
        for left, right in find_hamming_pairs(fingerprints, bounds, self.radius):
            union_find.join(left, right)
        roots = fingerprints[union_find.roots]
        return pa.record_batch({"node": fingerprints, "other": roots}).filter(
            fingerprints != roots
        )


def _with_bucket(members: DataFrame) -> DataFrame:
    masked_bits = F.col("node").bitwiseAND(F.col("mask"))
    return members.withColumn("bucket", F.xxhash64("mask", masked_bits))
