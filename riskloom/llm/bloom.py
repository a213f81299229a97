"""A blocked Bloom filter implemented with Spark's built-in functions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.folders import materialize

# A block is one cache line. A value sets one bit in each of the eight words of a single block.
_WORD_COLUMNS = [f"_bloom_word{index}" for index in range(8)]
_BLOCK_COLUMN = "_bloom_block"
_BLOCK_BYTES = 64


def _block_index(value: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n_blocks))


def _bit(value: Column, word: int) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(1), value), 6 * word)
        .bitwiseAND(63)
        .cast("int")
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set that may return false positives but never false negatives.

    Non-empty blocks are rows of a materialized table, so a probe is one broadcast join lookup.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, bits_per_value: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter of at most ``max_bytes``; past capacity, the false positive rate rises."""
        target_blocks = math.ceil(df.count() * bits_per_value / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        value = F.col(column)
        one = F.lit(1).cast("bigint")
        words = [
            F.bit_or(F.call_function("shiftleft", one, _bit(value, index))).alias(name)
            for index, name in enumerate(_WORD_COLUMNS)
        ]
        blocks_df = df.groupBy(_block_index(value, n_blocks).alias(_BLOCK_COLUMN)).agg(
            *words
        )
        return cls(materialize(blocks_df), n_blocks)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Flag possible members in ``output_col`` without a shuffle; nulls never match."""
        value = F.col(column)
        join_condition = _block_index(value, self.n_blocks) == F.col(_BLOCK_COLUMN)
        joined_df = df.join(F.broadcast(self.blocks), join_condition, "left")
        bits = [
            F.getbit(name, _bit(value, index)) == 1
            for index, name in enumerate(_WORD_COLUMNS)
        ]
        might_contain = reduce(and_, bits, value.isNotNull()).eqNullSafe(True)
        return joined_df.withColumn(output_col, might_contain).drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )
