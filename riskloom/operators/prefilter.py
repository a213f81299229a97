"""A Bloom filter for dropping rows with non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
# Caps the broadcast at this many (word index, bit mask) pairs, or 32 MiB.
_MAX_WORDS = 2**21
# With more keys per word, the filter saturates and nearly every row passes.
_MAX_KEYS_PER_WORD = 32


def _word(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bits(key: str) -> Column:
    positions = [
        F.shiftright(F.xxhash64(key), shift).cast("int") for shift in (40, 46, 52)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter of bounded size, with some false positives but no false negatives.

    Rows with the same key are kept or dropped together, so an exact join after the aggregation is
    enough to remove the false positives.
    """

    key: str
    n_words: int
    words: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> KeyFilter:
        """Build a filter from materialized distinct keys, or a no-op if there are too many."""
        n_keys = keys_df.count()
        n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
        if n_keys > _MAX_KEYS_PER_WORD * n_words:
            return cls(key, 0, None)
        by_word = keys_df.groupBy(_word(key, n_words).alias("_word"))
        return cls(key, n_words, by_word.agg(F.bit_or(_bits(key)).alias("_bits")))

    def apply(self, df: DataFrame) -> DataFrame:
        if self.words is None:
            return df
        word_index = _word(self.key, self.n_words)
        mask = _bits(self.key)
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, "left_semi")
