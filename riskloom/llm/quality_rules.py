"""Rule-based quality filtering and per-host boilerplate line removal.

Uses only Spark built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import with_column_evaluated_once, hash128, pack_row, unpack_row
from riskloom.llm.text import WORD_PATTERN, null_to_empty, words
from riskloom.operators.skew import HotKeys, skew_join
from riskloom.sources.folders import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NGRAM_SIZE = 3
_OTHER_WHITESPACE = "\t\v\f\r"


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that are short, repetitive or mostly boilerplate.

    Lines are compared after normalising case, whitespace and numbers. A line is boilerplate for a
    host if it appears in more than ``line_limit`` of that host's documents, regardless of host
    size. Exact duplicates count as one document, so a repeatedly crawled page is not mistaken for
    boilerplate.

    Attributes:
        min_words: minimum word count for a document to pass.
        max_repeat_percent: maximum percentage of words in repeated trigrams for a document to pass.
        max_removed_share: fraction of words on boilerplate lines above which a document is
            flagged as ``depleted``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_limit: int = 5
    max_removed_share: float = 0.5

    def apply(self, docs: DataFrame, host_col: str = "source") -> DataFrame:
        """Add text statistics, ``clean_text`` and the ``kept`` flag to every row.

        The statistics and ``base_failed`` describe the original text; ``n_removed_lines``,
        ``n_removed_words`` and ``depleted`` describe boilerplate removal. Null or empty text gets
        all-zero statistics and fails. Null hosts are grouped as one host. Lines are counted and
        joined by hash, so text is shuffled only if the caller uses it.
        """
        text = null_to_empty("text")
        host = F.col(host_col)
        key = hash128(F.col("doc_id"), host, text).alias("key")
        hashed_df = materialize(
            docs.select(
                key,
                F.xxhash64(text).alias("content"),
                _hash_lines(host, text).alias("lines"),
            )
        )
        stats_df = _with_statistics(pack_row(docs, key, text.alias("text")))
        joined_df = HotKeys.find(hashed_df, "key").join(
            stats_df, self._removals(hashed_df), "key", "left"
        )

        n_words = F.col("n_words")
        n_removed = F.coalesce("n_removed_words", F.lit(0))
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | is_repetitive
        depleted = n_removed > self.max_removed_share * n_words
        return unpack_row(
            joined_df,
            {
                **{name: F.col(name) for name in STATISTICS},
                "base_failed": base_failed,
                "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast(
                    "bigint"
                ),
                "n_removed_words": n_removed,
                "depleted": depleted,
                "kept": ~base_failed & ~depleted,
                "clean_text": _remove_lines(F.col("text"), F.col("removed")),
            },
        )

    def _boilerplate(self, hashed_df: DataFrame) -> DataFrame:
        """Return line hashes found in over ``line_limit`` documents. Hashes include the host."""
        lines = hashed_df.select("content", F.explode("lines.line").alias("line"))
        counts = lines.groupBy("line").agg(
            F.count_distinct("content").alias("n_documents")
        )
        is_boilerplate = F.isnotnull("line") & (F.col("n_documents") > self.line_limit)
        return materialize(counts.filter(is_boilerplate).select("line"))

    def _removals(self, hashed_df: DataFrame) -> DataFrame:
        """Return boilerplate line indices and their total word count for each affected document."""
        lines = hashed_df.select("key", F.posexplode("lines")).select(
            "key", "pos", "col.*"
        )
        lines = lines.filter(F.isnotnull("line"))
        matched_df = skew_join(lines, self._boilerplate(hashed_df), "line", "left_semi")
        per_doc_df = matched_df.groupBy("key").agg(
            F.collect_set(F.struct("pos", "words")).alias("found")
        )
        n_words = F.aggregate(
            "found.words", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return per_doc_df.select(
            "key", F.col("found.pos").alias("removed"), n_words.alias("n_removed_words")
        )


def _hash_lines(host: Column, text: Column) -> Column:
    """Return each line's hash of host and normalised text (null if blank) and its word count."""
    for whitespace in _OTHER_WHITESPACE:
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    normalised = F.regexp_replace(F.regexp_replace(text, "[0-9]+", "0"), "  +", " ")

    def build_line_struct(line: Column) -> Column:
        line = F.trim(line)
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        line_hash = F.when(line != "", F.xxhash64(F.xxhash64(host), line))
        return F.struct(line_hash.alias("line"), (n_spaces + 1).alias("words"))

    return F.transform(F.split(F.lower(normalised), "\n"), build_line_struct)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap in a single-element array so the text is split once rather than once per line.
    cleaned = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(line_indices.isNull(), text).otherwise(cleaned)


def _with_statistics(df: DataFrame) -> DataFrame:
    df = with_column_evaluated_once(df, "words", words("text"))
    df = with_column_evaluated_once(df, "windows", _sorted_ngrams(F.col("words")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(F.col("windows")),
    }
    stats_df = df.withColumns(
        {name: value.cast("bigint") for name, value in stats.items()}
    )
    return stats_df.drop("words", "windows")


def _sorted_ngrams(words: Column) -> Column:
    """Return word n-grams with their start positions, sorted so that duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    shifted = [
        F.slice(words, i + 1, n_ngrams).alias(f"w{i}") for i in range(_NGRAM_SIZE)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams).alias("at")
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. ``ngrams`` must be sorted."""

    def equals_previous(index: Column) -> Column:
        is_equal = index > 0
        for i in reversed(range(_NGRAM_SIZE)):
            is_equal &= ngrams[index][f"w{i}"] == ngrams[index - 1][f"w{i}"]
        return is_equal

    def get_word_positions(index: Column) -> Column:
        starts = ngrams[index - 1]["at"], ngrams[index]["at"]
        return F.array(*[start + i for start in starts for i in range(_NGRAM_SIZE)])

    # Start positions are a permutation of 0..size-1, so they can be reused as array indices.
    duplicate_indices = F.filter(ngrams["at"], equals_previous)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )
