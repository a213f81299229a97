"""URL filtering with host and path rules and a blocklist of any size.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bloom import BlockedBloomFilter
from riskloom.llm.rows import with_column_evaluated_once, pack_row, unpack_row
from riskloom.llm.text import ascii_lower, null_to_empty
from riskloom.operators.skew import skew_join
from riskloom.sources.folders import materialize

# Query parameters that track the traffic source and do not identify the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|ref|fbclid|gclid|msclkid)(=|$)"


class UrlRule(NamedTuple):
    """Matches URLs on a host or any of its subdomains by path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, credentials, ``www.``, default ports, repeated and trailing slashes, index
    pages, tracking parameters and the fragment. The remaining parameters are sorted.
    """
    url = F.trim(url)
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(
        F.regexp_replace(path_of(url), "//+", "/"), r"/(index\.html?)?$", ""
    )
    params = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


@dataclass(frozen=True)
class UrlFilter:
    """Allows or blocks a URL by the longest matching rule, falling back to the blocklist.

    Block rules take precedence on ties. A Bloom filter of the blocklist is broadcast, and only its
    hits are shuffled for the exact join that removes false positives. The filter's size therefore
    affects performance but never the verdict.
    """

    rules: Sequence[UrlRule] = ()
    bits_per_url: int = 16
    max_filter_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if invalid_verdicts := {rule.verdict for rule in self.rules} - {
            "allow",
            "block",
        }:
            raise ValueError(
                f"a rule must allow or block, not {sorted(invalid_verdicts)}"
            )

    def apply(self, pages_df: DataFrame, blocklist_df: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and blocklist lookup columns to every row.

        Both inputs need a ``url`` column. A null or malformed URL has an empty host and path,
        matches no rule, is never ``listed`` and is allowed. Null, malformed and duplicate blocklist
        entries are ignored.
        """
        url = F.col("url")
        blocked_urls_df = blocklist_df.select(canonical_url(url).alias("canonical"))
        blocked_urls_df = materialize(
            with_column_evaluated_once(blocked_urls_df, "canonical", F.col("canonical"))
            .dropna()
            .distinct()
        )
        bloom = BlockedBloomFilter.build(
            blocked_urls_df, "canonical", self.bits_per_url, self.max_filter_bytes
        )

        canonical_df = with_column_evaluated_once(
            pack_row(pages_df, url), "canonical", canonical_url(url)
        )
        probed_df = bloom.probe(canonical_df, "canonical", "possible")
        lookup_df = blocked_urls_df.withColumn("listed", F.lit(True)).hint(
            "shuffle_hash"
        )
        joined_df = skew_join(
            probed_df.filter("possible"), lookup_df, "canonical", "left"
        )
        combined_df = joined_df.unionByName(
            probed_df.filter(~F.col("possible")), allowMissingColumns=True
        )

        parsed_df = combined_df.withColumns(
            {"host": extract_host(url), "path": path_of(url)}
        )
        with_rule_df = parsed_df.withColumn(
            "rule", self._longest_rule(F.col("host"), F.col("path"))
        )
        blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
        return unpack_row(
            with_rule_df,
            {
                "host": F.col("host"),
                "path": F.col("path"),
                "rule": F.col("rule.name"),
                "verdict": F.coalesce("rule.verdict", blocklist_verdict),
                "canonical_url": F.col("canonical"),
                "bloom_hit": F.col("possible"),
                "listed": F.isnotnull("listed"),
            },
        )

    def _longest_rule(self, host: Column, path: Column) -> Column:
        sorted_rules = sorted(
            self.rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
        match_exprs = [
            F.when(
                F.concat(F.lit("."), host).endswith(f".{rule.host}")
                & path.startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted_rules
        ]
        return F.coalesce(
            *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
        )
