"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import functions as F

from riskloom.llm.bloom import BlockedBloomFilter
from riskloom.llm.jobs import URL_FILTER
from riskloom.llm.url_filter import UrlRule, UrlFilter
from riskloom.operators.reshape import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

BLOCKLIST_URLS = [
    "https://bad.example.org/a?x=1&y=2",
    "http://bad.example.com/",
    None,
    "no scheme",
] * 2
LONG_PATH = "/" + "p" * 50_000
CASES = [
    (
        "https://Shop.Example.COM/en/1?a#b",
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("ftp://Ä.example.net/fr/x://y", "Ä.example.net", "/fr/x://y", "net/fr/", "block"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("http://bad.example.com/", "bad.example.com", "/", "com/", "allow"),
    (
        "http://BAD.example.org//a/?y=2&utm_id=3&x=1#z",
        "bad.example.org",
        "//a/",
        None,
        "block",
    ),
    (
        "x://i@www.bad.example.org.:80/a?x=1&y=2",
        "i@www.bad.example.org.:80",
        "/a",
        None,
        "block",
    ),
    ("https://bad.example.org/a?x=1", "bad.example.org", "/a", None, "allow"),
    ("https://example.org" + LONG_PATH, "example.org", LONG_PATH, None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
] * 2


def make_urls_df(spark, urls):
    return create_local_df(spark, zip(urls), "url string")


def make_numbered_urls_df(spark, *bounds: int):
    return spark.range(*bounds).select(
        F.format_string("http://example.org/%d", "id").alias("url")
    )


def test_rules_take_precedence_over_blocklist(spark):
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [case[0] for case in CASES])
    )
    result_df = URL_FILTER.apply(
        pages_df, with_conflicting_columns(make_urls_df(spark, BLOCKLIST_URLS))
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect(), CASES
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    url_filter = UrlFilter(
        [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/x/")]
    )
    pages_df = make_urls_df(spark, ["http://a.org/x/"])
    assert url_filter.apply(pages_df, pages_df.limit(0)).first().verdict == "block"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(
        make_numbered_urls_df(spark, 5_000), "url", 16, 2**20
    )
    assert (
        bloom.probe(make_numbered_urls_df(spark, 5_000), "url", "hit")
        .filter("hit")
        .count()
        == 5_000
    )
    assert (
        bloom.probe(make_numbered_urls_df(spark, 5_000, 55_000), "url", "hit")
        .filter("hit")
        .count()
        < 150
    )


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(
    spark, as_if_large
):
    pages_df = make_numbered_urls_df(spark, 2_000).union(
        make_urls_df(spark, ["http://example.org/7"] * 1_000)
    )
    result_df = replace(URL_FILTER, max_filter_bytes=64).apply(
        pages_df, make_numbered_urls_df(spark, 150)
    )
    n_hits, n_blocked = result_df.agg(
        F.count_if("bloom_hit"), F.count_if("listed")
    ).first()
    assert n_hits > n_blocked == 150 + 1_000


def test_empty_input_returns_no_rows(spark):
    assert (
        URL_FILTER.apply(
            make_urls_df(spark, BLOCKLIST_URLS).limit(0),
            make_urls_df(spark, BLOCKLIST_URLS),
        ).collect()
        == []
    )
