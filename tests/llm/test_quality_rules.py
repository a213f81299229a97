from __future__ import annotations

import re
from collections import Counter

from riskloom.llm.jobs import quality_rules
from riskloom.llm.quality_rules import STATISTICS, QualityRules
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words
from tests.support import assert_same_rows, physical_plan


def reference_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_cases(odd_docs):
    result_df = QualityRules().apply(odd_docs)
    expected = [
        (doc_id, "extra", *reference_statistics(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        result_df.select("doc_id", "words", *STATISTICS).collect(), expected
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_removes_only_lines_repeated_within_host(spark, as_if_large):
    def make_footer(n: int) -> str:
        return (
            f"{'COPYRIGHT' if n % 2 else ' copyright'}  {2000 + n}\tthe shop "
            + "menu " * 2
        )

    menu = " ".join(
        f"item{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    shop_rows = [
        (n, f"{prose(n)}\n{make_footer(n)}\n\nlast {'z' * n}", "shop")
        for n in range(1, 50)
    ]
    low_content_rows = [
        (100 + n, f"{menu}\n{prose(100 + n, 10)}", None) for n in range(6)
    ]
    at_threshold_rows = [
        (200 + n, f"{prose(200 + n)}\n{make_footer(n)}", "blog") for n in range(5)
    ]
    duplicate_rows = [(300 + n, prose(300), "blog") for n in range(40)]
    rows = (
        shop_rows
        + shop_rows[:1] * 30
        + low_content_rows
        + at_threshold_rows
        + duplicate_rows
    )
    results = QualityRules().apply(documents(spark, rows)).collect()

    assert len(results) == len(rows)
    for row in results:
        assert not row.base_failed
        if row.source == "shop":
            assert row.clean_text == f"{prose(row.doc_id)}\n\nlast {'z' * row.doc_id}"
            assert (row.n_removed_lines, row.n_removed_words, row.kept) == (1, 6, True)
        elif row.source is None:
            assert (row.n_removed_words, row.depleted, row.kept) == (64, True, False)
        else:
            assert (row.clean_text, row.kept) == (row.text, True)


def test_removes_same_boilerplate_from_hot_and_small_hosts(spark):
    # Synthetic boilerplate: on each host, the footers appear on six pages and the aside on five.
    footers = "\nAll rights reserved.\nHome"
    aside = "\nThanks for reading."
    bodies = [prose(n) + aside * (n < 5) for n in range(1000)]
    pages = [body + footers * (n < 6) for n, body in enumerate(bodies)]
    pages_per_host = {"small": 10, "hot": 1000}
    rows = [
        (n, pages[n], host)
        for host, n_pages in pages_per_host.items()
        for n in range(n_pages)
    ]
    result_df = QualityRules().apply(documents(spark, rows)).filter("doc_id < 10")

    actual = result_df.select(
        "source", "clean_text", "n_removed_lines", "n_removed_words"
    ).collect()
    expected = [
        (host, bodies[n], 2 * (n < 6), 4 * (n < 6))
        for host in pages_per_host
        for n in range(10)
    ]
    assert_same_rows(actual, expected)


def test_base_thresholds_are_exclusive(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(25) + " x" * 25,
        make_distinct_words(25) + " x" * 26,
    ]
    result_df = QualityRules().apply(
        documents(spark, [(n, t, "a") for n, t in enumerate(texts)])
    )
    assert [row.kept for row in sorted(result_df.collect())] == [
        False,
        True,
        True,
        False,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert QualityRules().apply(no_docs).collect() == []


def test_report_does_not_shuffle_text(spark, data_root, as_if_large):
    plan = physical_plan(quality_rules(spark, str(data_root / "sf0.001")))
    shuffled_columns = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled_columns and not re.search(
        r"\b(text|row|windows)#", " ".join(shuffled_columns)
    )
    assert not re.search("Python|Arrow", plan)
