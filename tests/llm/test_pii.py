"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from riskloom.llm.pii import PiiDetector, estimate_reliabilities
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import physical_plan

FRAGMENTS = [
    *"0123456789 -.()+@_%aZé😀\n",
    *[
        "a@b.c",
        "10.0.0.255",
        "256",
        ".001",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 555 01",
    ],
]
REDACTIONS = {
    "😀 Write to jo.doe@mail.example.com!": "😀 Write to [EMAIL]!",
    "From 10.1.2.3, card 4111-1111-1111-1111.": "From [IP], card [CARD].",
    "both +1 555 0100 1.2.3.4 overlap": "both [PHONE] overlap",
    "Call (415) 555-0100 or quote 078-05-1120.": "Call [NUMBER] or quote [NUMBER].",
    "My account number is 123456789.": "My account number is [NUMBER].",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "password: correct-horse then": "password: [SECRET] then",
    "Dear Xaver Quux, meet Maria Invented.": "Dear [NAME], meet [NAME].",
    "She lives at 12 Invented Street.": "She lives at [ADDRESS].",
    "He was born on 01.02.1990.": "He was born on [BIRTH_DATE].",
}
NON_PII_TEXTS = [
    "Order 123-45-6789 left on 2020-01-02 with 4111111111111112 parts.",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "The Apache License, the John Invented Foundation and Green Tea: delicious",
    "999.1.1.1 and +1 23 and a@b",
    None,
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def texts_as_documents(spark, texts):
    return documents(spark, [(n, text, "a") for n, text in enumerate(texts)])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    docs = texts_as_documents(spark, [*texts, " x ".join(texts), "a@b.c_d@e.f"])
    rows = docs.select("text", PiiDetector.fit(docs).spans()).collect()
    for text, spans in rows:
        assert [span[:3] for span in spans if span.base] == reference_spans(text)
    assert {"email", "ip", "card", "phone"} < {
        span.kind for _, spans in rows for span in spans
    }


def test_votes_add_spans_and_leave_non_pii_text_unchanged(spark):
    docs = texts_as_documents(spark, [*REDACTIONS, *NON_PII_TEXTS])
    redacted = docs.select("text", PiiDetector.fit(docs).redact())
    assert dict(redacted.collect()) == {
        **REDACTIONS,
        **{text: text for text in NON_PII_TEXTS},
    }


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.6, 0.7, 0.9, 0.8, 0.65, 0.85])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 7)) < expected, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, np.zeros(len(counts), bool), counts)
    assert estimated == pytest.approx(expected, abs=0.02)


def test_classifier_generalises_from_votes_to_similar_candidates(spark, no_docs):
    no_keyword_docs = texts_as_documents(spark, ['pw = "abcdef"'])
    corpus = texts_as_documents(spark, [f'password = "abc{n:03}"' for n in range(200)])
    for train_docs, expected in (
        (no_docs, 'pw = "abcdef"'),
        (corpus, 'pw = "[SECRET]"'),
    ):
        assert (
            no_keyword_docs.select(PiiDetector.fit(train_docs).redact()).first()[0]
            == expected
        )


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    runs = [
        "7" * 100_000,
        "1 " * 50_000,
        "a." * 50_000 + "@",
        "+1" + "-" * 100_000,
        "Ab " * 20_000,
    ]
    many_emails = "é a@b.co " * 20_000
    rows = EDGE_CASE_ROWS + [
        (0, text, "a") for text in [*runs, many_emails, "a@" + "b." * 50_000 + "c"]
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = docs.select("text", PiiDetector.fit(docs).redact())
    changed = [after for before, after in redacted.collect() if after != before]
    assert changed == ["é [EMAIL] " * 20_000, "[EMAIL]"]
    assert not re.search("Python|Arrow|Exchange", physical_plan(redacted))


def test_frequent_similar_candidates_without_votes_are_not_redacted(spark):
    docs = texts_as_documents(
        spark, ["password: abcdef"] * 100 + ["remark: abcdef"] * 100
    )
    redacted = docs.select(PiiDetector.fit(docs).redact()).collect()
    assert {row[0] for row in redacted} == {"password: [SECRET]", "remark: abcdef"}
