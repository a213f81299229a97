"""Test input data. All users, phone numbers, sites and malformed lines are synthetic."""

from __future__ import annotations

import math
import random

from riskloom.sources.schemas import SOURCE_TABLES, TABLES

# Small enough to compute every feature by hand.
SMALL_TABLES = {
    "user_labels": [("u1", 1), ("u2", 0), ("u3", 0), ("u4", 0)],
    "voice_train": [
        ("u1", "n1", "130", 11, "01080000", "01080130", 1, 0),
        ("u1", "n1", "130", 11, "01090000", "01090010", 1, 1),
        ("u1", "n2", "1", 5, "02100000", "02100500", 3, 0),
        ("u2", None, None, 11, "03110000", "03110020", 1, 1),
    ],
    "voice_test": [
        ("u5", "n3", "170", 8, "04120000", "04120100", 2, 0),
        ("u7", "n1", "130", 11, "05120000", "05120100", 1, 0),
    ],
    "sms_train": [
        ("u1", "n4", "106", 13, "01070000", 1),
        ("u3", "n4", "106", None, "02070000", 1),
    ],
    "sms_test": [("u5", "n5", "139", 11, "03070000", 0)],
    "wa_train": [
        ("u1", "siteA", 1, 10, 100, 1000, 0, "01"),
        ("u1", "siteA", 4, 30, 300, 5000, 1, "02"),
        ("u1", None, None, None, None, None, None, None),
        ("u2", "siteB", 2, 20, 200, 3_000_000_000, 0, "01"),
        ("u3", None, None, None, None, None, None, None),
    ],
    "wa_test": [
        ("u5", "siteA", 3, 5, 50, 500, 0, "03"),
        ("u5", "siteC", 5, 15, 70, 900, 1, "09"),
        ("u6", "siteC", 7, 1, 10, 20, 1, "16"),
    ],
}

EDGE_CASE_UIDS = [
    "",
    " ",
    "U1",
    "u1 ",
    "a,b",
    'say "hi"',
    "a\nb",
    "\\N",
    "NULL",
    "#1",
    "é",
    "🙂",
]

_TIMES = [
    "00000000",
    "01235959",
    "02000000",
    "07120000",
    "08120001",
    "09010101",
    "15235959",
]
_INVALID_TIMES = [
    "0112000",
    "01240000",
    "01006100",
    "01000060",
    "01120000\n",
    "０１１２００００",
    "",
]
_AMOUNTS = [0, 0, 1, 2, 3, 7, -5, 1000, 5_000_000_000]

# Candidate values per column. The first value gets an extra third of all draws to create skew.
_CHOICES = {
    "uid": ["gateway", *EDGE_CASE_UIDS, *[f"u{index}" for index in range(40)]],
    "label": [0, 0, 0, 0, 1, 1, 1, -1, 2],
    "opp_num": ["service", "", "u1", "AB", "ab", *[f"n{index}" for index in range(90)]],
    "opp_head": ["130", "01", "1", "", "+8.6", "a", "A", "`"],
    "opp_len": [11, 11, 5, 8, 13, -1, 100],
    "start_time": [*_TIMES, *_TIMES, *_TIMES, *_INVALID_TIMES],
    "end_time": [*reversed(_TIMES), *_TIMES, *_INVALID_TIMES],
    "call_type": [1, 2, 3, 9],
    "in_out": [0, 0, 1, 1, 1, 2],
    "wa_name": [
        "portal",
        "",
        "Portal",
        "portal ",
        "café",
        "café",
        'a,"b"',
        "x" * 2000,
    ],
    "visit_cnt": _AMOUNTS,
    "visit_dura": _AMOUNTS,
    "up_flow": [4],
    "down_flow": _AMOUNTS,
    "wa_type": [0, 1, 1],
    "date": [
        "01",
        "00",
        "02",
        "03",
        "07",
        "08",
        "09",
        "14",
        "15",
        "22",
        "1",
        "--",
        "01\n",
    ],
    "score": [
        0.25,
        0.0,
        0.5,
        1.0,
        -1.0,
        1.5,
        math.nan,
        *[step / 37 for step in range(1, 37)],
    ],
    "num_leaves": [20, 40],
    "max_depth": [3, 5],
    "round_no": [*range(1, 9), *range(10, 26)],
    "fold": [0, 1, 2],
}
_NON_NULL_COLUMNS = ("num_leaves", "max_depth", "round_no", "fold")
_ROW_COUNTS = {"user_labels": 90, "past_scores": 200, "cv_scores": 1500}


def _generate_rows(table: str) -> list[tuple]:
    rng = random.Random(table)

    def sample_value(column: str) -> object:
        uniform_draw = rng.random()
        if uniform_draw < 0.1 and column not in _NON_NULL_COLUMNS:
            return None
        return (
            _CHOICES[column][0]
            if uniform_draw > 2 / 3
            else rng.choice(_CHOICES[column])
        )

    rows = [
        tuple(map(sample_value, TABLES[table]))
        for _ in range(_ROW_COUNTS.get(table, 150))
    ]
    return rows + rows[:10]


def as_line(row: tuple) -> str:
    return "\t".join("" if value is None else str(value) for value in row)


MALFORMED_LINES = [
    ("user_labels", "", "blank"),
    ("user_labels", "\r", "blank"),
    ("user_labels", "\r\r", "ok"),
    ("user_labels", "u1", "ok"),
    ("user_labels", "u1\t1\r", "ok"),
    ("user_labels", "u1\t-001.000", "ok"),
    ("user_labels", "NA\tnan", "ok"),
    ("user_labels", "u1\t1\t", "extra_fields"),
    ("user_labels", "u1\tx\ty", "extra_fields"),
    ("user_labels", "uid\tlabel", "bad_number"),
    ("user_labels", "u1\t1.", "bad_number"),
    ("user_labels", "u1\t1.5", "bad_number"),
    ("user_labels", "u1\t+1", "bad_number"),
    ("user_labels", "u1\t 1", "bad_number"),
    ("user_labels", "u1\t1\n", "bad_number"),
    ("user_labels", "u1\t１", "bad_number"),
    ("user_labels", "u1\t2147483648", "bad_number"),
    ("wa_test", 'u1\t"open quote\t2147483648', "ok"),
    ("wa_test", "u1\tsite\t9223372036854775808", "bad_number"),
    ("quarantine", "u1\t1", "unknown_file"),
    ("../elsewhere", "", "unknown_file"),
]


def _build_edge_case_tables() -> dict[str, list[tuple]]:
    tables = {table: _generate_rows(table) for table in TABLES if table != "raw_lines"}
    lines = [(table, as_line(row)) for table in SOURCE_TABLES for row in tables[table]]
    lines += [(source, text) for source, text, _ in MALFORMED_LINES]
    tables["raw_lines"] = [(line_id, *line) for line_id, line in enumerate(lines)]
    return tables


# Covers nulls in every nullable column, duplicate rows, near-identical strings, unknown codes
# and skewed keys.
EDGE_CASE_TABLES = _build_edge_case_tables()
