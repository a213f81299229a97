"""Tests of job output against hand-computed results. All users, numbers and sites are synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import log, nan, sqrt
from typing import NamedTuple

import pytest

from riskloom.cli import discover_jobs
from tests.support import assert_same_rows, write_tables

TABLES = {
    "user_labels": [("a", 1), ("b", 0), ("c", 0), ("c", 1), ("e", -1)],
    "voice_train": [
        ("a", "n1", "130", 11, "01235950", "02000010", 1, 0),
        ("a", "n1", "130", 11, "01080000", "01080100", 1, 0),
        ("a", "n2", "1", 5, "02000050", "02000040", 2, 0),
        ("b", "n1", "130", 11, "03240000", "03240010", 1, 1),
        (None, "n3", "170", 11, "01010000", "01010001", 3, 0),
    ],
    "voice_test": [
        ("d", "n1", "130", 11, "04120000", "04120000", 1, 1),
        ("g", "n4", None, 11, None, None, None, None),
    ],
    "sms_train": [
        ("a", "n1", "130", 11, "04080000", 1),
        ("c", "n1", "130", 11, "02070000", 0),
    ],
    "wa_train": [
        ("a", "s", 1, 10, 1, 100, 0, "01"),
        ("a", "t", 2, -1, 2, 300, 0, "07"),
        ("a", "s", 4, 0, 4, 800, 1, "08"),
        *[("b", "s", 8, 5, 8, 200, 0, "1")] * 2,
        ("f", *[None] * 7),
    ],
    "wa_test": [("d", "t", 16, 1, 16, 50, 1, "09")],
    "raw_lines": [
        (1, "user_labels", "x\t1"),
        (2, "voice_train", "x\tn\t01\t11.0\t01080000\t01080001\tNULL\t0"),
        (3, "voice_train", "x\tn\t1\t11"),
        (4, "voice_train", "x\tn\t1\televen"),
        (5, "wa_test", "y\ts\t3"),
    ],
    "past_scores": [
        *[("p", 1, 0.9), ("q", 0, 0.5), ("r", 1, 0.5), ("s", 0, 0.1)],
        *[("p", None, 0.95), ("t", 1, -1.0), (None, None, 0.2), ("u", 0, nan)],
    ],
    "cv_scores": [
        *[("p", 20, 3, 1, 0, 1, 0.99), ("p", 20, 3, 2, 0, 1, 0.4)],
        *[("q", 20, 3, 2, 1, 0, 0.3), ("r", 20, 3, 2, 2, 1, 0.6)],
        *[
            ("p", 40, 5, 1, 0, 1, 0.8),
            ("q", 40, 5, 1, 1, 0, 0.7),
            ("q", 40, 5, 1, 1, 0, 0.9),
        ],
    ],
}


class Expected(NamedTuple):
    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


def hourly_counts(*hours: int) -> list[int]:
    return [hours.count(hour) for hour in range(24)]


def parse_presence_flags(pattern: str) -> list[bool]:
    return [char == "x" for char in pattern]


EMPTY_STATISTICS = (None, None, None, None, None, 0)

EXPECTED = {
    "auc_confidence": Expected(
        [(2, 2, 7 / 8, 32**-0.5, 7 / 8 - 1.959963984540054 / sqrt(32), 1)]
    ),
    "information_value": Expected(
        [("voice_opp_num_count", 3, 2 / 3.5 * log(3))],
        "feature = 'voice_opp_num_count'",
    ),
    "contact_risk": Expected(
        [
            ("a", 1, 1, 2, 1, 0.5),
            ("b", 1, 1, 2, 2, 1),
            ("c", 1, 1, 2, 1, 0.5),
            ("d", 1, 1, 3, 2, 2 / 3),
            ("g", 1, 0, 0, 0, None),
        ]
    ),
    "features_from_raw_lines": Expected(
        [
            ("train", "x", 1, "voice_opp_num_unique_count", 1, 1),
            ("train", "x", 1, "voice_opp_num_count", 2, 2),
            ("train", "x", 1, "voice_opp_head_unique_count", 3, 2),
            ("train", "x", 1, "voice_opp_len_11", 4, 2),
            ("train", "x", 1, "voice_in_out_0", 5, 1),
            ("test", "y", None, "wa_name_unique_count", 9, 1),
            ("test", "y", None, "wa_name_count", 10, 1),
        ],
        "value IS NOT NULL AND position <= 10",
    ),
    "input_quality_report": Expected(
        [
            ("user_labels", "label", 5, 0, 0, 3, 1),
            ("voice_train", "start_time", 5, 0, 0, 5, 1),
            ("voice_train", "end_time", 5, 0, 0, 5, 1),
            ("wa_train", "visit_dura", 6, 1, 1, 4, 1),
            ("wa_train", "date", 6, 1, 1, 4, 2),
        ],
        "invalid_values > 0",
    ),
    "label_audit": Expected(
        [
            ("c", "conflict", 2, 1),
            ("c", "repeated", 2, 1),
            ("e", "bad_label", 1, 0),
            ("e", "no_activity", 1, 0),
            ("f", "unlabelled", 0, 1),
        ]
    ),
    "user_coverage": Expected(
        [
            (*parse_presence_flags("xx-x-x-"), 1, 7, False),
            (*parse_presence_flags("xx---x-"), 1, 3, False),
            (*parse_presence_flags("x--x---"), 1, 1, False),
            (*parse_presence_flags("--x---x"), 1, 2, False),
            (*parse_presence_flags("x------"), 1, 0, False),
            (*parse_presence_flags("-----x-"), 1, 1, False),
            (*parse_presence_flags("--x----"), 1, 1, True),
        ]
    ),
    "feature_drift": Expected(
        [
            ("voice_opp_num_count", 0.6, 0, 2, 1, 0.5),
            ("sms_opp_num_count", 0.4, 1, 1, None, None),
            ("wa_down_flow_sum", 0.6, 0, 800, 50, 1),
        ],
        "feature IN ('voice_opp_num_count', 'sms_opp_num_count', 'wa_down_flow_sum')",
    ),
    "feature_auc": Expected(
        [("voice_opp_num_count", 1, 1, 3, 1, 1), ("sms_in_out_0", 2, 1, 0.5, 1, 0.25)],
        "feature IN ('voice_opp_num_count', 'sms_in_out_0')",
    ),
    "category_counts": Expected(
        [
            ("a", "voice_opp_len", 5, 1, 1 / 3),
            ("a", "voice_opp_len", 11, 2, 2 / 3),
            ("a", "voice_call_type", 1, 2, 2 / 3),
            ("a", "voice_call_type", 2, 1, 1 / 3),
            ("a", "voice_in_out", 0, 3, 1),
            ("a", "sms_opp_len", 11, 1, 1),
            ("a", "sms_in_out", 1, 1, 1),
            ("g", "voice_opp_len", 11, 1, 1),
        ],
        "uid IS NULL OR uid IN ('a', 'g')",
    ),
    "feature_catalog": Expected(
        [
            ("voice_opp_len_5", 4, "bigint", 5, 1, 0),
            ("voice_opp_len_11", 5, "bigint", 11, 3, 2),
            ("voice_call_type_1", 6, "bigint", 1, 3, 1),
            ("voice_call_type_2", 7, "bigint", 2, 1, 0),
            ("voice_in_out_0", 8, "bigint", 0, 3, 0),
            ("wa_visit_cnt_std", 18, "double", None, None, None),
        ],
        "position BETWEEN 4 AND 8 OR position = 18",
    ),
    "call_duration_profile": Expected(
        [
            ("a", 0, 3, 2, sqrt(800), 60, 20, 40, 40, 80),
            ("b", 1, 1, 0, *EMPTY_STATISTICS),
            ("d", 1, 1, 1, None, 0, 0, 0, 0, 0),
            ("g", None, 1, 0, *EMPTY_STATISTICS),
        ]
    ),
    "call_gap_profile": Expected(
        [("a", 3, 57_530 / sqrt(2), 57_590, 60, 28_825, 28_825, 57_650)]
    ),
    "hourly_activity_counts": Expected(
        [
            ("a", hourly_counts(0, 8, 23), hourly_counts(8), 8),
            ("c", hourly_counts(), hourly_counts(7), 7),
            ("d", hourly_counts(12), hourly_counts(), 12),
        ]
    ),
    "daily_activity_profile": Expected(
        [("a", 5, 1, 8, 2, 3, 1.4, sqrt(0.8)), ("c", 1, 2, 2, 1, 1, 1, None)],
        "uid < 'd'",
    ),
    "rolling_web_features": Expected(
        [
            ("a", 1, 1, 1, 1, 1, 100),
            ("a", 7, 2, 2, 3, 3, 400),
            ("a", 8, 2, 2, 6, 6, 1100),
            ("d", 9, 1, 1, 16, 16, 50),
        ]
    ),
    "web_profile_by_type": Expected(
        [
            ("a", 0, 2, 2, 200, 400),
            ("a", 1, 1, 1, 800, 800),
            ("b", 0, 1, 2, 200, 400),
            ("d", 1, 1, 1, 50, 50),
            ("f", None, 1, 0, None, 0),
        ],
        "true",
        "uid wa_type wa_name_unique_count wa_name_count wa_down_flow_median wa_down_flow_sum",
    ),
    "contact_overlap": Expected(
        [
            ("a", 2, 1, 1, 1, 0.75),
            ("c", 1, 0, 0, 1, 1),
            *[(uid, 1, 0, 0, 0, 1) for uid in "bdg"],
        ]
    ),
    "site_profile": Expected(
        [
            ("s", 4, 2, 2, 1, 0.5, sqrt(102_500), 800, 100, 200, 325, 1300),
            ("t", 2, 2, 1, 1, 1, 250 / sqrt(2), 300, 50, 175, 175, 350),
        ]
    ),
    "number_profile": Expected(
        [
            ("n1", 4, 2, 4, 3, 2, 2 / 3),
            ("n2", 1, 0, 1, 1, 1, 1),
            ("n3", 1, 0, 0, 0, 0, None),
            ("n4", 1, 0, 1, 0, 0, None),
        ]
    ),
    "roc_curve": Expected(
        [(0.9, 1, 0, 0.5, 0, 1), (0.5, 2, 1, 1, 0.5, 2 / 3), (0.1, 2, 2, 1, 1, 0.5)]
    ),
    "gains_by_decile": Expected(
        [
            (1, 1, 1, 0.9, 0.9, 1, 2, 0.5),
            (3, 2, 1, 0.5, 0.5, 0.5, 1, 1),
            (8, 1, 0, 0.1, 0.1, 0, 0, 1),
        ]
    ),
    "top_risk_users": Expected(
        [(1, "p", 0.95), (2, "q", 0.5), (3, "r", 0.5), (4, "s", 0.1)]
    ),
    "best_threshold": Expected(
        [(20, 3, 2, 0.4, 1, 2, 2 / 3), (40, 5, 1, 0.8, 2 / 3, 2, 0.5)]
    ),
    "blend_model_scores": Expected(
        [("p", 2, 0.6, 0.4, 1), ("q", 2, 0.55, 0.5, 3), ("r", 1, 0.6, 0, 1)]
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and return futures of their rows, keyed by job name."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]

    def run_job(name: str) -> list:
        _, predicate, columns = EXPECTED[name]
        return (
            discover_jobs()[name](spark, data_dir)
            .filter(predicate)
            .select(*columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_results(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name].rows)
