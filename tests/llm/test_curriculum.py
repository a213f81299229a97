from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm.curriculum import Curriculum
from riskloom.llm.jobs import CURRICULUM
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words
from tests.support import assert_same_rows

DOCUMENTS_PER_SOURCE = {"B": 10, "a": 200, "b": 100, "é": 300, None: 390}
ROWS = [
    (1000 * source_index + n, prose(n, 10), source)
    for source_index, (source, count) in enumerate(DOCUMENTS_PER_SOURCE.items())
    for n in range(count)
]


def test_excess_budget_is_redistributed_and_positions_follow_schedules(
    spark, as_if_large
):
    plan = CURRICULUM.plan(documents(spark, ROWS)).collect()
    # Splitting 15,000 words by weights 5, 2, 1, 5 and 2 puts B over its cap. Redistributing the
    # excess puts é over its cap too. The remaining 8,800 words are split 2 : 1 : 2.
    targets = {"B": 200, "a": 3520, "b": 1760, "é": 6000, None: 3520}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)

    positions = defaultdict(list)
    for row in plan:
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        positions[row.source] += row.positions
    times = np.linspace(0, 1, 10_001)
    for source_index, (source, target) in enumerate(targets.items()):
        schedule = CURRICULUM.rotation[source_index % 3]
        cumulative_weight = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
        )
        midpoints = np.arange(5, target, 10) / target
        expected = np.interp(
            midpoints, cumulative_weight / cumulative_weight[-1], times
        )
        assert sorted(positions[source]) == pytest.approx(expected, abs=1e-3)

    first_positions = [row.positions[0] if row.positions else 2 for row in plan]
    assert first_positions == sorted(first_positions) and first_positions[-1] == 2


def test_mix_of_edge_case_rows_matches_plan_regardless_of_partitioning(odd_docs):
    plan = CURRICULUM.plan(odd_docs).collect()
    sizes = [
        (doc_id, source, len(words(text))) for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:3] for row in plan], sizes)
    assert all(row.positions == [] for row in plan if row.size == 0)

    mixed_df = CURRICULUM.mix(odd_docs.repartition(5))
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = sorted(
        ((pos, row[:3]) for row in plan for pos in row.positions), key=lambda x: x[0]
    )
    actual = [
        (row.doc_id, row.source, len(words(row.text))) for row in mixed_df.collect()
    ]
    assert_same_rows(zip([pos for pos, _ in expected], actual, strict=True), expected)


def test_named_schedule_delays_source(spark):
    curriculum = Curriculum(named={"a": (0, 0, 4)}, budget=9, max_epochs=3)
    plan = curriculum.plan(documents(spark, ROWS[:100])).collect()
    assert {len(row.positions) for row in plan} == {3}
    assert min(row.positions[0] for row in plan if row.source == "a") > 0.5


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert CURRICULUM.plan(no_docs).collect() == []
    null_text_docs = documents(spark, [(1, None, None)])
    assert CURRICULUM.plan(null_text_docs).collect() == [(1, None, 0, 0, 0, 0, [])]


@pytest.mark.parametrize("schedule", [(1,), (0, 0), (1, -1)])
def test_rejects_invalid_schedule(schedule):
    with pytest.raises(ValueError):
        Curriculum(rotation=[schedule])
