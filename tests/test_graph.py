"""Tests for graph shapes missing from the shared datasets: long chains, hubs and isolated users."""

from __future__ import annotations

import pytest

from riskloom.operators.graph import find_connected_components, propagate_labels
from riskloom.operators.reshape import create_local_df

EDGES_SCHEMA = "uid string, contact string"


def collect_components(spark, edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    members: dict[str, list[str]] = {}
    for uid, component in find_connected_components(
        create_local_df(spark, edges, EDGES_SCHEMA)
    ).collect():
        members.setdefault(component, []).append(uid)
    assert sum(map(len, members.values())) == len({uid for uid, _ in edges})
    return set(map(frozenset, members.values()))


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [
        (f"c{n:03}", f"between{n + offset}") for n in range(300) for offset in (0, 1)
    ]
    star = [(f"s{n}", "hub") for n in range(200)]
    id_collision = [("alone", "c000")]
    expected = {
        frozenset(uid for uid, _ in edges) for edges in (chain, star, id_collision)
    }
    assert collect_components(spark, chain + star + id_collision) == expected


def test_users_without_shared_contacts_form_singleton_components(spark):
    assert collect_components(spark, [("a", "1"), ("a", "2"), ("b", "3")]) == set(
        map(frozenset, "ab")
    )


def test_single_iteration_of_label_propagation(spark):
    edges = [("risky", "x"), ("new", "x"), ("new", "y"), ("safe", "z"), ("far", "own")]
    seed_labels = [("risky", 1), ("safe", 0), ("unlinked", 1)]
    propagated_df = propagate_labels(
        create_local_df(spark, edges, EDGES_SCHEMA),
        create_local_df(spark, seed_labels, "uid string, known_label int"),
        1,
    )
    risks = {row.uid: row.risk for row in propagated_df.collect()}
    assert risks == pytest.approx(
        {"risky": 1, "safe": 0, "new": (0.75 + 0.5) / 2, "far": 0.5}
    )
