from __future__ import annotations

import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.bit_slices import find_hamming_pairs
from riskloom.llm.components import with_component_leader
from riskloom.llm.simhash import SimHash
from riskloom.operators.reshape import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, session_settings

NEAR_DUPLICATES = [(100 + n, prose(9, 3000) + prose(n, n), "a") for n in range(12)]


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count: int, n_noisy_bits: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    noisy_bits = np.append(rng.choice(63, n_noisy_bits - 1, replace=False), 63)
    flip_masks = (rng.random((count, n_noisy_bits)) < 0.2) @ (1 << noisy_bits)
    return np.unique(rng.choice(rng.integers(-(2**63), 2**63, 3), count) ^ flip_masks)


def distance(left: int, right: int) -> int:
    return ((int(left) ^ int(right)) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = np.random.default_rng(1).permutation(
        np.repeat(make_clustered_fingerprints(400, 24), 2)
    )
    bounds = np.array([0, 1, 3, 64, 65, 300, len(fingerprints)])
    actual = [
        pair
        for batch in find_hamming_pairs(fingerprints, bounds, radius)
        for pair in zip(*batch)
    ]
    candidates = [
        pair for bucket in pairwise(bounds) for pair in combinations(range(*bucket), 2)
    ]
    assert sorted(actual) == [
        pair for pair in candidates if distance(*fingerprints[list(pair)]) <= radius
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j) for i, j in pairs if distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    components = reference_components(range(len(rows)), edges)
    expected = [
        (
            row[0],
            f"{fingerprints[n]:016x}",
            min({rows[m][0] for m in components[n]} - {None}, default=None),
        )
        for n, row in enumerate(rows)
    ]
    assert len({fingerprints[n] for n in components[len(EDGE_CASE_ROWS)]}) > 1
    groups_df = SimHash().groups(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(groups_df.collect(), expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(900, 20).tolist()
    nodes_df = create_local_df(spark, zip(fingerprints), "node bigint")
    simhash = SimHash(bucket_limit=16)
    assert (
        simhash.buckets(nodes_df)
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 16
    )
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert reference_components(
            fingerprints, simhash.links(nodes_df).collect()
        ) == reference_components(fingerprints, expected_edges)


def test_contracts_graph_too_large_for_single_task(spark, as_if_large):
    edges = [*pairwise(range(60)), *((99, n) for n in range(70, 99))]
    nodes_df = create_local_df(
        spark, [(n, -n) for n in range(100)], "node bigint, first bigint"
    )
    result_df = with_component_leader(
        nodes_df, create_local_df(spark, edges, "node bigint, other bigint")
    )
    expected = [
        (n, -n, -max(component))
        for n, component in reference_components(range(100), edges).items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_deduplicate_keeps_one_row_per_group(odd_docs):
    deduplicated_df = SimHash().deduplicate(odd_docs.union(odd_docs))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([None, -10, 1, 2, 5, 6, 7, 8, 9]),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert SimHash().groups(no_docs).collect() == []
