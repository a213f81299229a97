"""Group near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Batches, map_batches
from riskloom.operators.graph import GraphContraction
from riskloom.operators.skew import get_hot_key_threshold, skew_join
from riskloom.sources.folders import materialize


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _find_local_components(batches: Batches) -> Batches:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.join(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "group": nodes[union_find.roots]})


def with_component_leader(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``first`` in each node's connected component.

    ``nodes`` must be materialized, with a unique integer ``node`` and an orderable ``first``.
    ``edges`` holds (``node``, ``other``) pairs. The graph is contracted across the cluster until
    its edge count is within the hot key threshold, then the remainder is solved in a single task.
    """
    contraction = GraphContraction.of(
        edges, most_edges=get_hot_key_threshold(nodes.sparkSession)
    )
    components = map_batches(
        contraction.edges.coalesce(1),
        _find_local_components,
        "node bigint, group bigint",
    )
    members = materialize(
        contraction.groups(components).join(nodes.select("node", "first"), "node")
    )
    leaders = materialize(members.groupBy("group").agg(F.min("first").alias("leader")))
    node_leaders = skew_join(members, leaders, "group").select("node", "leader")
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
