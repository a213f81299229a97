"""Connected components and label propagation over the user-contact graph.

``links`` is a materialized table of distinct ``uid`` and ``contact`` pairs. It is never
self-joined on contact, so the cost of a service number with millions of users stays linear in
its number of links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import HotKeys, skew_join
from riskloom.sources.folders import RollingTable, materialize

_STEPS_PER_CHECKPOINT = 5
_ENDPOINT_COLUMNS = ("node", "other")


@dataclass(frozen=True)
class GraphContraction:
    """A contracted graph: the remaining ``edges`` and the ``merges`` applied in each iteration.

    Implements randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every
    node merges into the node with the lowest hash among itself and its neighbours. The graph
    shrinks by a constant factor each time, so even long chains take O(log n) iterations.
    """

    edges: DataFrame
    merges: list[tuple[DataFrame, HotKeys]]

    @classmethod
    def of(cls, pairs: DataFrame, most_edges: int = 0) -> GraphContraction:
        """Contract a ``node``/``other`` edge list until at most ``most_edges`` edges remain."""
        checkpoint = RollingTable()
        edges = checkpoint.store(_distinct_edges(pairs))
        merges = []
        while (n_edges := edges.count()) > most_edges:
            targets = materialize(_choose_merge_targets(edges, seed=len(merges)))
            endpoints = edges.select(
                F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("end")
            )
            hot_keys = HotKeys.find(endpoints, "end", n_edges)
            merges.append((targets, hot_keys))
            for endpoint in _ENDPOINT_COLUMNS:
                joined = hot_keys.join(
                    edges, targets.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("group", endpoint)
            edges = checkpoint.store(_distinct_edges(edges))
        return cls(edges, merges)

    def groups(self, remaining_groups: DataFrame | None = None) -> DataFrame:
        """Return each linked ``node`` and its ``group``, given the groups of the remaining edges.

        Merges are resolved in reverse order, starting from the smallest table. Nodes merge only
        into a neighbour, so an iteration's high-degree nodes are also its hot merge targets.
        """
        components = (
            self.edges.toDF("node", "group").limit(0)
            if remaining_groups is None
            else remaining_groups
        )
        for targets, hot_keys in reversed(self.merges):
            lookup = components.select(
                F.col("node").alias("via"), F.col("group").alias("onward")
            )
            node_targets = targets.withColumnRenamed("group", "via")
            joined = hot_keys.join(node_targets, lookup, "via", "left")
            components = joined.select(
                "node", F.coalesce("onward", "via").alias("group")
            )
        return components


def find_connected_components(links: DataFrame) -> DataFrame:
    """Find the components of users connected through shared contacts.

    Returns ``uid`` and ``group``, where ``group`` is the uid of one member of the component.
    """
    min_uids = links.groupBy("contact").agg(F.min("uid").alias("other"))
    star_edges = skew_join(links, min_uids, "contact").withColumnRenamed("uid", "node")
    components = (
        GraphContraction.of(star_edges).groups().withColumnRenamed("node", "uid")
    )
    user_components = links.select("uid").distinct().join(components, "uid", "left")
    return user_components.withColumn("group", F.coalesce("group", "uid"))


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``node``/``other`` pairs as undirected edges and drop self-loops."""
    non_loops = pairs.filter(F.col("node") != F.col("other"))
    ordered = non_loops.select(
        F.least(*_ENDPOINT_COLUMNS).alias("node"),
        F.greatest(*_ENDPOINT_COLUMNS).alias("other"),
    )
    return ordered.distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in _ENDPOINT_COLUMNS
    ]
    candidates = edges.select(
        F.least(*hashed_nodes).alias("offer"),
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("end"),
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min("offer")["node"].alias("group")
    )


def propagate_labels(
    links: DataFrame, known_labels: DataFrame, n_steps: int
) -> DataFrame:
    """Run label propagation and return ``uid``, ``links``, ``known_label`` and ``risk``.

    Labelled users keep their label, and unlabelled users start at the mean known label. Each step
    sets every contact's risk to the mean of its users, then every unlabelled user's risk to the
    mean of its contacts. Labelled users' contributions are constant, so the loop only processes
    the links of unlabelled users.
    """
    degrees = links.groupBy("uid").agg(F.count("*").alias("links"))
    users = materialize(degrees.join(known_labels, "uid", "left"))
    prior = users.agg(F.avg("known_label")).first()[0] or 0.0
    hot_users = HotKeys.find(links, "uid")
    hot_contacts = HotKeys.find(links, "contact")

    links_with_labels = hot_users.join(links, users.select("uid", "known_label"), "uid")
    contact_stats = links_with_labels.groupBy("contact").agg(
        F.count("*").alias("reach"),
        F.count_if(F.col("known_label") == 1).alias("known_risk"),
    )
    unlabelled_links = links_with_labels.filter(F.isnull("known_label")).select(
        "uid", "contact"
    )
    active_links = materialize(
        hot_contacts.join(unlabelled_links, contact_stats, "contact")
    )

    risks = users.filter(F.isnull("known_label")).select(
        "uid", F.lit(prior).alias("risk")
    )
    checkpoint = RollingTable()
    for step in range(1, n_steps + 1):
        contact_risk = (F.max("known_risk") + F.sum("risk")) / F.max("reach")
        user_messages = hot_users.join(active_links, risks, "uid")
        contact_risks = user_messages.groupBy("contact").agg(contact_risk.alias("risk"))
        contact_messages = hot_contacts.join(
            active_links.select("uid", "contact"), contact_risks, "contact"
        )
        risks = contact_messages.groupBy("uid").agg(F.avg("risk").alias("risk"))
        if step % _STEPS_PER_CHECKPOINT == 0:
            risks = checkpoint.store(risks)

    final_risk = F.coalesce(F.col("known_label").cast("double"), "risk")
    return users.join(risks, "uid", "left").withColumn("risk", final_risk)
