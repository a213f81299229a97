"""A k-nearest-neighbour self-join that avoids a cross join.

1. Partition the space along one axis at a time until no cell exceeds a fixed number of points.
2. Search each point's own cell. The k-th distance found there is an upper bound.
3. Traverse the cell tree and search only cells whose bounding box is within that distance.

Each tree level is a DataFrame and each traversal step is a join, so the data stays distributed.
Pruning works best when a few axes dominate the distance, as with unscaled usage features.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.skew import SALT_COLUMN, HotKeys, broadcast_if_small, skew_join
from riskloom.sources.folders import RollingTable, materialize

MAX_POINTS_PER_CELL = 1024
_SPLIT_QUANTILES = (0.25, 0.5, 0.75)

# Avoids pruning a cell when rounding error puts its box slightly farther than a point inside it.
_ROUNDING_MARGIN = 1 + 1e-9

_PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def nearest_neighbours(
    points: DataFrame,
    k: int,
    slack: float = 0.0,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by Euclidean distance, or all if there are fewer.

    Args:
        points: a materialized table with a unique ``id bigint`` and a ``point array<double>``.
        k: the number of neighbours. Distance ties are broken by the lower id.
        slack: the approximation tolerance, 0 for exact neighbours. Above 0 fewer cells are
            searched, and the i-th distance is at most ``1 + slack`` times the true one.
        cell_points: the maximum number of points per cell.

    Returns:
        ``id``, the 1-based ``neighbour_no``, ``neighbour_id`` and ``distance``.
    """
    if not 0 < k < cell_points:
        raise ValueError(f"k must lie between 1 and {cell_points - 1}, not {k}")
    points = points.select("id", "point")

    # Only the first k + 1 copies of a point can be selected as neighbours. Spark also applies this
    # limit before the shuffle, so a heavily duplicated point cannot overload one task.
    copy_no = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    root_points = points.withColumns({"copy_no": copy_no, "cell": F.lit("")})
    capped_points = materialize(root_points.filter(F.col("copy_no") <= k + 1))
    pairs = _find_candidate_pairs(capped_points.drop("copy_no"), k, slack, cell_points)
    if not capped_points.filter(F.col("copy_no") == k + 1).isEmpty():
        pairs = pairs.unionByName(_pair_excess_duplicates(points, capped_points))

    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    ranked = pairs.withColumn("neighbour_no", F.row_number().over(distance_window))
    nearest = ranked.filter(F.col("neighbour_no") <= k)
    return nearest.select("id", "neighbour_no", "neighbour_id", "distance")


def _pair_excess_duplicates(points: DataFrame, capped_points: DataFrame) -> DataFrame:
    """Pair excess duplicates with their retained copies at distance 0, which needs no search."""
    excess_duplicates = points.join(capped_points, "id", "left_anti")
    neighbours = capped_points.select("point", F.col("id").alias("neighbour_id"))
    return (
        skew_join(excess_duplicates, neighbours, "point")
        .drop("point")
        .withColumn("distance", F.lit(0.0))
    )


def _find_candidate_pairs(
    points: DataFrame, k: int, slack: float, cell_points: int
) -> DataFrame:
    """Find each point's top k candidates in every cell that could hold a nearest neighbour."""
    members, levels = _build_cells(points, cell_points)
    same_cell_pairs = _search_cells(members, members, HotKeys(), k)
    if not levels:
        return same_cell_pairs

    same_cell_pairs = materialize(same_cell_pairs)
    bounds = same_cell_pairs.groupBy("id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("bound")
    )
    # A cell with too few points gives no bound, so fall back to the diagonal of the box it was
    # split from, which contains enough points.
    radius = (
        F.coalesce(F.col("bound") / (1 + slack), F.col("parent_diagonal"))
        * _ROUNDING_MARGIN
    )
    # The traversal is CPU-heavy relative to its data size, so repartition to use all cores.
    repartitioned = members.repartition(_get_shuffle_partitions(members), "id").join(
        bounds, "id", "left"
    )
    queries = repartitioned.withColumns(
        {"radius": radius, "home": F.col("cell"), "cell": _ancestor_cell(0)}
    )
    for depth, boxes in enumerate(levels):
        children = boxes.select(
            "cell", "low", "high", _ancestor_cell(depth).alias("parent")
        )
        within_radius = _distance_to_box() <= F.col("radius")
        queries = (
            queries.withColumnRenamed("cell", "parent")
            .join(children, "parent")
            .filter(within_radius)
        )
        queries = queries.select("id", "point", "radius", "home", "cell")

    cross_cell_queries = materialize(
        queries.filter(F.col("cell") != F.col("home")).select("id", "point", "cell")
    )
    return same_cell_pairs.unionByName(
        _search_cells(
            cross_cell_queries, members, HotKeys.find(cross_cell_queries, "cell"), k
        )
    )


def _build_cells(
    points: DataFrame, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the bounding boxes of each non-root level.

    A cell is identified by its path from the root, one digit per level. A cell within the size
    limit is carried to the next level unsplit as child 0, so all paths have the same length.
    """
    members = points.withColumn("parent_diagonal", F.lit(float("inf")))
    checkpoint, levels = RollingTable(), []
    while True:
        boxes = broadcast_if_small(_bounding_boxes(members))
        levels.append(boxes)
        oversized_cells = boxes.filter(F.col("n_points") > cell_points)
        if oversized_cells.isEmpty():
            return members, levels[1:]
        members = checkpoint.store(_split_cells(members, oversized_cells))


def _bounding_boxes(members: DataFrame) -> DataFrame:
    """Compute each cell's ``n_points``, ``low``/``high`` corners and highest-variance ``axis``."""
    summary = Summarizer.metrics("count", "min", "max", "std").summary(
        array_to_vector("point")
    )
    stddevs = vector_to_array(F.col("summary.std"))
    return (
        members.groupBy("cell")
        .agg(summary.alias("summary"))
        .select(
            "cell",
            F.col("summary.count").alias("n_points"),
            vector_to_array(F.col("summary.min")).alias("low"),
            vector_to_array(F.col("summary.max")).alias("high"),
            (F.array_position(stddevs, F.array_max(stddevs)) - 1)
            .cast("int")
            .alias("axis"),
        )
    )


def _split_cells(members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Assign each point to a child cell, splitting oversized cells at the quartiles of their axis.

    A value frequent enough to span several quartiles, such as an imputed mean, gets its own child
    cell. Otherwise its cell would never shrink.
    """
    diagonal = _l2_norm(F.zip_with("high", "low", lambda high, low: high - low)).alias(
        "diagonal"
    )
    joined = members.join(
        oversized_cells.select("cell", "axis", diagonal), "cell", "left"
    )
    joined = joined.withColumn("offset", F.get("point", "axis"))
    coordinate = F.col("offset")
    thresholds = (
        joined.filter(coordinate.isNotNull())
        .groupBy("cell")
        .agg(
            F.percentile_approx(coordinate, list(_SPLIT_QUANTILES), 1000).alias("cuts")
        )
    )
    n_below = F.size(F.filter("cuts", lambda threshold: threshold < coordinate))
    n_at_or_below = F.size(F.filter("cuts", lambda threshold: threshold <= coordinate))
    child = F.when(
        coordinate.isNotNull(), F.shiftright(n_below + n_at_or_below, 1)
    ).otherwise(0)
    return joined.join(broadcast_if_small(thresholds), "cell", "left").select(
        "id",
        "point",
        F.concat("cell", child.cast("string")).alias("cell"),
        F.coalesce("diagonal", "parent_diagonal").alias("parent_diagonal"),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ancestor_cell(depth: int) -> Column:
    return F.substring("cell", 1, depth)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _distance_to_box() -> Column:
    low = F.col("low")
    high = F.col("high")
    zero = F.lit(0.0)
    return _l2_norm(
        F.transform("point", lambda x, i: F.greatest(low[i] - x, x - high[i], zero))
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, hot_cells: HotKeys, k: int
) -> DataFrame:
    """Find the k nearest members of each query's cell; hot cells are salted and replicated."""
    queries = hot_cells.scatter(queries.select("cell", "id", "point"), "cell")
    members = hot_cells.replicate(members.select("cell", "id", "point"), "cell")
    cogrouped = queries.groupBy("cell", SALT_COLUMN).cogroup(
        members.groupBy("cell", SALT_COLUMN)
    )
    return cogrouped.applyInArrow(_make_cell_search(k), _PAIR_SCHEMA)


def _make_cell_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-cell search as a closure, so executors need not import this package."""
    batch_size = 128

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        coordinates = table["point"].combine_chunks().flatten().to_numpy()
        return table["id"].to_numpy(), coordinates.reshape(table.num_rows, -1).T.copy()

    def search_batch(
        queries: pa.Table, member_ids: np.ndarray, member_axes: np.ndarray
    ) -> pa.Table:
        query_ids, query_axes = to_arrays(queries)
        # Subtract directly to avoid catastrophic cancellation. Expanding the square into a matrix
        # product would lose differences of a few calls between users with traffic in the billions.
        squared_distances = np.zeros((len(query_ids), len(member_ids)))
        for query_axis, member_axis in zip(query_axes, member_axes):
            diffs = np.subtract.outer(query_axis, member_axis)
            squared_distances += np.square(diffs, out=diffs)
        distances = np.sqrt(squared_distances)
        distances[np.equal.outer(query_ids, member_ids)] = np.inf
        knn_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
        knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
        row, rank = np.nonzero(np.isfinite(knn_distances))
        pairs = [
            query_ids[row],
            member_ids[knn_indices[row, rank]],
            knn_distances[row, rank],
        ]
        return pa.table(pairs, names=["id", "neighbour_id", "distance"])

    def search_cell(queries: pa.Table, members: pa.Table) -> pa.Table:
        if queries.num_rows == 0:
            return pa.table({})
        member_arrays = to_arrays(members.sort_by("id"))
        offsets = range(0, queries.num_rows, batch_size)
        return pa.concat_tables(
            search_batch(queries.slice(offset, batch_size), *member_arrays)
            for offset in offsets
        )

    return search_cell
