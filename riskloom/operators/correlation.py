"""Pearson correlation of every column pair, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.values import clamp, double_array
from riskloom.operators.reshape import create_local_df

_MOMENTS = ("n", "mean_a", "mean_b", "scatter_aa", "scatter_bb", "scatter_ab")
_MOMENT_SCHEMA = "a bigint, b bigint, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)


def _partition_moments(
    n_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Build a function that reduces a partition to one row of centred moments per column pair.

    Rows with the same missing columns form a dense block whose moments take one matrix product.
    Blocks are merged with the update of Chan, Golub and LeVeque (1979), which avoids catastrophic
    cancellation in raw sums of squares. Returns a closure so executors need not import this package.
    """

    def iter_dense_blocks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        values = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_columns)
        )
        is_present = ~np.isnan(values)
        order = np.lexsort(np.packbits(is_present, axis=1).T)
        starts = (
            np.flatnonzero(
                (is_present[order[1:]] != is_present[order[:-1]]).any(axis=1)
            )
            + 1
        )
        for rows in np.split(order, starts):
            columns = np.flatnonzero(is_present[rows].any(axis=0))
            if columns.size:
                yield columns, values[np.ix_(rows, columns)]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cell [i, j] holds the statistic for column i over rows where column j is also present.
        n, mean, sum_squares, cross_products = np.zeros((4, n_columns, n_columns))
        for batch in batches:
            for columns, block in iter_dense_blocks(batch):
                cells = np.ix_(columns, columns)
                # Shift by the first row so that a constant column has exactly zero scatter.
                block_mean = block[0] + (block - block[0]).mean(axis=0)
                centred = block - block_mean
                scatter = centred.T @ centred
                delta = block_mean[:, None] - mean[cells]
                weight = len(block) / (n[cells] + len(block))
                sum_squares[cells] += (
                    np.diag(scatter)[:, None] + delta * delta * n[cells] * weight
                )
                cross_products[cells] += scatter + delta * delta.T * n[cells] * weight
                mean[cells] += delta * weight
                n[cells] += len(block)
        a, b = np.nonzero(np.triu(n, 1))
        moments = [
            n[a, b],
            mean[a, b],
            mean[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            cross_products[a, b],
        ]
        yield pa.record_batch([a, b, *moments], names=["a", "b", *_MOMENTS])

    return reduce_partition


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``feature_a``, ``feature_b``, ``n_rows`` and ``correlation`` per pair in one pass.

    The correlation is null if the pair has fewer than two complete rows, or if either column is
    constant over those rows.
    """
    packed_df = df.select(double_array(columns).alias("values"))
    moments_df = packed_df.mapInArrow(_partition_moments(len(columns)), _MOMENT_SCHEMA)

    # Each pair has one row per input partition. Subtract the minimum partition mean first, so that
    # equal means differ by exactly 0, then centre on the overall mean.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_cols = ("mean_a", "mean_b")
    moments_df = moments_df.withColumns(
        {c: F.col(c) - F.min(c).over(pair_window) for c in mean_cols}
    )
    moments_df = moments_df.withColumns(
        {
            c: F.col(c)
            - F.sum(n * F.col(c)).over(pair_window) / F.sum(n).over(pair_window)
            for c in mean_cols
        }
    )

    def merge_scatter(x: str, y: str) -> Column:
        return F.sum(
            F.col(f"scatter_{x}{y}") + n * F.col(f"mean_{x}") * F.col(f"mean_{y}")
        )

    denominator = F.sqrt(merge_scatter("a", "a") * merge_scatter("b", "b"))
    correlations_df = moments_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        clamp(F.try_divide(merge_scatter("a", "b"), denominator), -1, 1).alias(
            "correlation"
        ),
    )

    column_pairs = [
        (*first, *second) for first, second in combinations(enumerate(columns), 2)
    ]
    schema = "a bigint, feature_a string, b bigint, feature_b string"
    result_df = create_local_df(df.sparkSession, column_pairs, schema).join(
        correlations_df, ["a", "b"], "left"
    )
    return result_df.fillna(0, ["n_rows"]).drop("a", "b")
