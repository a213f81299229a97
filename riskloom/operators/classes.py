"""Class balance of a ``label`` column: counts, proportions, weights and stratified folds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.values import map_values, percent_text, integer_divide
from riskloom.operators.metrics import count_classes_by
from riskloom.operators.ordering import with_row_number

CLASS_NAMES = {0: "zero", 1: "one"}
FOLDS = 3
FOLD_SEED = 2018


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1, indexable by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(**count_classes_by(df).first().asDict())

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def minority_weight(self) -> float:
        """The weight per minority row that gives both classes the same total weight."""
        return max(self) / min(self) if min(self) else 1.0

    def weight(self) -> Column:
        return F.when(F.col("label") == self.minority, self.minority_weight).otherwise(
            1.0
        )

    def require(self, rows_per_class: int, purpose: str) -> None:
        """Raise ``ValueError`` if either class has fewer than ``rows_per_class`` rows."""
        if min(self) < rows_per_class:
            raise ValueError(
                f"{purpose} needs at least {rows_per_class} row(s) of each class, but there are "
                f"{self.negatives} with label 0 and {self.positives} with label 1"
            )


def class_shares(df: DataFrame) -> DataFrame:
    """Return one row per non-null label, ranked by descending count.

    ``share`` is relative to all rows, while ``percent_text`` is relative to labelled rows. The
    unpartitioned windows process only the per-label counts.
    """
    n_rows = F.col("n_rows")
    global_window = Window.partitionBy()
    return (
        df.groupBy("label")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", n_rows / F.sum(n_rows).over(global_window))
        .filter(F.isnotnull("label"))
        .select(
            "label",
            F.row_number()
            .over(global_window.orderBy(n_rows.desc(), "label"))
            .alias("position"),
            map_values("label", CLASS_NAMES).alias("class_name"),
            "n_rows",
            "share",
            percent_text(n_rows, F.sum(n_rows).over(global_window)).alias(
                "percent_text"
            ),
        )
    )


def assign_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a zero-based, stratified ``fold``; within each label, fold sizes differ by at most one.

    Rows are ordered by a seeded hash of their uid, or of their content if the uid is null, so the
    result is independent of input order and partitioning. Each class is then split into equal
    contiguous ranges. Duplicate rows therefore share a fold unless they span a fold boundary,
    which avoids leakage between training and test data.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    row_hash = F.xxhash64(F.lit(seed), F.struct(df["*"]))
    user_hash = F.when(F.isnotnull("uid"), F.xxhash64(F.lit(seed), "uid")).otherwise(
        row_hash
    )
    sort_keys = {"_user_draw": user_hash, "_row_draw": row_hash}
    numbered_df = with_row_number(
        df.withColumns(sort_keys), list(sort_keys), "_place", ["label"], "_size"
    )
    fold = integer_divide((F.col("_place") - 1) * n_folds, F.col("_size"))
    return numbered_df.withColumn("fold", fold.cast("int")).drop(
        *sort_keys, "_place", "_size"
    )
