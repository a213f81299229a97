"""Mix data sources according to target weights that change over the course of training.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import ROW_KEY, hash128, fetch_rows_by_key, row_key, unpack_row
from riskloom.llm.text import word_count
from riskloom.operators.ordering import with_row_number, with_running_totals
from riskloom.operators.skew import skew_join
from riskloom.sources.folders import materialize

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Determines how often and when each document is sampled during training.

    A schedule lists a source's weights at evenly spaced points from the start to the end of
    training, with linear interpolation between them. Its integral sets the source's share of the
    budget. Each share is capped at ``max_epochs`` times the source's word count, and the excess is
    redistributed to the other sources by weight until none exceeds its cap.

    Each source's documents are put in a seeded order that repeats every epoch. A document is
    sampled if its midpoint falls within the source's target word count, so documents are never
    split and a source misses its target by at most half a document. A document's position is the
    training progress, from 0 to 1, at which the source's cumulative quota reaches that midpoint.

    Attributes:
        rotation: schedules assigned round-robin to the sources, in code point order, nulls last.
        named: per-source schedules that override the round-robin assignment.
        budget: word count of the mix, as a multiple of the corpus word count.
    """

    rotation: Sequence[Schedule] = ((1.0, 1.0),)
    named: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.rotation or self.budget <= 0 or self.max_epochs < 1:
            raise ValueError(
                f"a mix needs a schedule, a budget and at least one epoch: {self}"
            )
        for schedule in (*self.rotation, *self.named.values()):
            if len(schedule) < 2 or min(schedule) < 0 or max(schedule) <= 0:
                raise ValueError(
                    f"needs two weights or more, none negative, not all 0: {schedule}"
                )

    def plan(self, docs: DataFrame, source_col: str = "source") -> DataFrame:
        """Return the sampling plan for each row, sorted by first position with unsampled rows last.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (per source),
        ``taken`` (words sampled) and ``positions``. Duplicate rows are treated as separate
        documents. Documents with no words are never sampled.
        """
        plan_df = self._planned(docs, source_col)
        sorted_df = plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "row_no")
        sampled_words = (F.col("size") * F.size("positions")).alias("taken")
        return sorted_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words,
            "positions",
        )

    def mix(self, docs: DataFrame, source_col: str = "source") -> DataFrame:
        """Return the rows in training order, once per time sampled, with their columns unchanged.

        The result is range-partitioned and sorted, so part file names follow training order.
        """
        position = F.explode("positions").alias("position")
        samples = self._planned(docs, source_col).select(ROW_KEY, position)
        return unpack_row(fetch_rows_by_key(docs, samples).orderBy("position", ROW_KEY))

    def _planned(self, docs: DataFrame, source_col: str) -> DataFrame:
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                F.col(source_col).alias("source"),
                hash128(F.col(source_col)).alias("source_key"),
                word_count("text").alias("size"),
                F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("turn"),
                row_key(docs),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        with_targets = skew_join(doc_sizes, self._targets(doc_sizes), "source_key")
        # The row number only breaks ties between identical rows, so it does not affect the result.
        cumulative_df = with_running_totals(
            with_targets, ["turn", ROW_KEY, "row_no"], ["size"], by=["source_key"]
        )

        size, target = F.col("size"), F.col("target")
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(self.max_epochs - 1)),
            lambda epoch: epoch * F.col("source_size")
            + F.col("size_so_far")
            - size / 2,
        )
        sampled_midpoints = F.filter(midpoints, lambda x: (size > 0) & (x < target))
        positions = F.transform(
            sampled_midpoints,
            lambda x: _schedule_inverse_cdf(F.col("schedule"), x / target),
        )
        return materialize(
            cumulative_df.withColumn("positions", positions).drop(
                "schedule", "source_key"
            )
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute ``source_size``, ``schedule`` and ``target`` per source. Cardinality may be high.

        Uses water-filling. Sources are sorted by the level (words per unit of weight) at which they
        hit their caps. Each gives a candidate level, assuming all earlier sources are capped and the
        rest share the remaining budget. Incorrect candidates are always too low, so the maximum is
        the true level.
        """
        source_sizes = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        ranked_df = with_row_number(
            materialize(source_sizes), [F.asc_nulls_last("source")], "rank"
        )
        with_schedules = ranked_df.withColumn("schedule", self._schedule())
        with_limits = with_schedules.withColumns(
            {
                "weight": _integrate_schedule(
                    F.col("schedule"), F.size("schedule") - 1
                ),
                "limit": self.max_epochs * F.col("source_size"),
            }
        )
        weight, limit = F.col("weight"), F.col("limit")
        cumulative_df = with_running_totals(
            with_limits, [limit / weight, "rank"], ["weight", "limit"]
        )
        total_words = F.col("limit_total") / self.max_epochs
        remaining_words = self.budget * total_words - (F.col("limit_so_far") - limit)
        remaining_weight = F.col("weight_total") - (F.col("weight_so_far") - weight)
        level = (
            cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0]
            or 0.0
        )
        target = F.least(limit.cast("double"), level * weight).alias("target")
        return materialize(
            with_limits.select("source_key", "source_size", "schedule", target)
        )

    def _schedule(self) -> Column:
        def to_literal(schedule: Schedule) -> Column:
            return F.lit([float(weight) for weight in schedule])

        rotation_index = ((F.col("rank") - 1) % len(self.rotation)).cast("int")
        overrides = [
            F.when(F.col("source") == name, to_literal(schedule))
            for name, schedule in self.named.items()
        ]
        return F.coalesce(
            *overrides, F.array(*map(to_literal, self.rotation))[rotation_index]
        )


def _integrate_schedule(schedule: Column, knot: Column) -> Column:
    """Integrate a schedule from its start to the given knot using the trapezoidal rule."""
    weight_sum = F.aggregate(
        F.slice(schedule, 1, knot + 1), F.lit(0.0), lambda acc, w: acc + w
    )
    return (weight_sum - (schedule[0] + schedule[knot]) / 2) / (F.size(schedule) - 1)


def _schedule_inverse_cdf(schedule: Column, fraction: Column) -> Column:
    """Return the time at which a schedule's integral reaches ``fraction`` (> 0) of its total.

    The integral is quadratic in time within a segment. The form of the quadratic formula used here
    is also valid when the slope is zero.
    """
    n_segments = F.size(schedule) - 1
    target_area = fraction * _integrate_schedule(schedule, n_segments)
    knots = F.sequence(F.lit(0), n_segments - 1)
    segment = F.array_max(
        F.filter(knots, lambda knot: _integrate_schedule(schedule, knot) < target_area)
    )

    def solve_in_segment(knot: Column) -> Column:
        weight = schedule[knot]
        slope = schedule[knot + 1] - schedule[knot]
        remaining_area = (
            target_area - _integrate_schedule(schedule, knot)
        ) * n_segments
        weight_at_target = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
        )
        return (knot + 2 * remaining_area / (weight + weight_at_target)) / n_segments

    return F.transform(F.array(segment), solve_in_segment)[0]
