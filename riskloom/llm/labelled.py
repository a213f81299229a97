"""Size-limited labelled samples for training the corpus classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import null_to_empty
from riskloom.operators.reshape import union_all
from riskloom.sources.folders import materialize

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_BUDGET_FRACTION = 1 / 16


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the collected training sample: documents per class and total text bytes."""

    per_class: int = 2500
    n_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts with binary labels, plus the per-class document counts before sampling."""

    texts: pa.LargeBinaryArray
    labels: np.ndarray
    population: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits
    ) -> LabelledSample:
        """Sample labelled documents in ``doc_id`` hash order until a limit is reached.

        ``labels`` has ``doc_id`` and ``label`` columns. Null ids and labels other than 0 and 1 are
        ignored. Duplicate ids resolve to the maximum label and the lexicographically smallest text.
        Ids are sampled first to avoid shuffling the text of the full corpus.
        """
        labels_by_id = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
        labelled_ids = labels_by_id.agg(F.max("label").cast("int").alias("label"))
        labelled_ids = materialize(
            labelled_ids.join(docs.select("doc_id").distinct(), "doc_id")
        )
        id_hash = F.xxhash64("doc_id")
        class_dfs = [labelled_ids.filter(F.col("label") == label) for label in (0, 1)]
        sampled_ids = union_all(
            df.orderBy(id_hash, "doc_id").limit(limits.per_class) for df in class_dfs
        )

        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        texts = texts.filter(
            F.octet_length("text") <= _MAX_BUDGET_FRACTION * limits.n_bytes
        )
        texts_by_id = texts.join(F.broadcast(sampled_ids), "doc_id").groupBy(
            "doc_id", "label"
        )
        sample_df = materialize(texts_by_id.agg(F.min("text").alias("text")))

        sizes = sample_df.select("label", id_hash, F.octet_length("text")).collect()
        cutoffs = F.lit(_find_sampling_cutoffs(sizes, limits.n_bytes // 2)).cast(
            "array<bigint>"
        )
        table = (
            sample_df.filter(id_hash <= cutoffs[F.col("label")])
            .toArrow()
            .sort_by("doc_id")
        )
        counts = labelled_ids.agg(
            *[F.count_if(F.col("label") == label) for label in (0, 1)]
        ).first()
        return cls(
            table["text"].cast(pa.large_binary()).combine_chunks(),
            table["label"].to_numpy(),
            np.array(counts),
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def log_odds(self) -> float:
        """Log-odds of label 1 across all labelled documents, with add-one smoothing."""
        return float(np.log((self.population[1] + 1) / (self.population[0] + 1)))

    @property
    def weights(self) -> np.ndarray:
        """Sample weights that restore the population class proportions, normalised to mean 1."""
        raw_weights = (self.population / np.bincount(self.labels))[self.labels]
        return raw_weights / raw_weights.mean()


def _find_sampling_cutoffs(
    sizes: list[tuple[int, int, int]], bytes_per_class: int
) -> list[int]:
    """Return the largest id hash per class whose cumulative text size fits the byte budget."""
    cutoffs, total_bytes = [-(2**63)] * 2, [0, 0]
    for label, id_hash, size in sorted(sizes):
        total_bytes[label] += size
        if total_bytes[label] <= bytes_per_class:
            cutoffs[label] = id_hash
    return cutoffs
