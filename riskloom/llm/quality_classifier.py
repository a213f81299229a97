"""Language-agnostic document quality classifier trained on raw bytes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.llm.batches import map_texts
from riskloom.llm.byte_network import ByteNetwork, ChunkLayout
from riskloom.llm.labelled import LabelledSample, SampleLimits
from riskloom.llm.linear import sigmoid

# The decay rates of the Adam optimiser (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class QualityModel:
    network: ByteNetwork

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> QualityModel:
        layers = {name: np.array(layer, np.float32) for name, layer in payload.items()}
        return cls(ByteNetwork(**layers))

    def to_json(self) -> dict[str, Any]:
        return {name: layer.tolist() for name, layer in self.network._asdict().items()}

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 using the full text; null is scored as empty."""
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.LargeBinaryArray) -> pa.DoubleArray:
        return pa.array(sigmoid(self.network.log_odds(texts)))


@dataclass(frozen=True)
class QualityClassifier:
    """Fits a ``ByteNetwork`` on a bounded sample of labelled documents.

    Each step samples ``texts_per_class`` texts per class and ``chunks_per_text`` random chunks per
    text. The mean over those chunks estimates the mean over the full text, so the cost per step is
    independent of text length. If either class is missing, the model predicts the smoothed prior
    probability of label 1 for every text, which is 0.5 if there are no labels.
    """

    sample: SampleLimits = SampleLimits()
    n_filters: int = 32
    n_hidden: int = 32
    steps: int = 500
    texts_per_class: int = 16
    chunks_per_text: int = 8
    learning_rate: float = 0.02
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on documents whose ``doc_id`` has a ``label``, sampled by ``LabelledSample.draw``."""
        return self.fit_sample(LabelledSample.draw(docs, labels, self.sample))

    def fit_sample(self, sample: LabelledSample) -> QualityModel:
        rng = np.random.default_rng(self.seed)
        network = ByteNetwork.untrained(self.n_filters, self.n_hidden, rng)
        if sample.has_both_classes:
            self._train(network, sample, rng)
        # Training batches are class-balanced, so add the class prior back to the output bias.
        return QualityModel(
            network._replace(output_bias=network.output_bias + sample.log_odds)
        )

    def _train(
        self, network: ByteNetwork, sample: LabelledSample, rng: np.random.Generator
    ) -> None:
        chunks = ChunkLayout.of(sample.texts)
        ids_by_class = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in network] for _ in range(2)
        )
        for step in range(1, self.steps + 1):
            batch_ids = np.concatenate(
                [rng.choice(ids, self.texts_per_class) for ids in ids_by_class]
            )
            text_ids = np.repeat(batch_ids, self.chunks_per_text)
            chunk_ids = rng.integers(
                chunks.bounds[text_ids], chunks.bounds[text_ids + 1]
            )
            gradients = network.gradient(
                chunks.symbols(chunk_ids), sample.labels[batch_ids]
            )

            step_size = self.learning_rate * min(1.0, 2 * (1 - step / (self.steps + 1)))
            step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            for layer, grad, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += (1 - _MEAN_DECAY) * (grad - m)
                v += (1 - _SQUARE_DECAY) * (grad**2 - v)
                layer -= step_size * m / (np.sqrt(v) + 1e-8)
