"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks so that every window of ``FILTER_BYTES`` bytes is fully
contained in at least one chunk. Each filter is convolved over a chunk and max-pooled. A hidden
layer combines the pooled features per chunk, so it can also detect the absence of a feature, such
as variety. The log-odds of a text are the mean over its chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import flatten_binary_array, sizes_to_offsets, spread
from riskloom.llm.linear import sigmoid

FILTER_BYTES = 4
CHUNK_WINDOWS = 64

_CHUNK_BYTES = CHUNK_WINDOWS + FILTER_BYTES - 1
_PADDING_ID = 256
_CHUNKS_PER_STEP = 1024


class ChunkLayout(NamedTuple):
    """Chunk offsets for a batch of texts. Every text has at least one chunk, even if empty."""

    content: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> ChunkLayout:
        content, offsets = flatten_binary_array(texts)
        max_starts = np.maximum(np.diff(offsets) - _CHUNK_BYTES, 0)
        chunk_counts = 1 - (-max_starts // CHUNK_WINDOWS)
        text_indices, chunk_indices = spread(chunk_counts)
        # Align the last chunk with the end of its text, so only texts shorter than a chunk are padded.
        starts = offsets[text_indices] + np.minimum(
            chunk_indices * CHUNK_WINDOWS, max_starts[text_indices]
        )
        padded = np.append(content, np.int16(_PADDING_ID))
        return cls(
            padded, starts, offsets[text_indices + 1], sizes_to_offsets(chunk_counts)
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the byte ids of the selected chunks, indexed by (position, chunk)."""
        positions = self.starts[indices] + np.arange(_CHUNK_BYTES)[:, None]
        return self.content[
            np.where(positions < self.stops[indices], positions, -1)
        ].astype(np.intp)


class ByteNetwork(NamedTuple):
    """Network weights: ``filters`` indexed by (offset, byte, filter), plus the dense layers."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_filters: int, n_hidden: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Initialize a network that predicts log-odds of 0 for every text."""
        layers = (
            rng.normal(0, 0.1, (FILTER_BYTES, _PADDING_ID + 1, n_filters)),
            rng.normal(0, n_filters**-0.5, (n_filters, n_hidden)),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        )
        return cls(*[layer.astype(np.float32) for layer in layers])

    def log_odds(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        chunks = ChunkLayout.of(texts)
        chunk_logits = np.empty(len(chunks.starts))
        for start in range(0, len(chunk_logits), _CHUNKS_PER_STEP):
            batch = slice(start, start + _CHUNKS_PER_STEP)
            byte_ids = chunks.symbols(batch)
            pooled = self._responses(byte_ids, 0)
            for window in range(1, CHUNK_WINDOWS):
                np.maximum(pooled, self._responses(byte_ids, window), out=pooled)
            chunk_logits[batch] = (
                self._hidden_layer(pooled.astype(np.float64)) @ self.output
            )
        totals = np.add.reduceat(chunk_logits, chunks.bounds[:-1])
        return totals / np.diff(chunks.bounds) + self.output_bias

    def gradient(self, byte_ids: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the mean log loss gradient. Each text must span the same number of consecutive chunks."""
        activations = np.stack(
            [self._responses(byte_ids, window) for window in range(CHUNK_WINDOWS)]
        )
        pooled = activations.max(axis=0)
        argmax_windows = (activations == pooled).argmax(axis=0)
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            sigmoid(logits) - labels, len(pooled) // len(labels)
        ) / len(pooled)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        # Max pooling propagates the gradient only to each filter's argmax window.
        _, vocab_size, n_filters = self.filters.shape
        grad_filters = []
        for offset in range(FILTER_BYTES):
            argmax_bytes = np.take_along_axis(
                byte_ids.T, argmax_windows + offset, axis=1
            )
            flat_indices = (argmax_bytes * n_filters + np.arange(n_filters)).ravel()
            grad_filters.append(
                np.bincount(flat_indices, grad_pooled, vocab_size * n_filters)
            )
        return ByteNetwork(
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, byte_ids: np.ndarray, window: int) -> np.ndarray:
        """Return (chunk, filter) activations. On one-hot bytes, convolution is a sum of row lookups."""
        activations = self.filters[0].take(byte_ids[window], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(byte_ids[window + offset], axis=0)
        return activations

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
