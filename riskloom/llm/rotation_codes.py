"""Binary quantization of randomly rotated vectors, based on RaBitQ (Gao and Long, 2024).

A unit vector ``x`` is encoded as the unit vector ``c`` given by the signs of its rotated
components, with correction factor ``<c, x>``. For any unit query ``q``, ``<c, q> / <c, x>`` is an
unbiased estimate of ``<x, q>`` with a known error distribution. Queries are quantized to four bits
per component using stochastic rounding, which adds no bias.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_MAX_QUANTIZATION_LEVEL = 15
_DIMENSION_ALIGNMENT = 64


class QuantizedVectors(NamedTuple):
    """Per-vector packed sign bits, correction factor, packed 4-bit levels and quantization step."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(
        cls, unit_vectors: np.ndarray, seed: int, row_seeds: np.ndarray
    ) -> QuantizedVectors:
        """Quantize unit vectors. Rounding is seeded per row, so it is independent of batching."""
        rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
        n_bits = rotated.shape[1]
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(n_bits)
        step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        scaled = rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2
        levels = np.clip(
            scaled + _splitmix64_uniform(row_seeds, n_bits), 0, _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        packed = levels[:, ::2] << 4 | levels[:, 1::2]
        return cls(
            np.packbits(rotated > 0, axis=1),
            np.float32(factor),
            packed,
            np.float32(step),
        )

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*[field[indices] for field in self])

    def estimates(self, queries: QuantizedVectors) -> np.ndarray:
        """Estimate the cosine similarity between each vector and each query."""
        signs = np.unpackbits(self.signs, axis=1) * np.float32(2) - 1
        levels = np.stack([queries.levels >> 4, queries.levels & 15], axis=2)
        centred = levels.reshape(len(levels), -1) - np.float32(
            _MAX_QUANTIZATION_LEVEL / 2
        )
        scale = np.outer(1 / (self.factor * math.sqrt(signs.shape[1])), queries.step)
        return (signs @ centred.T) * scale

    def error_bounds(
        self, queries: QuantizedVectors, min_cosine: float, risk: float
    ) -> np.ndarray:
        """Bound the underestimation error for pairs with true similarity of at least ``min_cosine``.

        Each bound holds with probability at least ``1 - risk``. The encoding and rounding errors
        are both sub-Gaussian, so their variance proxies add.
        """
        n_bits = 8 * self.signs.shape[1]
        code_variance = (
            np.maximum(1 - self.factor**2, 0) * (1 - min_cosine**2) / (n_bits - 1)
        )
        variance = np.add.outer(code_variance, queries.step**2 / 4)
        return np.sqrt(-2 * math.log(risk) * variance) / self.factor[:, None]


@lru_cache(maxsize=4)
def _random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation, padding the output dimension to a multiple of 64."""
    n_bits = _DIMENSION_ALIGNMENT * math.ceil(n_dimensions / _DIMENSION_ALIGNMENT)
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, n_dimensions)))
    return (q * np.sign(np.diag(r))).T


def _splitmix64_uniform(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform values in [0, 1) per seed using SplitMix64."""
    counter = np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    state = seeds.astype(np.uint64)[:, None] + counter
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return ((state ^ state >> 31) >> 11) / 2.0**53
