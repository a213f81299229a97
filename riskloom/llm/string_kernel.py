"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM on Nystroem landmarks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache
from itertools import combinations
from typing import Any, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.batches import run_bounds
from riskloom.llm.linear import fit_svm

# Characters map to a 64-symbol alphabet: 1 is the word boundary, then a to z, and all others are
# hashed into the rest. 0 is unused, so subsequences of any length get distinct codes in base 64.
_SYMBOL_BITS = 6
_EDGE, _FIRST_LETTER, _FIRST_OTHER = 1, 2, 28
_GAP_BITS = 3
_MOST_SYMBOLS = 4
_WORDS_PER_STEP = 256


class WordSpans(NamedTuple):
    """Words stored as possibly overlapping spans of a shared symbol array."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str] | WordSpans) -> WordSpans:
        if isinstance(words, WordSpans):
            return words
        return cls.split(" ".join(words)).take(slice(len(words)))

    @classmethod
    def split(cls, text: str) -> WordSpans:
        """Split text delimited by single spaces into word spans."""
        ordinals = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        symbols = ordinals - (ord("a") - _FIRST_LETTER)
        other_idx = np.flatnonzero((ordinals < ord("a")) | (ordinals > ord("z")))
        symbols[other_idx] = _FIRST_OTHER + ordinals[other_idx] % (
            2**_SYMBOL_BITS - _FIRST_OTHER
        )
        space_idx = other_idx[ordinals[other_idx] == ord(" ")]
        return cls(
            symbols.astype(np.float32), space_idx[:-1] + 1, np.diff(space_idx) - 1
        )

    def take(self, indices: np.ndarray | slice) -> WordSpans:
        return WordSpans(self.symbols, self.starts[indices], self.sizes[indices])


@dataclass(frozen=True)
class SubsequenceKernel:
    """Scores the similarity of two words from 0 to 1 based on their common subsequences.

    A subsequence of one of the ``lengths`` may skip up to ``max_gaps`` characters, and each skip
    multiplies its weight by ``decay``. For example, "idxiot" remains similar to "idiot". Word
    boundaries count as characters.
    """

    lengths: tuple[int, ...] = (2, 3)
    max_gaps: int = 3
    decay: float = 0.8

    def __post_init__(self) -> None:
        if not (0 < min(self.lengths) <= 3 and max(self.lengths) <= _MOST_SYMBOLS):
            raise ValueError(
                f"lengths go up to {_MOST_SYMBOLS}, the shortest up to 3: {self}"
            )
        if not 0 <= self.max_gaps < 2**_GAP_BITS:
            raise ValueError(
                f"fewer than {2**_GAP_BITS} characters can be skipped: {self}"
            )

    @property
    def n_codes(self) -> int:
        return 2 ** (_SYMBOL_BITS * max(self.lengths))

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse unit vectors whose inner products equal the kernel.

        Each batch holds word indices, subsequence codes and weights, with one row per word. If a
        code appears more than once within a row, its weights are additive.
        """
        for rows, codes, gaps in self._codes(WordSpans.of(words)):
            yield rows, codes, self._weights()[gaps] / self._norms(codes, gaps)[:, None]

    def products(
        self, words: Sequence[str] | WordSpans, table: np.ndarray, floor: float
    ) -> np.ndarray:
        """Return each word's inner product with the weights in ``table``, indexed by code.

        Results below ``floor`` may be approximate.
        """
        words = WordSpans.of(words)
        gap_weights = self._weights()
        sums, products = np.empty((2, len(words.sizes)), np.float32)
        for rows, codes, gaps in self._codes(words, np.intp):
            terms = table.take(codes, mode="wrap")
            weights = gap_weights[gaps]
            terms *= weights
            sums[rows] = terms.sum(axis=1)
            if floor < 0:
                products[rows] = sums[rows] / self._norms(codes.astype(np.uint32), gaps)
            else:
                products[rows] = sums[rows] / np.sqrt((weights**2).sum())
        # Duplicate codes are expensive to find and can only move a product towards 0, so only
        # products above the floor need the exact norm.
        candidates = np.flatnonzero((products > floor) & (floor >= 0))
        for rows, codes, gaps in self._codes(words.take(candidates)):
            products[candidates[rows]] = sums[candidates[rows]] / self._norms(
                codes, gaps
            )
        return products.astype(np.float64)

    def _codes(
        self, words: WordSpans, dtype: type = np.uint32
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, codes and per-column gap counts for batches of equal-length words."""
        symbols, sizes = words.symbols, words.sizes + 2
        for size in np.flatnonzero(np.bincount(sizes)).tolist():
            place_values, gaps = self._subsequences(size)
            word_idx = np.flatnonzero(sizes == size)
            windows = sliding_window_view(symbols, size)
            for start in range(0, len(word_idx), _WORDS_PER_STEP):
                rows = word_idx[start : start + _WORDS_PER_STEP]
                padded_words = windows[words.starts[rows] - 1]
                padded_words[:, 0] = padded_words[:, -1] = _EDGE
                # Codes have at most 24 bits, so float32 represents them exactly.
                yield rows, (padded_words @ place_values).astype(dtype), gaps

    def _weights(self) -> np.ndarray:
        return (self.decay ** np.arange(self.max_gaps + 1)).astype(np.float32)

    @cache
    def _subsequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position-by-subsequence matrix of place values, and the gap counts."""
        subsequences = [
            (start, *rest)
            for length in self.lengths
            for start in range(size)
            for rest in combinations(
                range(start + 1, min(size, start + length + self.max_gaps)), length - 1
            )
        ]
        place_values = np.zeros((size, len(subsequences)), np.float32)
        for column, positions in enumerate(subsequences):
            for digit, position in enumerate(positions):
                place_values[position, column] = 1 << _SYMBOL_BITS * digit
        gaps = [
            positions[-1] - positions[0] + 1 - len(positions)
            for positions in subsequences
        ]
        return place_values, np.array(gaps, np.uint32)

    def _norms(self, codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Return each row's L2 norm, handling the rare duplicate codes with a correction term."""
        weights = self._weights()
        packed = np.sort(codes << _GAP_BITS | gaps, axis=1)
        codes = packed >> _GAP_BITS
        is_duplicate = np.zeros(codes.shape, bool)
        np.equal(codes[:, 1:], codes[:, :-1], out=is_duplicate[:, 1:])
        dup_idx, packed = np.flatnonzero(is_duplicate), packed.ravel()
        runs = run_bounds(dup_idx - np.arange(len(dup_idx)))[:-1]
        tail, head = (
            weights[packed[idx] % 2**_GAP_BITS] for idx in (dup_idx, dup_idx[runs] - 1)
        )
        tail_sum = np.add.reduceat(tail, runs)
        tail_sum_sq = np.add.reduceat(tail**2, runs)
        cross_terms = (head + tail_sum) ** 2 - head**2 - tail_sum_sq
        corrections = np.bincount(
            dup_idx[runs] // codes.shape[1], cross_terms, len(codes)
        )
        return np.sqrt(np.sum(weights[gaps] ** 2) + corrections).astype(np.float32)


@dataclass(frozen=True)
class KernelSvm:
    """A support vector machine over words, stored as one weight per landmark subsequence.

    The decision function is a weighted sum of kernel values against the landmarks. Collapsing it
    into per-subsequence weights makes the scoring cost independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> KernelSvm:
        """Fit on Nystroem features ``K(word, L) K(L, L)^(-1/2)`` (Williams and Seeger, 2001)."""
        codes = np.unique(
            np.hstack([batch.ravel() for _, batch, _ in kernel.features(landmarks)])
        )
        basis = np.zeros((len(landmarks), len(codes)), np.float32)
        for rows, vectors in _iter_feature_batches(kernel, landmarks, codes):
            basis[rows] = vectors
        eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
        above_tolerance = eigenvalues > 1e-4
        whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

        similarity = np.zeros((len(words), len(landmarks)))
        for rows, vectors in _iter_feature_batches(kernel, words, codes):
            similarity[rows] = vectors @ basis.T
        features = np.column_stack([similarity @ whitening, np.ones(len(words))])
        solution = fit_svm(features, signs, costs)
        return cls(
            kernel, codes, (whitening @ solution[:-1]) @ basis, float(solution[-1])
        )

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> KernelSvm:
        kernel = SubsequenceKernel(
            tuple(data["lengths"]), data["max_gaps"], data["decay"]
        )
        codes = np.array(data["codes"], np.uint32)
        weights = np.array(data["weights"])
        return cls(kernel, codes, weights, data["bias"])

    def to_json(self) -> dict[str, Any]:
        params = {
            "codes": self.codes.tolist(),
            "weights": self.weights.tolist(),
            "bias": self.bias,
        }
        return {**asdict(self.kernel), **params}

    def table(self) -> np.ndarray:
        """Build the dense code-to-weight lookup table used by ``margins``."""
        table = np.zeros(self.kernel.n_codes, np.float32)
        table[self.codes] = self.weights
        return table

    def margins(
        self,
        words: Sequence[str] | WordSpans,
        table: np.ndarray,
        floor: float = -np.inf,
    ) -> np.ndarray:
        """Return each word's margin. Those below ``floor`` may be approximate but stay below it."""
        return self.bias + self.kernel.products(words, table, floor - self.bias)


def _iter_feature_batches(
    kernel: SubsequenceKernel, words: Sequence[str], codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and dense feature vectors with one column per code."""
    for rows, batch_codes, weights in kernel.features(words):
        columns = np.minimum(codes.searchsorted(batch_codes), len(codes) - 1)
        flat_idx = np.arange(len(rows))[:, None] * len(codes) + columns
        matched_weights = weights * (codes[columns] == batch_codes)
        vectors = np.bincount(
            flat_idx.ravel(), matched_weights.ravel(), len(rows) * len(codes)
        )
        yield rows, vectors.reshape(len(rows), -1).astype(np.float32)
