"""Toxicity scoring that is robust to insults obfuscated with spaces or inserted characters.

A sentence is scored by its most toxic word. A string-kernel SVM learns word scores from labelled
sentences using multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002).
A second SVM also treats overlapping runs of adjacent words (word n-grams) as tokens, so its
subsequences cross spaces. This lets it learn phrases and detect insults split by spaces.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskloom.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_texts,
    sizes_to_offsets,
    spread,
    iter_text_slices,
)
from riskloom.llm.labelled import LabelledSample, SampleLimits
from riskloom.llm.linear import fit_logistic, sigmoid
from riskloom.llm.string_kernel import KernelSvm, WordSpans, SubsequenceKernel

SENTENCE_END_PATTERN = r"[.!?]\s|\n"

# Maps uppercase and leetspeak characters to lowercase letters, and whitespace to spaces.
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "013457@" + string.whitespace).encode(),
    (string.ascii_lowercase + "oieasta" + " " * len(string.whitespace)).encode(),
)
_IGNORED_PUNCTUATION = string.punctuation.replace("@", "").encode()

# Longer words are split into sliding windows of this many characters, with 50% overlap.
_WINDOW_SIZE = 24
_STRIDE = _WINDOW_SIZE // 2
# Number of top word margins used to compute a text's probability.
_TOP_K_WORDS = 2
_CLEAN_MARGIN = -1.0
# Runs use far more memory than their source texts, so they are built and scored in batches.
_BYTES_PER_STEP = 2**20
_WORDS_PER_STEP = 2**16


@dataclass(frozen=True)
class _LazyWordList(Sequence[bytes]):
    """An Arrow-backed word sequence that converts items on access to save memory."""

    values: pa.LargeBinaryArray

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, index: int | slice) -> bytes | list[bytes]:
        if isinstance(index, slice):
            return self.values[index].to_numpy(zero_copy_only=False).tolist()
        return self.values[index].as_py()


class TokenizedTexts(NamedTuple):
    """Texts stored as token ids (``numbers``) into a ``vocabulary``, with text offsets in ``bounds``.

    ``widths`` holds the number of source words in each token.
    """

    vocabulary: Sequence[bytes]
    numbers: np.ndarray
    bounds: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> TokenizedTexts:
        """Split on whitespace, drop punctuation and merge three or more single letters in a row."""
        normalised = [
            text.translate(_NORMALISATION_TABLE, _IGNORED_PUNCTUATION) + b" "
            for text in texts.to_pylist()
        ]
        content, text_offsets = flatten_binary_array(
            pa.array(normalised, pa.large_binary())
        )
        in_word = content != ord(" ")
        starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        bounds = starts.searchsorted(text_offsets)

        is_single_char = stops - starts == 1
        is_continuation = np.zeros(len(starts) + 1, bool)
        is_continuation[1:-1] = is_single_char[1:] & is_single_char[:-1]
        is_continuation[bounds] = False
        word_starts = np.flatnonzero(
            ~(
                is_continuation
                & (np.roll(is_continuation, 1) | np.roll(is_continuation, -1))
            )
        )
        words = build_binary_array(
            content.compress(in_word), sizes_to_offsets(stops - starts)[word_starts]
        )
        encoded = words.dictionary_encode()
        bounds = word_starts.searchsorted(bounds)
        widths = np.ones(len(encoded), np.uint8)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(vocabulary, encoded.indices.to_numpy(), bounds, widths)

    def with_runs(self) -> TokenizedTexts:
        """Insert after each word the runs that start with it, concatenated without spaces.

        A run is any two adjacent words of a text, or more if they fit in the window overlap.
        """
        max_widths = self._longest_runs()
        widths = (spread(max_widths)[1] + 1).astype(np.uint8)
        runs = (
            self._joined(max_widths >= n, n)
            for n in range(1, max_widths.max(initial=1) + 1)
        )
        encoded = pa.concat_arrays(list(runs)).dictionary_encode()
        pa.default_memory_pool().release_unused()
        token_ids = np.empty(len(widths), np.int32)
        token_ids[np.argsort(widths, kind="stable")] = encoded.indices.to_numpy()
        return TokenizedTexts(
            _LazyWordList(encoded.dictionary),
            token_ids,
            sizes_to_offsets(max_widths)[self.bounds],
            widths,
        )

    def _longest_runs(self) -> np.ndarray:
        lengths = np.fromiter(map(len, _decode_words(self.vocabulary)), np.int32)
        offsets = sizes_to_offsets(lengths[self.numbers])
        positions = np.arange(len(self.numbers))
        run_ends = np.maximum(
            offsets.searchsorted(offsets[:-1] + _STRIDE, "right") - 1, positions + 2
        )
        return (np.minimum(run_ends, self.bounds[self.owners + 1]) - positions).astype(
            np.uint8
        )

    def _joined(self, start_mask: np.ndarray, width: int) -> pa.LargeBinaryArray:
        words = pa.array(self.vocabulary, pa.large_binary())
        starts = np.flatnonzero(start_mask)
        parts = [words.take(self.numbers[starts + offset]) for offset in range(width)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", words.type))

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def highest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of non-empty texts and the position of each one's first maximum."""
        sizes = np.diff(self.bounds)
        text_indices = np.flatnonzero(sizes)
        maxima = np.maximum.reduceat(values, self.bounds[text_indices])
        max_positions = np.flatnonzero(values == np.repeat(maxima, sizes[text_indices]))
        return (
            text_indices,
            max_positions[max_positions.searchsorted(self.bounds[text_indices])],
        )

    def select(self, text_mask: np.ndarray) -> TokenizedTexts:
        bounds = sizes_to_offsets(np.diff(self.bounds)[text_mask])
        token_mask = text_mask[self.owners]
        return TokenizedTexts(
            self.vocabulary, self.numbers[token_mask], bounds, self.widths[token_mask]
        )

    def frequencies(self, labels: np.ndarray) -> np.ndarray:
        """Return document frequencies, indexed by label and token id."""
        counts = np.zeros((2, len(self.vocabulary)), np.int32)
        for label, (start, stop) in zip(labels, pairwise(self.bounds)):
            # NumPy increments a repeated index only once, so a token counts once per text.
            counts[label, self.numbers[start:stop]] += 1
        return counts


def _drop_near_duplicates(sample: LabelledSample) -> LabelledSample:
    """Drop texts whose word trigrams mostly appear in earlier texts.

    Otherwise, every rare word in a heavily duplicated toxic text would look like an insult.
    """
    tokens = TokenizedTexts.of(sample.texts)
    token_ids = tokens.numbers.astype(np.uint64)
    text_indices = tokens.owners
    trigrams = (token_ids[:-2] << 42) ^ (token_ids[1:-1] << 21) ^ token_ids[2:]
    _, first_indices, inverse = np.unique(
        trigrams, return_index=True, return_inverse=True
    )
    n_duplicates = np.bincount(
        text_indices[2:],
        text_indices[first_indices[inverse] + 2] < text_indices[2:],
        len(sample.labels),
    )
    keep_mask = 2 * n_duplicates <= np.diff(tokens.bounds)
    return replace(
        sample, texts=sample.texts.filter(keep_mask), labels=sample.labels[keep_mask]
    )


def _join_words(words: list[bytes]) -> str:
    return b" ".join(words).decode(errors="replace").lower()


def _decode_words(words: list[bytes]) -> list[str]:
    return _join_words(words).split(" ") if words else []


def _window_counts(lengths: np.ndarray) -> np.ndarray:
    return np.maximum((lengths - 1) // _STRIDE, 1)


def _extract_windows(words: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Return the sliding windows of all words and the offsets that group them by word."""
    decoded = _decode_words(words)
    counts = _window_counts(np.fromiter(map(len, decoded), np.int64))
    word_indices, window_indices = spread(counts)
    windows = np.array(decoded, object)[word_indices]
    is_long = counts[word_indices] > 1
    words_and_starts = zip(
        windows[is_long], (_STRIDE * window_indices[is_long]).tolist()
    )
    windows[is_long] = [
        word[start : start + _WINDOW_SIZE] for word, start in words_and_starts
    ]
    return windows.tolist(), sizes_to_offsets(counts)


def _window_spans(words: list[bytes]) -> tuple[WordSpans, np.ndarray]:
    """Like ``_extract_windows``, but return spans to avoid allocating a string per window."""
    symbols, starts, lengths = WordSpans.split(_join_words(words))
    counts = _window_counts(lengths)
    word_indices, window_indices = spread(counts)
    offsets = _STRIDE * window_indices
    windows = WordSpans(
        symbols,
        starts[word_indices] + offsets,
        np.minimum(lengths[word_indices] - offsets, _WINDOW_SIZE),
    )
    return windows, sizes_to_offsets(counts)


def _compute_margins(
    svm: KernelSvm, weight_table: np.ndarray, words: Sequence[bytes]
) -> np.ndarray:
    margins = np.empty(len(words))
    for start in range(0, len(words), _WORDS_PER_STEP):
        batch = slice(start, start + _WORDS_PER_STEP)
        windows, bounds = _window_spans(words[batch])
        margins[batch] = np.maximum.reduceat(
            svm.margins(windows, weight_table, _CLEAN_MARGIN), bounds[:-1]
        )
    return margins


def _max_margin_windows(svm: KernelSvm, words: list[bytes]) -> np.ndarray:
    """Return the highest-margin window of each word."""
    windows, bounds = _extract_windows(words)
    margins = svm.margins(windows, svm.table())
    max_indices = [
        start + margins[start:stop].argmax() for start, stop in pairwise(bounds)
    ]
    return np.array(windows, object)[max_indices]


def _build_initial_svm(
    kernel: SubsequenceKernel, toxic_words: list[bytes], clean_words: list[bytes]
) -> KernelSvm:
    """Build a model that scores by mean kernel similarity to toxic windows minus clean ones."""
    weight_table = np.zeros(kernel.n_codes, np.float32)
    for words, sign in ((toxic_words, 1), (clean_words, -1)):
        windows, _ = _extract_windows(words)
        for _, codes, values in kernel.features(windows):
            np.add.at(
                weight_table, codes.ravel(), values.ravel() * (sign / len(windows))
            )
    codes = np.flatnonzero(weight_table)
    return KernelSvm(kernel, codes, weight_table[codes], 0.0)


def _excess_margins(
    tokens: TokenizedTexts, margins: np.ndarray, decay: float
) -> np.ndarray:
    """Return each token's excess over the clean margin, applying the gap decay to runs above it."""
    excess = (margins - _CLEAN_MARGIN)[tokens.numbers]
    excess[(tokens.widths > 1) & (excess > 0)] *= decay
    return excess


def _build_calibration_features(
    tokens: TokenizedTexts, margins: np.ndarray, decay: float
) -> np.ndarray:
    """Build per-text features: an intercept, the log length and the top-k excess margins.

    Length is included because a long clean text is more likely to contain a high-scoring word by
    chance. The top-k tokens never overlap, so a word is not counted again in runs that contain it.
    """
    excess = np.maximum(_excess_margins(tokens, margins, decay), 0)
    positions = sizes_to_offsets(tokens.widths == 1).astype(np.int32)
    starts = positions[1:]
    stops = positions[1:] + tokens.widths
    word_counts = np.diff(positions[tokens.bounds])
    top_margins = np.zeros((len(word_counts), _TOP_K_WORDS))
    for rank in range(_TOP_K_WORDS):
        text_indices, max_indices = tokens.highest(excess)
        top_margins[text_indices, rank] = excess[max_indices]
        selected = np.repeat(max_indices, np.diff(tokens.bounds)[text_indices])
        excess[(starts < stops[selected]) & (starts[selected] < stops)] = 0
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(word_counts), top_margins]
    )


def _augment_with_insertions(words: np.ndarray, rng: np.random.Generator) -> list[str]:
    """Insert one letter into each word, either a random one or a repeat of the preceding one."""
    variants = []
    for word in words:
        position = rng.integers(1, max(len(word), 2))
        letter = rng.choice(
            [word[position - 1], string.ascii_lowercase[rng.integers(26)]]
        )
        variants.append(word[:position] + letter + word[position:])
    return variants


def _smoothed_frequency_ratios(
    frequencies: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each word's toxic-to-clean frequency ratio, smoothed towards 1 for rare words."""
    clean_counts, toxic_counts = frequencies
    odds = labels.mean() / (1 - labels.mean())
    return (toxic_counts + 1) / (clean_counts * odds + 1)


@dataclass(frozen=True)
class ToxicityDetector:
    """A word-level SVM with a logistic ``calibration`` of each text's top margins."""

    svm: KernelSvm
    calibration: np.ndarray

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> ToxicityDetector:
        return cls(KernelSvm.from_json(data["svm"]), np.array(data["calibration"]))

    def to_json(self) -> dict[str, Any]:
        return {"svm": self.svm.to_json(), "calibration": self.calibration.tolist()}

    def log_odds(self, tokens: TokenizedTexts) -> np.ndarray:
        margins = _compute_margins(self.svm, self.svm.table(), tokens.vocabulary)
        return (
            _build_calibration_features(tokens, margins, self.svm.kernel.decay)
            @ self.calibration
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text with the higher of its word-level and run-level probabilities.

    Far more clean runs than clean words resemble an insult, so a shared detector would miss
    obfuscated words. A model saved without ``by_run`` scores single words only.
    """

    by_word: ToxicityDetector
    by_run: ToxicityDetector | None

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> ToxicityModel:
        by_run = data.get("by_run")
        return cls(
            ToxicityDetector.from_json(data),
            by_run and ToxicityDetector.from_json(by_run),
        )

    def to_json(self) -> dict[str, Any]:
        return {
            **self.by_word.to_json(),
            "by_run": self.by_run and self.by_run.to_json(),
        }

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 using the full text; null is treated as empty."""
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.LargeBinaryArray) -> pa.DoubleArray:
        batch_log_odds = [
            self._log_odds(TokenizedTexts.of(batch))
            for batch in iter_text_slices(texts, _BYTES_PER_STEP)
        ]
        return pa.array(sigmoid(np.concatenate([np.zeros(0), *batch_log_odds])))

    def _log_odds(self, tokens: TokenizedTexts) -> np.ndarray:
        run_log_odds = (
            self.by_run.log_odds(tokens.with_runs()) if self.by_run else -np.inf
        )
        return np.maximum(self.by_word.log_odds(tokens), run_log_odds)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Fits a ``ToxicityModel`` on a bounded sample of labelled sentences or documents.

    Texts are split into sentences, and all sentences of a clean text are labelled clean. In a toxic
    text, a sentence is labelled toxic if it contains the word with the highest toxic-to-clean
    frequency ratio, or any word with a ratio of at least ``min_suspicion``. The rest are unlabelled.

    Each round fits the SVM on the top-scoring word of every toxic sentence and on words from clean
    sentences, then reselects the top words and adds the top-scoring clean words as hard negatives.
    A long word is represented by its highest-scoring window, regardless of position.
    If either class is missing, the model predicts the smoothed rate of label 1 for every text.

    Attributes:
        n_landmarks: number of landmarks; half are the most frequent positives, half hard negatives.
        n_variants: number of augmented positives, each created by inserting a letter.
        cost: penalty for one sentence's margin violation, relative to the regularisation term.
    """

    sample: SampleLimits = SampleLimits()
    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 600
    clean_words_per_round: int = 1500
    n_variants: int = 600
    rounds: int = 3
    cost: float = 3.0
    min_suspicion: float = 6.0
    seed: int = 0

    def fit(self, docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
        """Fit on texts whose ``doc_id`` has a ``label``, sampled by ``LabelledSample.draw``."""
        return self.fit_sample(LabelledSample.draw(docs_df, labels_df, self.sample))

    def fit_sample(self, sample: LabelledSample) -> ToxicityModel:
        sample = _drop_near_duplicates(sample)
        word_detector = self._fit_detector(self._without_phrases(sample), runs=False)
        return ToxicityModel(word_detector, self._fit_detector(sample, runs=True))

    def _without_phrases(self, sample: LabelledSample) -> LabelledSample:
        """Drop toxic texts where only runs reach ``min_suspicion``, as no word explains the label."""
        if not sample.has_both_classes:
            return sample
        tokens = TokenizedTexts.of(sample.texts).with_runs()
        is_toxic = sample.labels == 1
        frequency_ratios = _smoothed_frequency_ratios(
            tokens.frequencies(sample.labels), sample.labels
        )
        is_suspicious = (frequency_ratios >= self.min_suspicion)[tokens.numbers]
        text_indices = tokens.owners[is_suspicious]
        is_single_word = tokens.widths[is_suspicious] == 1
        keep_mask = ~(
            is_toxic
            & np.isin(
                np.arange(len(is_toxic)),
                np.setdiff1d(text_indices, text_indices[is_single_word]),
            )
        )
        population = sample.population * [1, keep_mask[is_toxic].mean()]
        return LabelledSample(
            sample.texts.filter(keep_mask), sample.labels[keep_mask], population
        )

    def _fit_detector(self, sample: LabelledSample, runs: bool) -> ToxicityDetector:
        sentence_lists = pc.split_pattern_regex(sample.texts, SENTENCE_END_PATTERN)
        sentences = TokenizedTexts.of(sentence_lists.flatten())
        if runs:
            sentences = sentences.with_runs()
        text_indices = sentence_lists.value_parent_indices().to_numpy()
        texts = sentences._replace(
            bounds=sentences.bounds[sentence_lists.offsets.to_numpy()]
        )
        frequencies = texts.frequencies(sample.labels)
        prior = np.array([sample.log_odds, *[0] * (1 + _TOP_K_WORDS)])
        if not frequencies.any(axis=1).all():
            empty_svm = KernelSvm(
                self.kernel, np.zeros(0, np.uint32), np.zeros(0), _CLEAN_MARGIN
            )
            return ToxicityDetector(empty_svm, prior)

        frequency_ratios = _smoothed_frequency_ratios(frequencies, sample.labels)
        is_clean = sample.labels[text_indices] == 0
        is_toxic = self._most_suspicious(sentences, texts, frequency_ratios) & ~is_clean
        svm = self._fit_sentences(
            sentences.select(is_toxic), frequency_ratios, frequencies[0]
        )

        margins = _compute_margins(svm, svm.table(), texts.vocabulary)
        is_labelled = is_toxic | is_clean
        text_features = _build_calibration_features(texts, margins, self.kernel.decay)
        sentence_features = _build_calibration_features(
            sentences, margins, self.kernel.decay
        )[is_labelled]
        sentence_weights = sample.weights[text_indices[is_labelled]]
        # Texts, texts padded with clean text, and sentences get equal total weight in calibration.
        features = [
            text_features,
            self._padded(text_features, sample),
            sentence_features,
        ]
        targets = [sample.labels, sample.labels, is_toxic[is_labelled]]
        weights = [
            sample.weights,
            sample.weights,
            sentence_weights * len(text_features) / sentence_weights.sum(),
        ]
        stacked = map(np.concatenate, (features, targets, weights))
        return ToxicityDetector(svm, fit_logistic(*stacked, prior))

    def _padded(self, features: np.ndarray, sample: LabelledSample) -> np.ndarray:
        """Return each text's features with a random clean text appended, which keeps its label."""
        rng = np.random.default_rng(self.seed)
        padding = rng.choice(features[sample.labels == 0], len(features))
        top_margins = -np.sort(-np.hstack([features[:, 2:], padding[:, 2:]]))[
            :, :_TOP_K_WORDS
        ]
        return np.column_stack(
            [features[:, 0], np.logaddexp(features[:, 1], padding[:, 1]), top_margins]
        )

    def _most_suspicious(
        self,
        sentences: TokenizedTexts,
        texts: TokenizedTexts,
        frequency_ratios: np.ndarray,
    ) -> np.ndarray:
        token_ratios = frequency_ratios[sentences.numbers]
        sentence_indices = sentences.owners
        is_suspicious = np.zeros(len(sentences.bounds) - 1, bool)
        is_suspicious[sentence_indices[texts.highest(token_ratios)[1]]] = True
        is_suspicious[sentence_indices[token_ratios >= self.min_suspicion]] = True
        return is_suspicious

    def _fit_sentences(
        self,
        toxic_sentences: TokenizedTexts,
        frequency_ratios: np.ndarray,
        clean_counts: np.ndarray,
    ) -> KernelSvm:
        rng = np.random.default_rng(self.seed)
        clean_ids = np.flatnonzero(clean_counts)
        # Sample the initial negatives in proportion to their frequency.
        negative_scores = clean_counts[clean_ids] / rng.exponential(size=len(clean_ids))
        word_scores, svm = frequency_ratios, None
        negatives: dict[tuple[int, str], int] = {}
        for round_no in range(1, self.rounds + 1):
            witness_ids = toxic_sentences.numbers[
                toxic_sentences.highest(
                    _excess_margins(toxic_sentences, word_scores, self.kernel.decay)
                )[1]
            ]
            positive_ids, inverse, toxic_counts = np.unique(
                witness_ids, return_inverse=True, return_counts=True
            )
            hard_negative_ids = clean_ids[
                np.argsort(-negative_scores, kind="stable")[
                    : self.clean_words_per_round
                ]
            ]
            words_by_class = [
                [toxic_sentences.vocabulary[i] for i in ids]
                for ids in (positive_ids, hard_negative_ids)
            ]
            svm = svm or _build_initial_svm(self.kernel, *words_by_class)
            toxic_windows, clean_windows = (
                _max_margin_windows(svm, words) for words in words_by_class
            )

            top_indices = np.argsort(-toxic_counts, kind="stable")[
                : self.n_landmarks // 2
            ]
            variants = _augment_with_insertions(
                toxic_windows[rng.choice(inverse, self.n_variants)], rng
            )
            negatives.update(
                zip(
                    zip(hard_negative_ids, clean_windows),
                    clean_counts[hard_negative_ids],
                )
            )
            variant_weights = np.full(
                len(variants), min(1.0, len(witness_ids) / max(len(variants), 1))
            )
            svm = KernelSvm.fit(
                self.kernel,
                [
                    *toxic_windows[top_indices],
                    *clean_windows[: self.n_landmarks - len(top_indices)],
                ],
                [*toxic_windows, *variants, *(window for _, window in negatives)],
                signs=np.repeat(
                    [1.0, -1.0], [len(positive_ids) + len(variants), len(negatives)]
                ),
                costs=self.cost
                * np.concatenate(
                    [toxic_counts, variant_weights, [*negatives.values()]]
                ),
            )
            if round_no < self.rounds:
                word_scores = _compute_margins(
                    svm, svm.table(), toxic_sentences.vocabulary
                )
                negative_scores = word_scores[clean_ids]
        return svm
