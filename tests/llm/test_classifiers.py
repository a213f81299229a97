"""Tests for labelled sampling and the quality and toxicity classifiers, using synthetic text."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from riskloom.llm.byte_network import ByteNetwork, ChunkLayout
from riskloom.llm.labelled import LabelledSample, SampleLimits
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.string_kernel import SubsequenceKernel
from riskloom.llm.toxicity import ToxicityClassifier, TokenizedTexts
from riskloom.operators.reshape import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, to_binary_array, documents, prose

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["blockhead", "nitwit", "dimwit", "scoundrel"]
CLASSIFIERS = [QualityClassifier(steps=20), ToxicityClassifier(rounds=2)]


def make_sample(texts: list[str], labels: list[int]) -> LabelledSample:
    return LabelledSample(
        to_binary_array(texts), np.array(labels), np.bincount(labels, minlength=2)
    )


def test_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [(n, f"{n:010}", "a") for n in range(300)] + [(None, "x", "a")]
    )
    rows = [(n, n % 2) for n in range(200)] + [
        (0, 1),
        (200, -1),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    labels = create_local_df(spark, rows, LABELS_SCHEMA)

    by_count = LabelledSample.draw(docs, labels, SampleLimits(per_class=30))
    assert np.bincount(by_count.labels).tolist() == [30, 30]
    assert by_count.population.tolist() == [99, 101]
    by_bytes = LabelledSample.draw(
        docs.repartition(5), labels, SampleLimits(n_bytes=400)
    )
    assert np.bincount(by_bytes.labels).tolist() == [20, 20]
    assert set(by_bytes.texts.to_pylist()) < set(by_count.texts.to_pylist())


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_fits_and_scores_edge_case_rows(spark, odd_docs, classifier):
    labels = create_local_df(
        spark, [(row[0], n % 2) for n, row in enumerate(EDGE_CASE_ROWS)], LABELS_SCHEMA
    )
    model = classifier.fit(odd_docs, labels)
    scored = odd_docs.withColumn("score", model.score("text")).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(
        row.score == pytest.approx(score_by_text[row.text or ""]) for row in scored
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, no_docs, classifier
):
    unlabelled_model = classifier.fit(
        no_docs, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert no_docs.select(unlabelled_model.score("text")).collect() == []
    single_class_model = classifier.fit_sample(
        make_sample(["a b", "c d", ""], [1, 1, 1])
    )
    for model, prior in ((unlabelled_model, 0.5), (single_class_model, 0.8)):
        scores = model.probabilities(to_binary_array(["", "some text"])).to_pylist()
        assert scores == pytest.approx([prior, prior])


def test_chunks_cover_all_byte_windows():
    texts = [bytes(range(size)) for size in (0, 3, 66, 67, 68, 131, 132, 250)]
    chunks = ChunkLayout.of(to_binary_array(text.decode("latin-1") for text in texts))
    for index, text in enumerate(text.decode("latin-1").encode() for text in texts):
        rows = chunks.symbols(slice(*chunks.bounds[index : index + 2])).T.tolist()
        actual = {tuple(row[i : i + 4]) for row in rows for i in range(64)}
        expected = {tuple(text[i : i + 4]) for i in range(len(text) - 3)}
        assert rows and expected == {window for window in actual if 256 not in window}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    template = ByteNetwork.untrained(5, 4, rng)
    network = ByteNetwork(*[rng.normal(0, 0.3, layer.shape) for layer in template])
    texts = to_binary_array(
        prose(n).encode("ascii", "ignore").decode()[:120] for n in (1, 2)
    )
    labels = np.array([0, 1])
    gradient = network.gradient(ChunkLayout.of(texts).symbols(slice(None)), labels)

    for name, layer, layer_grad in zip(network._fields, network, gradient):
        delta = rng.normal(0, 1e-7, layer.shape)
        logits = [
            network._replace(**{name: layer + d}).log_odds(texts)
            for d in (delta, -delta)
        ]
        loss_plus, loss_minus = (
            np.mean(np.logaddexp(0, z) - labels * z) for z in logits
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(layer_grad * delta), rel=1e-4
        )


def test_quality_classifier_separates_low_quality_text_from_prose():
    def make_junk(n: int) -> str:
        return (
            prose(n).replace(" ", " | ")
            if n % 2
            else (prose(n, 1).strip(".\n ") + " ") * 80
        )

    train_texts = [prose(n) for n in range(150)] + [
        make_junk(n) for n in range(150, 250)
    ]
    model = QualityClassifier(steps=200).fit_sample(
        make_sample(train_texts, [1] * 150 + [0] * 100)
    )
    test_seeds = range(1000, 1040)
    assert (
        min(model.probabilities(to_binary_array(map(prose, test_seeds))).to_pylist())
        > 0.5
    )
    assert (
        max(
            model.probabilities(to_binary_array(map(make_junk, test_seeds))).to_pylist()
        )
        < 0.3
    )
    assert (
        model.probabilities(to_binary_array([prose(1, 2000) + make_junk(1) * 200]))[
            0
        ].as_py()
        < 0.3
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((1, 4), 2, 0.5)]
)
def test_kernel_features_match_reference_implementation(kernel):
    def reference_features(word: str) -> Counter:
        padded, vector = f" {word} ", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    vector["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return vector

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    words = ["nitwit", "nitxwit", "a", "aaaaaaa", "bananas", "wétwit"]
    actual = [Counter() for _ in words]
    for batch in kernel.features(words):
        for row, codes, weights in zip(*batch):
            for code, weight in zip(codes, weights):
                actual[row][code] += weight
    reference = list(map(reference_features, words))
    for i, j in [*combinations(range(len(words)), 2), (3, 3)]:
        a, b = reference[i], reference[j]
        expected = dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))
        assert dot(actual[i], actual[j]) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("floor", [-0.5, 0.5])
def test_dot_products_above_floor_are_exact(floor):
    kernel = SubsequenceKernel()
    words = prose(1, 300).split()
    coefficients = (
        np.random.default_rng(0).normal(size=kernel.n_codes).astype(np.float32)
    )
    expected = np.zeros(len(words))
    for rows, codes, weights in kernel.features(words):
        expected[rows] = (coefficients[codes] * weights).sum(axis=1)
    actual = np.maximum(kernel.products(words, coefficients, floor), floor)
    assert actual == pytest.approx(np.maximum(expected, floor), abs=1e-5)


def test_exact_norms_for_words_above_floor_are_computed_in_one_batch():
    kernel = SubsequenceKernel()
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdef", k=6)) for _ in range(5000)]
    words[::100] = ["nitwit"] * 50
    coefficients = np.zeros(kernel.n_codes, np.float32)
    [(_, codes, values)] = kernel.features(["nitwit"])
    np.add.at(coefficients, codes.ravel(), values.ravel())
    norms = SubsequenceKernel._norms
    with mock.patch.object(
        SubsequenceKernel, "_norms", autospec=True, side_effect=norms
    ) as spy:
        products = kernel.products(words, coefficients, floor=0.5)
    assert products == pytest.approx(
        [float(word == "nitwit") for word in words], abs=1e-6
    )
    assert spy.call_count == 1


def test_obfuscated_words_are_normalised():
    tokenized = TokenizedTexts.of(
        to_binary_array(["A N.I.T-w1t!", "", "so d i m w i t", "x y"])
    )
    tokens = [tokenized.vocabulary[token_id].decode() for token_id in tokenized.numbers]
    assert tokens == ["a", "nitwit", "so", "dimwit", "x", "y"]
    assert tokenized.bounds.tolist() == [0, 2, 2, 4, 6]


def test_detects_insults_with_gaps_and_inserted_characters():
    rng = random.Random(0)
    toxic = [
        f"{prose(n, 6)} {rng.choice(INSULTS)} {prose(-n - 1000, 6)}" for n in range(120)
    ]
    clean = [prose(n, rng.choice([12, 400])) for n in range(200, 600)]
    model = ToxicityClassifier().fit_sample(
        make_sample(toxic + clean, [1] * 120 + [0] * 400)
    )

    obfuscated = (
        "blockxhead, niitwit, d.i.m.w.i.t, s c o u n d r e l, SC0UNDxREL, nit wit"
    )
    indexed_words = enumerate(obfuscated.split(", "))
    texts = [
        f"{prose(900 + n, 8)} {word} {prose(950 + n, 8)}" for n, word in indexed_words
    ]
    texts.append(prose(1, 5000) + " nitwit blockhead")
    assert min(model.probabilities(to_binary_array(texts)).to_pylist()) >= 0.7
    clean_test_texts = [prose(n) for n in range(2000, 2100)] + [""]
    assert max(model.probabilities(to_binary_array(clean_test_texts)).to_pylist()) < 0.3


def test_detects_insults_split_by_spaces():
    toxic = [f"{prose(n, 6)} {INSULTS[n % 4]} {prose(n + 1000, 6)}" for n in range(120)]
    clean = [prose(n, 12) for n in range(200, 600)]
    model = ToxicityClassifier().fit_sample(
        make_sample(toxic + clean, [1] * 120 + [0] * 400)
    )

    split_words = ["ni tw it", "bl oc kh ea d", "sc ou ndr el", "di m wi t"]
    texts = [
        f"{prose(900 + n, 8)} {word} {prose(950 + n, 8)}"
        for n, word in enumerate(split_words)
    ]
    assert min(model.probabilities(to_binary_array(texts)).to_pylist()) >= 0.7


def test_learns_toxic_phrase_made_of_non_toxic_words():
    def make_toxic(n: int) -> str:
        return f"{prose(n, 6)} get lost {prose(n + 1000, 6)}"

    def make_clean(n: int) -> str:
        return f"{prose(n, 4)} get {prose(n + 1000, 4)} lost {prose(n + 2000, 4)}"

    texts = [*map(make_toxic, range(120)), *map(make_clean, range(200, 600))]
    model = ToxicityClassifier().fit_sample(make_sample(texts, [1] * 120 + [0] * 400))
    test_seeds = range(700, 740)
    assert (
        min(
            model.probabilities(
                to_binary_array(map(make_toxic, test_seeds))
            ).to_pylist()
        )
        >= 0.7
    )
    assert (
        max(
            model.probabilities(
                to_binary_array(map(make_clean, test_seeds))
            ).to_pylist()
        )
        < 0.3
    )


def test_learns_insult_embedded_in_long_token():
    def make_token(n: int, infix: str = "") -> str:
        return ",".join(f"{prose(n, 14)} {infix} {prose(n + 1000, 5)}".split())

    def make_toxic(n: int) -> str:
        return make_token(n, INSULTS[n % 4])

    texts = [*map(make_toxic, range(120)), *map(make_token, range(200, 600))]
    model = ToxicityClassifier().fit_sample(make_sample(texts, [1] * 120 + [0] * 400))
    test_seeds = range(700, 740)
    assert (
        min(
            model.probabilities(
                to_binary_array(map(make_toxic, test_seeds))
            ).to_pylist()
        )
        >= 0.7
    )
    assert (
        max(
            model.probabilities(
                to_binary_array(map(make_token, test_seeds))
            ).to_pylist()
        )
        < 0.3
    )
