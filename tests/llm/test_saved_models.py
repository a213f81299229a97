"""Tests for corpus model persistence. All toxic text and PII are synthetic."""

from __future__ import annotations

import pytest

from riskloom.llm import jobs
from riskloom.llm.pii import PiiDetector
from riskloom.llm.quality_classifier import QualityClassifier, QualityModel
from riskloom.llm.saved_models import load_or_fit
from riskloom.llm.toxicity import ToxicityClassifier, ToxicityModel
from tests.llm.corpus import to_binary_array, documents, prose
from tests.llm.test_classifiers import make_sample

TEXTS = [prose(n, 12) + " nitwit" * (n % 2) for n in range(40)]
SAMPLE = make_sample(TEXTS, [n % 2 for n in range(40)])


@pytest.mark.parametrize(
    ("job", "kind", "classifier"),
    [
        (jobs.quality_scores, QualityModel, QualityClassifier(steps=20)),
        (jobs.toxicity_scores, ToxicityModel, ToxicityClassifier(rounds=1)),
    ],
)
def test_saved_classifier_scores_unlabelled_documents(
    spark, folder, job, kind, classifier
):
    model_dir = folder.path_of("models")
    model = load_or_fit(spark, model_dir, kind, lambda: classifier.fit_sample(SAMPLE))
    folder.write(
        "documents.parquet", documents(spark, [(*row, "a") for row in enumerate(TEXTS)])
    )

    scores = [
        row.score
        for row in sorted(job(spark, folder.path, model_dir=model_dir).collect())
    ]
    assert len(set(scores)) > 1
    assert scores == pytest.approx(
        model.probabilities(to_binary_array(TEXTS)).to_pylist(), abs=1e-12
    )


def test_refits_saved_model_only_if_file_is_truncated(spark, folder):
    docs_df = documents(spark, [(1, "Dear Anna Example, call 555-010-0199.", "a")])
    folder.write_bytes("PiiDetector.json", b'{"weights": [')
    model = load_or_fit(
        spark, folder.path, PiiDetector, lambda: PiiDetector.fit(docs_df, 0.6)
    )
    assert load_or_fit(spark, folder.path, PiiDetector, pytest.fail) == model
