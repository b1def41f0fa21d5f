"""Tests for the quality classifier's kernel approximation, calibration and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from filingpulse.llm import quality, queries
from filingpulse.llm.statistics import compute_text_statistics
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import read_rows, values


def make_labelled_texts(count):
    """Generate normal prose (label 1) and noisy uppercase or repetitive text (label 0)."""
    rng = random.Random(1)
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 40,
    ]
    texts = (
        transforms[n % 4](generate_text(rng, rng.randint(20, 200)))
        for n in range(count)
    )
    return [(n, text, int(n % 4 < 2)) for n, text in enumerate(texts)]


def fit(spark, rows, **options):
    labels = table(spark, "labels", [(doc_id, label) for doc_id, _, label in rows])
    return quality.fit_quality_model(
        documents(spark, [row[:2] for row in rows]), labels, **options
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = quality.FourierFeatures.draw(
        np.zeros(5), np.ones(5), 20_000, 2.0, seed=1
    )(points)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert features @ features.T == pytest.approx(np.exp(-(distances**2) / 8), abs=0.03)


def test_isotonic_curve_is_optimal_non_decreasing_fit():
    labels = (np.random.default_rng(2).random(40) < np.linspace(0, 1, 40)).astype(float)
    _, levels = quality.fit_isotonic_curve(np.ones(40), np.arange(40.0), labels)
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    assert levels == pytest.approx(sorted(set(expected)))


def test_aggregated_normal_equations_match_direct_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 10)
    rows = make_labelled_texts(80)
    model = fit(spark, rows, frequencies=16, ridge=0.5)
    features = model.features(
        compute_text_statistics(pa.array([text for _, text, _ in rows]))
    )
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(32), features.T @ [r[2] for r in rows]
    )
    assert model.weights == pytest.approx(expected)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    edge_case_rows = [
        (*row, label) for row, label in zip(make_edge_case_rows(), [0, None, 7] * 4)
    ]
    model = fit(spark, make_labelled_texts(80) + edge_case_rows)
    actual = quality.with_quality_score(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    scores = {row.text: row.quality_score for row in actual}
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])
    assert_extra_columns_preserved(actual)
    assert quality.with_quality_score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1], 1.0), ([0, 0], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit(spark, [(n, "some text", label) for n, label in enumerate(labels)])
    scored_df = quality.with_quality_score(
        documents(spark, [(1, "other"), (2, None)]), model
    )
    assert values(scored_df, "quality_score") == [score, score]


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (assign_fold(n, 5) == 0) for n, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    held_out = [
        row
        for row in read_rows(sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        >= 0.97
    )
