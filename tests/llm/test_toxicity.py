"""Tests for the ordinal regression likelihood and for toxicity grading on held-out texts."""

import random
from pathlib import Path

import numpy as np
import pytest

from filingpulse.llm import queries, toxicity
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import read_rows, values

# Synthetic insult stems by toxicity grade; each can take any suffix.
INSULTS = {0: [], 1: ["grumb"], 3: ["grumb", "zorgl"]}


def generate_graded_texts(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        grade = list(INSULTS)[doc_id % 3]
        insults = [
            f"{stem.title()}{generate_text(rng, 1)}!"
            for stem in INSULTS[grade] * rng.randint(1, 3)
        ]
        yield doc_id, " ".join(
            [generate_text(rng, rng.randint(20, 150)), *insults]
        ), grade


def fit(spark, rows, **options):
    labels_df = table(
        spark, "labels", [(doc_id, None, grade) for doc_id, _, grade in rows]
    )
    return toxicity.fit_toxicity_model(
        documents(spark, [r[:2] for r in rows]), labels_df, **options
    )


def test_ordinal_gradient_matches_finite_differences():
    grades = np.array([0, 1, 2, 3, 1, 2])

    def loss(params):
        thresholds = np.concatenate([[-np.inf], params[6:], [np.inf]])
        cdf = 1 / (1 + np.exp(params[:6] - thresholds[[grades, grades + 1]]))
        return -np.log(cdf[1] - cdf[0]).sum()

    params = np.array([0.3, -2, 1, 0.5, 4, 0, -1, 0.5, 2])
    numeric = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(9) * 1e-6
    ]
    analytic = np.concatenate(toxicity.ordinal_gradient(params[:6], params[6:], grades))
    assert analytic == pytest.approx(numeric, abs=1e-6)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(5)
    dense = rng.normal(size=(5000, 3))
    grades = np.searchsorted([-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=5000))
    features = toxicity.SparseRows(dense.shape, *dense.nonzero(), dense.ravel())
    weights, thresholds = toxicity.fit_cumulative_link(features, grades, ridge=0)
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.12)


def test_grades_held_out_texts_and_scores_edge_cases_as_clean(spark):
    edge_cases = [
        (*row, grade) for row, grade in zip(make_edge_case_rows(), [0, None, -1] * 4)
    ]
    model = fit(spark, [*generate_graded_texts(1, 400), *edge_cases], max_examples=300)
    held_out = list(generate_graded_texts(2, 90))
    rows = [row[:2] for row in held_out] + make_edge_case_rows()
    predictions = toxicity.with_toxicity(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in predictions}

    assert len(predictions) == len(rows) and (np.diff(model.thresholds) > 0).all()
    assert np.mean([by_id[n].grade == grade for n, _, grade in held_out]) >= 0.95
    assert np.mean([abs(by_id[n].severity - grade) for n, _, grade in held_out]) < 0.25
    assert all(
        by_id[n].grade == 0 and by_id[n].toxic_score < 0.5
        for n, _ in make_edge_case_rows()
    )
    assert_extra_columns_preserved(predictions)


def test_binary_labels_yield_grades_by_insult_count(spark):
    model = fit(
        spark,
        [(n, t, min(g, 1)) for n, t, g in generate_graded_texts(3, 300)],
        flag_levels=2,
    )
    texts = [
        (n, generate_text(random.Random(0), 60) + " grumbka" * n) for n in (0, 1, 9)
    ]
    scored_df = toxicity.with_toxicity(documents(spark, texts), model)
    assert values(scored_df, "doc_id", "grade") == [(0, 0), (1, 1), (9, 2)]


@pytest.mark.parametrize(
    ("grades", "result"), [([], (0, 0, 0)), ([0], (0, 0, 0)), ([2], (2, 2, 1))]
)
def test_prediction_is_constant_with_fewer_than_two_training_grades(
    spark, grades, result
):
    model = fit(spark, [(n, "some text", grade) for n, grade in enumerate(grades)])
    scored_df = toxicity.with_toxicity(
        documents(spark, [(1, "other"), (2, None)]), model
    )
    assert values(scored_df, "severity", "grade", "toxic_score") == [result] * 2


def test_toxicity_meets_recall_and_false_positive_targets(spark, sample_dir):
    input_dir = Path(sample_dir).with_name("sf0.1")
    by_id = {
        row.doc_id: row for row in queries.toxicity_grades(spark, input_dir).collect()
    }
    held_out = [
        row for row in read_rows(input_dir, "labels") if by_id[row["doc_id"]].held_out
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                by_id[row["doc_id"]].predicted
                for row in held_out
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.9
