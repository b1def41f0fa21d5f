"""A calibrated quality classifier using Gaussian-kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines")
approximate the kernel with a fixed-width linear model. Its normal equations are sums over examples,
so training uses every labelled document and only aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import to_matrix, matrix_to_list_array
from filingpulse.llm.batches import sum_over_rows, to_valid_utf8, with_computed_columns
from filingpulse.llm.statistics import STATISTICS, compute_text_statistics
from filingpulse.sources.table import materialize

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 20_000
# Z-score clipping limit and standard deviation floor used to standardise the statistics.
_MAX_Z_SCORE = 6.0
_MIN_STD = 0.02
_SCORE_BINS = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised rows."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        frequencies: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-distance ** 2 / (2 * bandwidth ** 2))``."""
        samples = np.random.default_rng(seed).normal(size=(len(mean), frequencies))
        return cls(mean, std, samples / bandwidth)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (rows - self.mean) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text would be labelled high quality."""
        raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return np.interp(raw_scores, self.ridge_scores, self.probabilities)


def fit_isotonic_curve(
    examples: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on the bins; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([examples, score_sums, label_sums])[examples > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, scores, labels = np.array(pools or [[1.0, 0.0, 0.5]]).T
    return scores / counts, labels / counts


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's statistics, label and fold without shuffling its text."""
    doc_stats = with_computed_columns(
        docs,
        lambda texts: [matrix_to_list_array(compute_text_statistics(texts))],
        ["text"],
        "row array<double>",
    )
    mean_labels = (
        labels.where("label IN (0, 1)").groupBy("id").agg(F.avg("label").alias("label"))
    )
    # Assign duplicates to the same fold to prevent data leakage during calibration.
    fold = F.pmod(F.xxhash64("row"), F.lit(_NUM_FOLDS)).alias("fold")
    examples, count = materialize(
        doc_stats.join(mean_labels, "id").select("row", "label", fold)
    )
    return examples.coalesce(count // _EXAMPLES_PER_TASK + 1)


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def compute_power_sums(rows: pa.Array) -> np.ndarray:
        return np.array([(to_matrix(rows) ** power).sum(axis=0) for power in range(3)])

    sums = sum_over_rows(
        examples.select("row"), compute_power_sums, (3, len(STATISTICS))
    )
    _, mean, mean_square = sums / np.maximum(sums[0], 1)
    return mean, np.sqrt(np.maximum(mean_square - mean**2, _MIN_STD**2))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""

    def compute_partial_sums(
        rows: pa.Array, labels: pa.Array, folds: pa.Array
    ) -> np.ndarray:
        augmented = np.column_stack([features(to_matrix(rows)), labels.to_numpy()])
        by_fold = (augmented[folds.to_numpy() == fold] for fold in range(_NUM_FOLDS))
        return np.array([matrix[:, :-1].T @ matrix for matrix in by_fold])

    n_features = 2 * features.frequencies.shape[1]
    return sum_over_rows(
        examples, compute_partial_sums, (_NUM_FOLDS, n_features, n_features + 1)
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve to out-of-fold scores."""
    n_bins = len(_SCORE_BINS) + 1

    def compute_bin_totals(
        rows: pa.Array, labels: pa.Array, folds: pa.Array
    ) -> np.ndarray:
        scores = (features(to_matrix(rows)) * cv_weights[folds.to_numpy()]).sum(axis=1)
        bin_ids = np.searchsorted(_SCORE_BINS, scores)
        return np.array(
            [np.bincount(bin_ids, x, n_bins) for x in (None, scores, labels.to_numpy())]
        )

    return fit_isotonic_curve(*sum_over_rows(examples, compute_bin_totals, (3, n_bins)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    id_column: str = "doc_id",
    frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all ``docs`` whose id has a ``label`` of 0 or 1 in ``labels``.

    Other label values and null ids are ignored, and multiple labels per id are averaged. With no
    training examples, the model always predicts 0.5; with a single class, it predicts that class.
    """
    examples = _build_training_examples(
        docs.select(F.col(id_column).alias("id"), to_valid_utf8(text).alias("text")),
        labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
        ),
    )
    features = FourierFeatures.draw(
        *_compute_mean_and_std(examples), frequencies, bandwidth, seed
    )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
        )

    fold_equations = _build_normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [solve_ridge(total - held_out) for held_out in fold_equations]
    )
    return QualityModel(
        features, solve_ridge(total), *_calibrate(examples, features, cv_weights)
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``quality_score`` in [0, 1] based only on the text. Null text is treated as empty.

    Texts are never truncated, and identical texts get the same score. An existing ``quality_score``
    column is overwritten; all other columns are preserved. Empty input returns no rows.
    """
    return with_computed_columns(
        docs,
        lambda texts: [model.score(texts)],
        [to_valid_utf8(text)],
        "quality_score double",
    )
