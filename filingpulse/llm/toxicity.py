"""Toxicity grading with cumulative-link ordinal regression on sparse text features.

All grades share one weight per feature and differ only in ordered thresholds (McCullagh,
"Regression Models for Ordinal Data"):

    P(grade > k) = sigmoid(features @ weights - thresholds[k])

The features are 64-bit hashes of a text's lowercased alphabetic words and their prefixes (stems).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import (
    segment_unique,
    lookup_sorted,
    to_list_array,
    parent_indices,
)
from filingpulse.llm.batches import (
    Columns,
    map_chunks,
    to_valid_utf8,
    with_computed_columns,
)
from filingpulse.llm.sampling import sample_rows
from filingpulse.llm.texts import Spans, TextBuffer, is_letter, build_shingle_sets
from filingpulse.operators.groups import broadcast_if_small
from filingpulse.sources.table import materialize

_STEM_BYTES = range(4, 9)
# A selected feature must at least double the odds that a text is toxic.
_MIN_ODDS_RATIO = 2
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.2


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _split_words(column: pa.Array) -> Spans:
    texts = TextBuffer(pc.utf8_lower(column))
    return texts.runs(is_letter(texts.data))


def _extract_features(words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and per-text offsets for whole words, then for stems of each length."""
    yield words.hashes(), words.bounds
    for length in _STEM_BYTES:
        words = words.where(words.lengths > length)
        stems = replace(words, lengths=np.full(len(words.starts), length))
        yield stems.hashes() + length, stems.bounds


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseRows:
        """Return the transposed matrix."""
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def _encode(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Encode each text as log1p feature counts, with its log1p word count in the last column."""
    words = _split_words(texts)
    width = len(vocabulary) + 1
    flat_indices = [np.arange(len(texts)) * width + len(vocabulary)]
    for hashes, offsets in _extract_features(words):
        found, positions = lookup_sorted(vocabulary, hashes)
        flat_indices.append(parent_indices(offsets)[found] * width + positions)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, width)
    counts[columns == len(vocabulary)] = words.counts()
    return SparseRows((len(texts), width), rows, columns, np.log1p(counts))


def ordinal_gradient(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    upper_grad = np.bincount(grades, -prob_above - gap_term, len(cutpoints) - 1)[:-1]
    lower_grad = np.bincount(grades, prob_below + gap_term, len(cutpoints) - 1)[1:]
    return prob_above - prob_below, upper_grad + lower_grad


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to ``grades``, which must be consecutive from 0.

    Maximizes the likelihood using Adam, with a ``ridge`` penalty on the weights. To keep the
    thresholds ordered, they are parameterized as the first threshold and the logs of the gaps.
    """
    width = features.shape[1]
    features_t = features.transposed()
    params = np.zeros(width + grades.max(initial=0))
    momentum = np.zeros_like(params)
    variance = np.zeros_like(params)

    def compute_gaps() -> np.ndarray:
        return np.concatenate([params[width : width + 1], np.exp(params[width + 1 :])])

    for step in range(1, _TRAINING_STEPS + 1):
        scores = features.times(params[:width])
        score_grad, threshold_grad = ordinal_gradient(
            scores, np.cumsum(compute_gaps()), grades
        )
        gap_grad = np.cumsum(threshold_grad[::-1], dtype=float)[::-1]
        gap_grad[1:] *= compute_gaps()[1:]
        gradient = np.concatenate(
            [features_t.times(score_grad) + ridge * params[:width], gap_grad]
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-3)
        )
        params -= step_size * momentum
    return params[:width], np.cumsum(compute_gaps())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression model for toxicity.

    ``markers`` holds the sorted feature hashes, ``weights`` has one entry per feature plus one for
    text length, and ``thresholds`` holds the cutpoints between ``grades``.
    """

    markers: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def assess(self, texts: pa.Array) -> Columns:
        """Predict each text's expected grade, median grade and probability of a grade above 0."""
        scores = _encode(texts, self.markers).times(self.weights)
        prob_above = _sigmoid(scores[:, None] - self.thresholds)
        expected = self.grades[0] + prob_above @ np.diff(self.grades)
        prob_at_least = np.column_stack(
            [np.ones(len(texts)), prob_above, np.zeros(len(texts))]
        )
        prob_toxic = prob_at_least[:, np.searchsorted(self.grades, 1)]
        return (
            expected,
            self.grades[(prob_above >= 0.5).sum(axis=1)].astype(np.int32),
            prob_toxic,
        )


def _minhash_signatures(texts: pa.Array) -> Columns:
    """Compute a bottom-k MinHash signature per text. Near-duplicates usually share a signature."""
    words = _split_words(texts)
    hashes, offsets = build_shingle_sets(words.hashes(), words.bounds, 5)
    return [
        [hashes[start:end][:2].tobytes() for start, end in zip(offsets, offsets[1:])]
    ]


def _count_features(texts: pa.Array, grades: pa.Array) -> Iterator[Columns]:
    is_toxic = grades.to_numpy() > 0
    for features in _extract_features(_split_words(texts)):
        hashes, offsets = segment_unique(*features)
        distinct, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        yield distinct, counts, np.bincount(
            inverse[is_toxic[parent_indices(offsets)]], None, len(counts)
        )


def _select_features(examples: DataFrame, min_g_statistic: float) -> np.ndarray:
    """Select features positively associated with toxicity, using a likelihood-ratio test."""
    base_rate = examples.agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0]
    if not base_rate or base_rate == 1:
        return np.zeros(0, np.int64)
    partial_counts = map_chunks(
        examples, _count_features, "feature long, texts long, toxic long", 4 << 20
    )
    totals = partial_counts.groupBy("feature").agg(
        *(F.sum(x).alias(x) for x in ("texts", "toxic"))
    )
    num_texts = F.col("texts")
    num_toxic = F.col("toxic")

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (num_texts * expected_rate))
        ).otherwise(0.0)

    g_statistic = g_test_term(num_toxic, base_rate) + g_test_term(
        num_texts - num_toxic, 1 - base_rate
    )
    meets_odds_ratio = (
        num_toxic * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (num_texts - num_toxic) * base_rate
    )
    selected = totals.where(meets_odds_ratio & (g_statistic >= min_g_statistic))
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the bounded sample to the driver as a sparse feature matrix and its grades."""

    def encode_batch(texts: pa.Array) -> Columns:
        encoded = _encode(texts, vocabulary)
        offsets = np.searchsorted(encoded.rows, np.arange(len(texts) + 1))
        return to_list_array(encoded.columns, offsets), to_list_array(
            encoded.values, offsets
        )

    encoded = with_computed_columns(
        examples, encode_batch, ["text"], "columns array<long>, values array<double>"
    )
    table = encoded.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    shape = len(table), len(vocabulary) + 1
    return (
        SparseRows(shape, *(array.to_numpy() for array in coo_arrays)),
        table["grade"].to_numpy(),
    )


def _grade_by_feature_count(
    features: SparseRows, flags: np.ndarray, levels: int, ridge: float
) -> np.ndarray:
    """Bin flagged texts into ``levels`` grades by quantiles of their high-weight feature counts."""
    weights, _ = fit_cumulative_link(features, flags.astype(int), ridge)
    is_predictive = np.append(weights[:-1] > weights[:-1].max(initial=0) / 4, False)
    feature_counts = replace(features, values=np.rint(np.expm1(features.values))).times(
        is_predictive
    )
    cutpoints = np.quantile(feature_counts[flags], np.arange(1, levels) / levels)
    return np.where(flags, 1 + np.searchsorted(cutpoints, feature_counts), 0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    text: str = "text",
    id_column: str = "doc_id",
    flag_levels: int | None = None,
    max_examples: int = 30_000,
    min_g_statistic: float = 12.0,
    ridge: float = 0.2,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``docs`` graded in ``labels``, where 0 is clean and higher is more toxic.

    For binary labels, ``flag_levels`` splits the flagged texts into that many grades of roughly
    equal size, based on how much of the learned toxic vocabulary they contain.

    Training uses a uniform sample of at most ``max_examples`` labelled ids. Spark counts all their
    features and keeps those whose G statistic for toxicity is at least ``min_g_statistic``.
    Null ids and null or negative grades are ignored. Exact and near-duplicates count once per
    grade. With fewer than two grades, the model always predicts the observed grade, or 0 if none.
    """
    graded = labels.select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
    )
    sampled_labels = sample_rows(
        graded.where("id IS NOT NULL AND grade >= 0"), max_examples, seed
    )
    texts = docs.select(F.col(id_column).alias("id"), to_valid_utf8(text).alias("text"))
    sample = texts.join(broadcast_if_small(sampled_labels, max_examples), "id")
    # Deduplicate first, or every word of a heavily duplicated toxic text would become a feature.
    with_signatures = with_computed_columns(
        sample, _minhash_signatures, ["text"], "signature binary"
    )
    deduplicated = with_signatures.groupBy("signature", "grade").agg(
        F.min("text").alias("text")
    )
    examples, _ = materialize(deduplicated.select("text", "grade"))
    vocabulary = _select_features(examples, min_g_statistic)
    features, targets = _build_design_matrix(examples, vocabulary)
    if flag_levels and targets.any():
        targets = _grade_by_feature_count(features, targets > 0, flag_levels, ridge)
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, ranks, ridge)
    return ToxicityModel(
        vocabulary, weights, thresholds, grades if len(grades) else np.zeros(1, int)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic_score`` (0 to 1).

    Scores depend only on the full text, so identical texts score the same. Null texts are scored
    as empty strings, duplicate rows are preserved, and empty input gives empty output. Existing
    columns with the output names are replaced; all others pass through.
    """
    output_schema = "severity double, grade int, toxic_score double"
    return with_computed_columns(
        docs, model.assess, [to_valid_utf8(text)], output_schema
    )
