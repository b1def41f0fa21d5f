"""Shared embedding utilities: vector validation, exact cosine similarity and pivot selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import to_matrix
from filingpulse.llm.sampling import sample_rows


def filter_valid_vectors(
    df: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a non-null ``id`` and a finite, non-zero ``vector``, and their count.

    Only vectors of length ``dimension`` are kept. It defaults to the most frequent length, with
    ties going to the shortest.
    """
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    is_non_zero = F.exists("vector", lambda component: component != 0)
    valid_rows = df.where(F.col("id").isNotNull() & is_finite & is_non_zero)
    if dimension is not None:
        valid_rows = valid_rows.where(F.size("vector") == dimension)
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    length, count = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    return valid_rows.where(F.size("vector") == length), count


class Vectors:
    """A non-empty column of valid vectors in double precision.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its
    squared norm from overflowing or underflowing.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        matrix = to_matrix(column)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        self.matrix = np.ldexp(matrix, -exponents)
        self.squares = (self.matrix * self.matrix).sum(axis=1)

    def unit(self) -> np.ndarray:
        """Return the L2-normalized vectors."""
        return self.matrix / np.sqrt(self.squares)[:, None]

    def cosines(
        self, indices: np.ndarray, other: Vectors, other_indices: np.ndarray | int
    ) -> np.ndarray:
        """Return the cosine similarity of each given pair of rows.

        Identical pairs give bitwise-identical results regardless of their position.
        """
        dot_products = (self.matrix[indices] * other.matrix[other_indices]).sum(axis=1)
        return np.clip(
            dot_products
            / np.sqrt(self.squares[indices] * other.squares[other_indices]),
            -1,
            1,
        )


def choose_pivots(vectors: DataFrame, max_pivots: int, seed: int = 0) -> np.ndarray:
    """Select at most ``max_pivots`` unit vectors by farthest-first traversal.

    Keeps half of a sample of at most ``2 * max_pivots`` distinct vectors, so a cluster of
    near-duplicates yields one pivot, and the first few pivots are well spread on their own.
    """
    sampled_rows = sample_rows(vectors.select("vector"), 2 * max_pivots, seed)
    sample = (
        sampled_rows.withColumn("order", F.xxhash64("vector"))
        .toArrow()
        .sort_by("order")
    )
    if not len(sample):
        return np.zeros((0, 0))
    points = Vectors(sample["vector"]).unit()
    points_f32 = points.astype(np.float32)
    max_similarity = np.full(len(points), -np.inf, np.float32)
    pivot_indices = []
    for _ in range((len(points) + 1) // 2):
        pivot_indices.append(max_similarity.argmin())
        np.maximum(
            max_similarity,
            points_f32 @ points_f32[pivot_indices[-1]],
            out=max_similarity,
        )
        max_similarity[pivot_indices[-1]] = np.inf
    return points[pivot_indices]
