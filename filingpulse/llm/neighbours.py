"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, and vectors with similar pivot
rankings are likely to be close (Amato and Savino, "Approximate Similarity Search in Metric Spaces
Using Inverted Files"). A query reads the posting lists for its pivots, ranks candidates by
Spearman's footrule distance, and reranks them by exact cosine similarity.

The index is hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Each query block is cogrouped with each shard once, and only the top matches are emitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import (
    to_matrix,
    lengths_to_offsets,
    matrix_to_list_array,
    concat_ranges,
)
from filingpulse.llm.batches import Columns, ddl_to_arrow_schema, with_computed_columns
from filingpulse.llm.vectors import Vectors, choose_pivots, filter_valid_vectors
from filingpulse.operators.groups import deduplicate_by_key, salt
from filingpulse.sources.table import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``size`` materialized ``entries``: id, vector and ranked ``nearest`` pivots."""

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    size: int


class InvertedFiles:
    """A shard's inverted index, mapping each pivot to (row, rank in the row's prefix) postings."""

    def __init__(self, prefixes: np.ndarray, pivot_count: int) -> None:
        self._size, self._length = prefixes.shape
        pivot_order = np.argsort(prefixes.ravel(), kind="stable").astype(np.int32)
        self._rows, self._places = np.divmod(pivot_order, self._length)
        self._counts = np.bincount(prefixes.ravel(), minlength=pivot_count)
        self._starts = lengths_to_offsets(self._counts)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``prefix``; missing pivots rank just past it."""
        counts = self._counts[prefix]
        postings = concat_ranges(self._starts[prefix], counts)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(self._length), counts)
        )
        weighted_overlap = np.bincount(
            self._rows[postings], self._length - max_ranks, self._size
        )
        return self._length * (self._length + 1) - 2 * weighted_overlap


def _deduplicate_by_id(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    projected = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return deduplicate_by_key(projected, "id")


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, length: int
) -> DataFrame:
    def rank_pivots(column: pa.Array) -> Columns:
        distances = -Vectors(column).unit() @ pivots.T
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
        )
        return [
            matrix_to_list_array(
                np.take_along_axis(nearest, order, axis=1).astype(np.int16)
            )
        ]

    return with_computed_columns(
        vectors, rank_pivots, ["vector"], "nearest array<short>", chunk_bytes=1 << 17
    )


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    pivot_count: int = 4096,
    prefix_length: int = 128,
    seed: int = 0,
) -> PermutationIndex:
    """Index all valid rows, fitting the pivots on a sample of at most ``2 * pivot_count`` rows.

    A row is skipped if its integer id is null or its vector is null, is all zeros, has a mismatched
    dimension, or contains a null or non-finite value. Duplicate ids keep the vector that sorts
    first.
    """
    if not 1 <= pivot_count <= np.iinfo(np.int16).max or prefix_length < 1:
        raise ValueError(
            "An index has 1 to 32,767 pivots and a prefix of at least one."
        )
    vectors, _ = filter_valid_vectors(_deduplicate_by_id(embeddings, id_column, vector))
    pivots = choose_pivots(vectors, pivot_count, seed)
    length = min(prefix_length, len(pivots))
    entries, size = materialize(_with_nearest_pivots(vectors, pivots, length))
    return PermutationIndex(pivots, length, entries, size)


class _Shard:
    """One shard's vectors and their inverted index."""

    def __init__(self, entries: pa.Table, pivot_count: int) -> None:
        self._ids = entries["id"].to_numpy()
        self._vectors = Vectors(entries["vector"])
        self._files = InvertedFiles(
            to_matrix(entries["nearest"], np.int16), pivot_count
        )

    def search(
        self, queries: pa.Table, k: int, initial_fraction: float, exclude_self: bool
    ) -> Columns:
        """Return the query id, row id and cosine similarity of each query's top ``k`` matches."""
        query_ids = queries["id"].to_numpy()
        vectors = Vectors(queries["vector"])
        depth = max(8 * k, math.ceil(initial_fraction * len(self._ids)))
        matches = []
        for i, prefix in enumerate(to_matrix(queries["nearest"], np.int16)):
            pending = (
                self._ids != query_ids[i]
                if exclude_self
                else np.ones(len(self._ids), bool)
            )
            distances = self._files.footrule(prefix)
            matches.append(self._rerank(vectors, i, distances, pending, k, depth))
        rows, scores = map(np.concatenate, zip(*matches))
        return (
            np.repeat(query_ids, [len(top_rows) for top_rows, _ in matches]),
            self._ids[rows],
            scores,
        )

    def _rerank(
        self,
        queries: Vectors,
        query_index: int,
        distances: np.ndarray,
        pending: np.ndarray,
        k: int,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank by exact cosine, doubling ``depth`` until a batch fails to improve the top k."""
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        while pending.any():
            depth = min(depth, len(distances) - 1)
            batch = np.flatnonzero(
                pending & (distances <= np.partition(distances, depth)[depth])
            )
            pending[batch] = False
            rows = np.concatenate([top_rows, batch])
            cosines = np.concatenate(
                [scores, self._vectors.cosines(batch, queries, query_index)]
            )
            top_k = np.lexsort([self._ids[rows], -cosines])[:k]
            if len(batch) and (top_k < len(top_rows)).all():
                break
            top_rows = rows[top_k]
            scores = cosines[top_k]
            depth = 2 * depth
        return top_rows, scores


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    initial_fraction: float = 0.03,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine ``score``.

    Reranking starts with ``initial_fraction`` of each shard and doubles, with no cap, while results
    improve. Candidates with equal footrule distance are evaluated together. Score ties go to the
    smaller id. With ``exclude_self``, a query never matches its own id. Queries that
    ``build_index`` would skip return no rows, and those with fewer than ``k`` candidates return
    them all. Other columns are ignored. An empty index or query set returns no rows.
    """
    pivot_count, dimension = index.pivots.shape
    query_df, n_queries = filter_valid_vectors(
        _deduplicate_by_id(queries, id_column, vector), dimension
    )
    n_shards = index.size // shard_rows + 1
    n_blocks = n_queries // block_rows + 1
    query_df = _with_nearest_pivots(query_df, index.pivots, index.prefix_length)
    query_df = query_df.select(
        "*",
        _explode_range(n_shards).alias("shard"),
        salt("id", n_blocks).alias("block"),
    )
    entries = index.entries.select(
        "*",
        salt("id", n_shards).alias("shard"),
        _explode_range(n_blocks).alias("block"),
    )
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return schema.empty_table()
        matches = _Shard(shard, pivot_count).search(
            query_block, k, initial_fraction, exclude_self
        )
        return pa.table(list(matches), schema=schema)

    cogrouped = query_df.groupBy("shard", "block").cogroup(
        entries.groupBy("shard", "block")
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    ranked = cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA).withColumn(
        "rank", rank
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
