"""Tests comparing nearest neighbour search and the range join with brute-force results."""

import numpy as np
import pytest

from filingpulse.llm import neighbours, queries, queries_sql, range_join
from tests.llm.corpus import (
    run_corpus_sql,
    cosines,
    compute_degrees_and_components,
    table,
)
from tests.support import assert_same_rows, read_rows, values

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, NAN],
    [INF, 1.0],
    [1.0, 0.0, 0.0],
]


def embeddings(spark, rows):
    return table(spark, "embeddings", rows)


def compute_recall(rows, vectors, query_ids):
    """Validate the ranks and scores of the result rows and return recall@5."""
    exact = cosines(vectors) - 3 * np.eye(len(vectors))
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (query, n) for query in query_ids for n in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [exact[r[0], r[2]] for r in rows], 1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    return np.mean([row.vec_id in np.argsort(-exact[row.query_id])[:5] for row in rows])


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(40)])
    ranks = np.full((40, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    distances = neighbours.InvertedFiles(prefixes, 12).footrule(prefixes[7])
    assert distances.tolist() == np.abs(ranks - ranks[7]).sum(axis=1).tolist()


def test_recall_across_shards_and_blocks_with_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 48))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(df),
        df.where("vec_id % 50 = 0"),
        shard_rows=1100,
        block_rows=25,
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 50)) >= 0.9


def test_nearest_embeddings_recall_on_sample(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(
            actual, np.array([r["embedding"] for r in rows]), range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_breaks_ties_by_smallest_id_and_skips_invalid_rows(spark):
    collinear_rows = [(n, [2.0**n, 0.0]) for n in range(-900, 900, 20)]
    df = embeddings(
        spark,
        [
            *collinear_rows,
            *collinear_rows,
            *enumerate(INVALID_VECTORS, start=1),
            (None, [1.0, 0.0]),
        ],
    )
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(df), df.where("vec_id BETWEEN 0 AND 9"), k=3
    )
    assert values(result_df) == [
        (0, 1, -900, 1.0),
        (0, 2, -880, 1.0),
        (0, 3, -860, 1.0),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    df = embeddings(spark, [(n, [1.0, n - 1.0]) for n in range(count)])
    result_df = neighbours.find_nearest_neighbours(neighbours.build_index(df), df)
    assert result_df.count() == count * (count - 1)


@pytest.mark.parametrize(
    ("dimension", "min_cosine"), [(3, 0.995), (6, 0.93), (40, 0.45)]
)
def test_range_join_is_exact_across_cells_and_tiles(spark, dimension, min_cosine):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(900, dimension))
    labels = rng.choice([1, 1, 1, 2], 900)
    vectors[::3] = vectors[0] + 0.1 * vectors[::3]
    vectors[::10] = vectors[1]
    df = embeddings(spark, zip(range(900), vectors.tolist(), labels.tolist()))
    result_df = range_join.cluster_similar_vectors(
        df, min_cosine, "label", cell_rows=30, block_rows=90
    )

    adjacency = (cosines(vectors) >= min_cosine) & (labels == labels[:, None])
    expected = compute_degrees_and_components(range(900), adjacency)
    assert values(result_df) == [
        (n, *result, result[1] == n) for n, result in expected.items()
    ]


def test_clustered_vectors_are_assigned_to_few_cells():
    rng = np.random.default_rng(3)
    points = np.tile(rng.normal(size=(50, 64)), (20, 1)) + 0.3 * rng.normal(
        size=(1000, 64)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    _, cell_mask = range_join.assign_cells(
        unit_vectors, unit_vectors[:50], np.full(1000, 50), 0.93
    )
    assert cell_mask.sum() < 1100


def test_cosine_threshold_is_inclusive_and_invalid_rows_are_not_linked(spark):
    rows = [
        (10, [1.0, 0.0], 1),
        (10, [1.0, 0.0], 1),
        (11, [3.0, 4.0], 1),
        (12, [3.0, -4.0001], 1),
    ]
    rows += [(13, [1.0, 0.0], None), (14, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    result_df = range_join.cluster_similar_vectors(
        embeddings(spark, rows), 0.6, "label"
    )
    singletons = [(n, 0, n, True) for n in [*range(len(INVALID_VECTORS)), 12, 13, 14]]
    assert values(result_df) == sorted(
        [*singletons, (10, 1, 10, True), (11, 1, 10, False)]
    )


def test_duplicate_embeddings_match_sql_on_sample(spark, sample_dir):
    actual = queries.duplicate_embeddings(spark, sample_dir).collect()
    assert_same_rows(
        actual, run_corpus_sql(sample_dir, queries_sql.DUPLICATE_EMBEDDINGS)
    )
