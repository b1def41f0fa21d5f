"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from filingpulse.llm import near_duplicates, queries, queries_sql, token_groups
from filingpulse.operators import groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    run_corpus_sql,
    documents,
    compute_degrees_and_components,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, values


def make_near_duplicate_texts():
    """Generate edit chains, a dense cluster, and texts sharing a prefix or two-word vocabulary."""
    rng, texts = random.Random(6), []

    def apply_random_edit(words):
        pos = rng.randrange(len(words) + 1)
        return (
            words[:pos]
            + generate_text(rng, rng.randrange(3)).split()
            + words[pos + rng.randrange(2) :]
        )

    for _ in range(25):
        words = generate_text(rng, rng.choice([2, 6, 30, 120])).split()
        for _ in range(rng.randrange(1, 9)):
            words = apply_random_edit(words)
            texts.append(words)
    cluster_base = generate_text(rng, 90).split()
    shared_prefix = generate_text(rng, 60).split()
    texts += [apply_random_edit(cluster_base) for _ in range(150)]
    texts += [
        shared_prefix + generate_text(rng, rng.randrange(25)).split() for _ in range(60)
    ]
    texts += [rng.choices("aAb", k=rng.randrange(25)) for _ in range(80)]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n\t"]).join(words) for words in texts]


def cluster_brute_force(texts, similarity, width):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    threshold = Fraction(str(similarity))
    adjacency = np.array(
        [
            [bool(a) and len(a & b) >= threshold * len(a | b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    results = compute_degrees_and_components(range(len(shingle_sets)), adjacency)
    return [
        (n, len(shingle_sets[n]), component, degree)
        for n, (degree, component) in results.items()
    ]


@pytest.mark.parametrize(
    ("similarity", "width", "group_size"),
    [(0.9, 3, 128), (0.8, 5, 7), (0.5, 1, 2), (1.0, 2, 128)],
)
def test_clusters_match_brute_force_for_any_group_size(
    spark, monkeypatch, similarity, width, group_size
):
    if group_size == 7:
        monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(token_groups, "_CELLS_PER_PART", 3)
    texts = make_near_duplicate_texts()
    docs = documents(spark, enumerate(texts))
    result_df = near_duplicates.cluster_similar_documents(
        docs, similarity, width, group_size=group_size
    )
    assert values(result_df) == cluster_brute_force(texts, similarity, width)


@pytest.mark.parametrize(
    ("similarity", "width", "group_size"), [(0.8, 5, 7), (0.5, 1, 2)]
)
def test_components_match_brute_force_without_link_counts(
    spark, monkeypatch, similarity, width, group_size
):
    if group_size == 7:
        monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
    texts = make_near_duplicate_texts()
    docs = documents(spark, enumerate(texts))
    result_df = near_duplicates.cluster_similar_documents(
        docs, similarity, width, group_size=group_size, count_links=False
    )
    assert values(result_df) == [
        row[:3] for row in cluster_brute_force(texts, similarity, width)
    ]


def test_dense_clusters_expand_to_pairs_only_for_external_matches(spark, monkeypatch):
    def make_range_text(start, *extra_words):
        return " ".join(map(str, [*range(start, start + 90), *extra_words]))

    # One link at the threshold joins the first two clusters; another joins one text to the second.
    texts = [
        make_range_text(start, f"{start}-{n}")
        for start in (0, 10)
        for n in range(70 + start)
    ]
    texts += [make_range_text(start) for start in (0, 10, 20, -11)]
    isolated_cluster_start = len(texts)
    texts += [make_range_text(1000, f"x{n}") for n in range(300)]
    recorded_pairs = []
    original_qualifying_pairs = token_groups._qualifying_pairs

    def spy_qualifying_pairs(*args):
        pairs = original_qualifying_pairs(*args)
        recorded_pairs.extend(pairs.collect())
        return pairs

    monkeypatch.setattr(token_groups, "_qualifying_pairs", spy_qualifying_pairs)
    docs = documents(spark, enumerate(texts))
    actual = values(
        near_duplicates.cluster_similar_documents(
            docs, 0.8, 1, group_size=8, count_links=False
        )
    )
    assert actual == [row[:3] for row in cluster_brute_force(texts, 0.8, 1)]
    assert {component for *_, component in actual} == {
        0,
        isolated_cluster_start - 1,
        isolated_cluster_start,
    }
    assert recorded_pairs and max(map(max, recorded_pairs)) < isolated_cluster_start


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j"
    docs = documents(spark, enumerate([letters, letters[:-2], letters[:-2] + " k l"]))
    result_df = near_duplicates.cluster_similar_documents(docs, 0.9, 1)
    assert values(result_df) == [(0, 10, 0, 1), (1, 9, 0, 1), (2, 11, 2, 0)]


def test_deduplication_keeps_one_document_per_cluster_and_all_blank_texts(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    extra_rows = [
        (1, long_text + " and one more word"),
        (2, long_text[: len(long_text) // 2]),
        (2000, "X"),
        (2001, ""),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        documents(spark, make_edge_case_rows() + extra_rows)
    )
    assert values(deduplicated_df, "doc_id") == [1, 2, *range(1000, 1008), 2001, None]
    assert_extra_columns_preserved(deduplicated_df.collect())


def test_similar_documents_match_sql_on_sample(spark, sample_dir):
    actual = queries.similar_documents(spark, sample_dir).collect()
    assert any(row.n_links for row in actual)
    assert_same_rows(actual, run_corpus_sql(sample_dir, queries_sql.SIMILAR_DOCUMENTS))
