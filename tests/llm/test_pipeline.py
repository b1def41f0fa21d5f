"""Tests for the corpus pipeline stages and for all corpus queries on edge-case and empty tables."""

import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from filingpulse.llm import queries
from filingpulse.sources.table import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import run_concurrently, values

PER_ROW_QUERIES = [
    queries.quality_scores,
    queries.document_languages,
    queries.source_mix,
    queries.toxicity_grades,
    queries.document_likelihoods,
    queries.balanced_shards,
]
OTHER_QUERIES = [
    corpus_pipeline.run,
    queries.similar_documents,
    queries.packed_sequences,
    queries.nearest_embeddings,
    queries.duplicate_embeddings,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    clean = [(n, generate_text(rng, 150), "aa", "big") for n in range(60)]
    clean[::4] = [
        (n, generate_text(rng, 150, "bb"), "bb", "small") for n in range(0, 60, 4)
    ]
    low_quality = [
        (n, f"{generate_text(rng, 2)} " * 70, "aa", "big") for n in range(100, 130)
    ]
    duplicates = [
        (200, clean[1][1], "aa", "big"),
        (201, clean[2][1] + " kaki", None, None),
    ]
    invalid_language = [
        (300, None),
        (301, ""),
        (302, "1 2 3"),
        (303, "未知の文字" * 20),
    ]
    invalid_language.append((304, generate_text(rng, 3000, "bb"), "aa"))
    labels = [(n, int(n < 100)) for n, *_ in clean[10:] + low_quality[5:]]
    corpus_dir = write_corpus(tmp_path, labels=labels)
    docs = documents(
        spark, clean + clean[:1] + low_quality + duplicates + invalid_language
    )
    docs = docs.selectExpr(
        "*", *(f"7 AS {name}" for name in ("language", "size", "copies"))
    )

    id_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df, _ = materialize(stage(spark, docs, corpus_dir))
        assert result_df.dtypes == docs.dtypes
        assert_extra_columns_preserved(result_df.collect())
        docs = result_df
        id_counts.append(Counter(values(docs, "doc_id")))

    assert set(id_counts[0]) == {row[0] for row in clean + low_quality + duplicates}
    assert set(id_counts[1]) == {row[0] for row in clean + duplicates}
    assert id_counts[2] == Counter(range(60))
    assert {id_counts[3][n] for n in range(0, 60, 4)} == {2, 3}
    assert {id_counts[3][n] for n in range(60) if n % 4} == {0, 1}
    assert (
        Counter(
            values(corpus_pipeline.pack_sequences(spark, docs, corpus_dir), "doc_id")
        )
        == id_counts[3]
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_queries_handle_empty_and_edge_case_input(spark, tmp_path, rows):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, ["aa", None][n % 2], [None, "s"][n % 2])
            for n, row in enumerate(rows)
        ],
        labels=[(row[0], *[[0, None, 1][n % 3]] * 2) for n, row in enumerate(rows)],
        embeddings=[
            (row[0], [[1.0, n], None, [0.0, 0.0]][n % 3], 1)
            for n, row in enumerate(rows)
        ],
    )

    def count_rows(query, session):
        return len(query(session, corpus_dir).collect())

    futures = run_concurrently(
        spark,
        {
            query: partial(count_rows, query)
            for query in OTHER_QUERIES + PER_ROW_QUERIES
        },
    )
    assert [futures[query].result() for query in PER_ROW_QUERIES] == [len(rows)] * len(
        PER_ROW_QUERIES
    )
    assert [futures[query].result() > 0 for query in OTHER_QUERIES] == [
        bool(rows)
    ] * len(OTHER_QUERIES)
