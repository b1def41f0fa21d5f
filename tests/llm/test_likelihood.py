"""Tests for the lattice (checked against exhaustive segmentation) and document scoring."""

import base64
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingpulse.llm import likelihood, queries, queries_sql
from filingpulse.llm.lattice import Lattice, PieceModel
from filingpulse.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, read_rows, values

SCORES = {
    b" ": -2,
    b"a": -2,
    b"k": -3,
    b" k": -1.5,
    b"ka": -1,
    b" ka": -2.5,
    b"aka": -4,
}
SCORES["é".encode()] = -3
MODEL = PieceModel.of(SCORES)
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *SCORES]))


def enumerate_segmentations(data):
    """Yield every segmentation of the bytes in ``data`` as a list of piece ids."""
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_backward_sums_over_all_segmentations():
    words = ["kakaka", "a", "é?", "akaéka", "zzz"]
    counts = np.array([1, 2, 3, 4, 5])
    expected_log_likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.array(
            [math.exp(MODEL.log_probabilities[path].sum()) for path in paths]
        )
        expected_log_likelihoods.append(math.log(weights.sum()))
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(expected_counts, path, count * posterior)

    lattice = Lattice(pa.array(words), MODEL)
    assert lattice.log_likelihoods() == pytest.approx(expected_log_likelihoods)
    assert lattice.expected_counts(counts, len(PIECES)) == pytest.approx(
        expected_counts
    )


def test_long_word_score_matches_single_forward_pass():
    word = "".join(random.Random(4).choices(["ka", "a", "k", "é", "z"], k=5000))
    encoded, forward = f" {word}".encode(), [0.0]
    scores = dict(zip(PIECES, MODEL.log_probabilities))
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(end - 3, 0), end)
            if encoded[start:end] in scores
        )
        forward.append(
            np.logaddexp.reduce([forward[n] + scores[encoded[n:end]] for n in starts])
        )
    assert Lattice(pa.array([word]), MODEL).log_likelihoods() == pytest.approx(
        [forward[-1]], 1e-12
    )


def test_peak_memory_is_bounded_for_multi_megabyte_word():
    model = PieceModel.load(resolve_tokenizer_path(queries.SCORING_VOCABULARY))
    # Use random bytes to simulate a base64-encoded attachment.
    word = base64.b64encode(random.Random(5).randbytes(3_000_000))
    tracemalloc.start()
    try:
        (score,) = Lattice(pa.array([word]), model).log_likelihoods()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert -math.inf < score < -len(word) and peak < 20 * len(word)


def test_ranked_vocabulary_loads_as_probability_distribution():
    model = PieceModel.load(resolve_tokenizer_path(queries.SCORING_VOCABULARY))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    words = pa.array(["the", "qzx", "\U000e0041"])
    common, rare, out_of_vocabulary = Lattice(words, model).log_likelihoods()
    assert 0 > common > rare > out_of_vocabulary > -math.inf


@pytest.mark.parametrize("max_shared_words", [0, 40, 10**6])
def test_document_score_sums_word_scores_for_any_max_shared_words(
    spark, max_shared_words
):
    docs = documents(spark, make_edge_case_rows())
    counts = likelihood.count_words(docs, training=F.col("doc_id") % 2 == 0)
    scores_df = likelihood.score_documents(
        docs, counts, MODEL, max_shared_words=max_shared_words
    )

    train_texts = [
        text for doc_id, text in make_edge_case_rows() if doc_id and doc_id % 2 == 0
    ]
    train_counts = Counter(
        token for text in train_texts for token in [*words_of(text), None]
    )
    total, expected = train_counts.total(), []
    for doc_id, text in make_edge_case_rows():
        words = words_of(text)
        token_counts = [train_counts[token] for token in [*words, None]]
        baseline = math.fsum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        log_likelihoods = Lattice(pa.array(["first", *words]), MODEL).log_likelihoods()[
            1:
        ]
        score = (log_likelihoods.sum() + MODEL.log_probabilities[-1]) / math.log(10)
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                baseline,
                float(score),
            )
        )
    assert_same_rows(scores_df.collect(), expected)


def test_adaptation_increases_likelihood_and_ignores_held_out_texts(spark):
    rng = random.Random(11)
    docs = documents(
        spark, [(n, generate_text(rng, 50, "aa" if n else "bb")) for n in range(20)]
    )
    counts = likelihood.count_words(docs, training=F.col("doc_id") > 0)
    adapted = likelihood.adapt_model(MODEL, counts)
    train_only = likelihood.adapt_model(
        MODEL, likelihood.count_words(docs.where("doc_id > 0"))
    )

    assert adapted.log_probabilities == pytest.approx(train_only.log_probabilities)
    test_words = pa.array(generate_text(rng, 200).split())
    before, after = (
        Lattice(test_words, model).log_likelihoods().sum() for model in (MODEL, adapted)
    )
    assert before < after < 0


def test_empty_training_set_leaves_vocabulary_scores_unchanged(spark):
    docs = documents(spark, [(1, "ka ka")])
    counts = likelihood.count_words(docs, training=F.lit(False))
    model = likelihood.adapt_model(MODEL, counts)
    assert model.log_probabilities == pytest.approx(MODEL.log_probabilities)
    scores_df = likelihood.score_documents(docs, counts, model)
    assert values(scores_df.drop("score")) == [(1, 3, 0, 0, 0)]


def test_baseline_scores_match_sql_on_sample(spark, sample_dir):
    ids = [row["doc_id"] for row in read_rows(sample_dir, "documents")]
    folds = [{"doc_id": n, "held_out": assign_fold(n, 7) == 2} for n in ids]
    actual = queries.document_likelihoods(spark, sample_dir).collect()
    expected = run_corpus_sql(sample_dir, queries_sql.WORD_COUNT_SCORES, folds=folds)
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
