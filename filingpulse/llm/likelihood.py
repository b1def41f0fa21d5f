"""Document likelihood scoring with a subword lattice model and a word-level baseline.

Subword pieces never cross word boundaries, so a document's lattice factorises into per-word
lattices. Each distinct word in the corpus is therefore scored once, and word scores are summed per
document. The most frequent words are broadcast and the rest are joined, so the word table can be
arbitrarily large and frequent words do not skew the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import (
    segment_filter,
    to_list_array,
    parent_indices,
    segment_sum,
)
from filingpulse.llm.batches import (
    Columns,
    map_chunks,
    sum_over_rows,
    to_valid_utf8,
    with_computed_columns,
)
from filingpulse.llm.lattice import Lattice, PieceModel
from filingpulse.llm.texts import Spans, TextBuffer
from filingpulse.sources.table import materialize

_SUM_COLUMNS = "n_known", "log_counts", "log_likelihood"
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts keyed by 64-bit hash, with training set totals.

    ``words`` has the columns ``key``, ``word``, ``occurrences`` (in all documents) and ``count``
    (in training documents). ``words_by_octave`` is a log2 histogram that maps n to the number of
    words with ``2 ** n <= occurrences < 2 ** (n + 1)``.
    """

    words: DataFrame
    words_by_octave: dict[int, int]
    training_texts: int
    training_words: int
    distinct_training_words: int


def _split_words(texts: pa.Array) -> Spans:
    return TextBuffer(pc.ascii_lower(texts)).words()


def _count_chunk(texts: pa.Array, is_training: pa.Array) -> list[Columns]:
    words = _split_words(texts)
    encoded = pa.array(words.hashes()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    example_indices = np.zeros(vocab_size, np.int64)
    example_indices[codes] = np.arange(len(codes))
    training_codes = codes[
        is_training.to_numpy(zero_copy_only=False)[parent_indices(words.bounds)]
    ]
    counts = (
        np.bincount(subset, minlength=vocab_size) for subset in (codes, training_codes)
    )
    return [(encoded.dictionary, words.spelled(example_indices), *counts)]


def count_words(
    docs: DataFrame, training: Column | None = None, text: str = "text"
) -> WordCounts:
    """Count the words in ``docs`` after ASCII lowercasing.

    The ``training`` predicate selects the training documents. By default, all documents are used.
    """
    is_training = F.lit(True) if training is None else training.eqNullSafe(True)
    partial_counts = map_chunks(
        docs.select(to_valid_utf8(text), is_training),
        _count_chunk,
        "key long, word binary, occurrences long, count long",
        _CHUNK_BYTES,
    )
    totals = (F.sum(name).alias(name) for name in ("occurrences", "count"))
    words, _ = materialize(partial_counts.groupBy("key", "word").agg(*totals))
    histogram = (
        words.groupBy((F.length(F.bin("occurrences")) - 1).alias("octave"))
        .agg(F.count("*"), F.sum("count"), F.count_if(F.col("count") > 0))
        .collect()
    )
    return WordCounts(
        words,
        words_by_octave={bucket: size for bucket, size, _, _ in histogram},
        training_texts=docs.where(is_training).count(),
        training_words=sum(count for _, _, count, _ in histogram),
        distinct_training_words=sum(distinct for _, _, _, distinct in histogram),
    )


def _reestimate(model: PieceModel, counts: WordCounts, prior: np.ndarray) -> PieceModel:
    def compute_expected_counts(words: pa.Array, word_counts: pa.Array) -> np.ndarray:
        return Lattice(words, model).expected_counts(word_counts.to_numpy(), len(prior))

    train_df = counts.words.where("count > 0").select("word", "count")
    piece_counts = prior + sum_over_rows(
        train_df, compute_expected_counts, prior.shape, _CHUNK_BYTES
    )
    piece_counts[-1] += counts.training_texts
    return replace(model, log_probabilities=np.log(piece_counts / piece_counts.sum()))


def adapt_model(
    model: PieceModel, counts: WordCounts, steps: int = 2, prior_pieces: float = 1000.0
) -> PieceModel:
    """Adapt piece probabilities to the training words using expectation maximisation (EM).

    The vocabulary is fixed. The model's probabilities serve as both the initial estimate and a
    prior worth ``prior_pieces`` pseudocounts, so no piece gets zero probability. With no training
    documents, the result is the prior.
    """
    prior = prior_pieces * np.exp(model.log_probabilities)
    for _ in range(steps):
        model = _reestimate(model, counts, prior)
    return model


def _score_words(counts: WordCounts, model: PieceModel) -> DataFrame:
    """Compute each word's contribution to a document's ``_SUM_COLUMNS``."""

    def compute_likelihoods(words: pa.Array) -> Columns:
        return [Lattice(words, model).log_likelihoods()]

    schema = "log_likelihood double"
    scored = with_computed_columns(
        counts.words, compute_likelihoods, ["word"], schema, _CHUNK_BYTES
    )
    terms = (
        "double(count > 0) AS n_known",
        "log10(count + 1) AS log_counts",
        "log_likelihood",
    )
    return materialize(scored.selectExpr("key", "occurrences", *terms))[0]


def _min_occurrence_threshold(counts: WordCounts, max_words: int) -> int:
    """Return a minimum occurrence count that selects at most ``max_words`` words."""
    for bucket, size in sorted(counts.words_by_octave.items(), reverse=True):
        max_words -= size
        if max_words < 0:
            return 2 << bucket
    return 1


def _aggregate_word_scores(
    docs: DataFrame, word_scores: DataFrame, min_occurrences: int
) -> DataFrame:
    """Return ``id``, ``n_words`` and ``_SUM_COLUMNS`` for each (id, text) row."""
    frequent = word_scores.where(F.col("occurrences") >= min_occurrences).select(
        "key", *_SUM_COLUMNS
    )
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(
        frequent.toArrow().combine_chunks()
    )

    def sum_frequent_scores(ids: pa.Array, texts: pa.Array) -> list[Columns]:
        words = _split_words(texts)
        lookup = broadcast_scores.value
        keys = words.hashes()
        indices = pc.fill_null(
            pc.index_in(keys, value_set=lookup["key"]), -1
        ).to_numpy()
        matched, bounds = segment_filter(indices, words.bounds, indices >= 0)
        sums = (
            segment_sum(lookup[name].to_numpy()[matched], bounds)
            for name in _SUM_COLUMNS
        )
        rare_keys = to_list_array(*segment_filter(keys, words.bounds, indices < 0))
        return [(ids, words.counts(), rare_keys, *sums)]

    schema = "id long, n_words long, rare array<long>" + "".join(
        f", {x} double" for x in _SUM_COLUMNS
    )
    partial_sums = map_chunks(docs, sum_frequent_scores, schema, _CHUNK_BYTES)
    # Once materialized, this surrogate key identifies rows even when ids are null or duplicated.
    partial_sums, _ = materialize(
        partial_sums.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("serial", F.explode("rare").alias("key"))
        .join(word_scores, "key")
        .groupBy("serial")
        .agg(*(F.sum(name).alias(f"more_{name}") for name in _SUM_COLUMNS))
    )
    totals = (f"{name} + coalesce(more_{name}, 0) AS {name}" for name in _SUM_COLUMNS)
    return partial_sums.join(rare_sums, "serial", "left").selectExpr(
        "id", "n_words", *totals
    )


def score_documents(
    docs: DataFrame,
    counts: WordCounts,
    model: PieceModel,
    text: str = "text",
    id_column: str = "doc_id",
    max_shared_words: int = 500_000,
) -> DataFrame:
    """Score each row of ``docs``. Every word must be present in ``counts``.

    A text is tokenized as its words plus an end token; null or empty text has only the end token.
    Returns the integer id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total training tokens) and two log10 probabilities: ``base_score``, from add-one smoothed token
    counts, and ``score``, marginalised over all segmentations under ``model``.

    Rows with null or duplicate ids are scored separately. Texts are never truncated, other columns
    are ignored, and empty input returns no rows. ``max_shared_words`` caps the number of broadcast
    words and does not affect the scores.
    """
    sums = _aggregate_word_scores(
        docs.select(F.col(id_column).cast("long"), to_valid_utf8(text)),
        _score_words(counts, model),
        _min_occurrence_threshold(counts, max_shared_words),
    )
    n_eos = counts.training_texts
    n_train = counts.training_words + n_eos
    vocab_size = counts.distinct_training_words + min(n_eos, 1)
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_counts")
        + math.log10(n_eos + 1)
        - n_tokens * math.log10(n_train + vocab_size + 1)
    )
    lattice_score = (
        F.col("log_likelihood") + float(model.log_probabilities[-1])
    ) / math.log(10)
    return sums.select(
        F.col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (F.col("n_known").cast("long") + min(n_eos, 1)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        lattice_score.alias("score"),
    )
