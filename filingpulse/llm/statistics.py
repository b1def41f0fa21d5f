"""Surface text statistics that distinguish prose from lists, all-caps text, noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filingpulse.llm.arrays import segment_unique, parent_indices, segment_sum
from filingpulse.llm.batches import Columns, to_valid_utf8, with_computed_columns
from filingpulse.llm.texts import TextBuffer, is_letter, build_shingle_sets

# Character classes by byte value. Unlisted bytes are classified as symbols.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHAR_CLASSES.values())
                if byte in members
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *_CHAR_CLASSES,
    "symbols",
    "short_words",
    "words_from_a_symbol",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)

_MIN_WEIGHT = 0.01


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: three log-scaled sizes, then square roots of ratios."""
    texts = TextBuffer(column)
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    hashes = words.hashes()
    word_count = np.maximum(words.counts(), 1)
    line_count = np.maximum(lines.counts(), 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sum(values, words.bounds) / word_count

    def duplicate_ratio(
        distinct: tuple[np.ndarray, np.ndarray], count: np.ndarray
    ) -> np.ndarray:
        return 1 - np.diff(distinct[1]) / np.maximum(count, 1)

    num_classes = len(_CHAR_CLASSES) + 1
    bin_indices = (
        parent_indices(texts.bounds) * num_classes + _BYTE_TO_CHAR_CLASS[texts.data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(column) * num_classes
    ).reshape(-1, num_classes)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False

    sizes = [words.counts(), mean_per_word(words.lengths), words.counts() / line_count]
    ratios = [
        class_counts / np.diff(texts.bounds)[:, None],
        mean_per_word(words.lengths <= 3),
        mean_per_word(
            _BYTE_TO_CHAR_CLASS[texts.data[words.starts]] == len(_CHAR_CLASSES)
        ),
        mean_per_word(repeats_previous[:-1]),
        duplicate_ratio(segment_unique(hashes, words.bounds), word_count),
        duplicate_ratio(build_shingle_sets(hashes, words.bounds, 3), word_count - 2),
        duplicate_ratio(segment_unique(lines.hashes(), lines.bounds), line_count),
    ]
    return np.hstack(
        [np.log1p(np.column_stack(sizes)), np.sqrt(np.column_stack(ratios))]
    )


def _compute_size_and_quality(column: pa.Array) -> Columns:
    texts = TextBuffer(column)
    words = texts.words()
    letter_counts = segment_sum(is_letter(texts.data), texts.bounds)
    letter_ratio = letter_counts / np.maximum(
        segment_sum(words.lengths, words.bounds), 1
    )
    _, trigram_offsets = build_shingle_sets(words.hashes(), words.bounds, 3)
    distinct_trigram_ratio = np.diff(trigram_offsets) / np.maximum(
        words.counts() - 2, 1
    )
    return words.counts(), np.maximum(
        letter_ratio * distinct_trigram_ratio, _MIN_WEIGHT
    )


def with_size_and_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` (the word count) and a label-free heuristic ``quality`` score from 0.01 to 1.

    Quality is the fraction of word bytes that are letters, times the ratio of distinct to total
    word trigrams. Null or empty text has size 0 and the minimum quality.
    """
    return with_computed_columns(
        docs,
        _compute_size_and_quality,
        [to_valid_utf8(text_column)],
        "size long, quality double",
    )
