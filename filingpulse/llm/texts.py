"""Vectorised word splitting and hashing for batches of text, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingpulse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_unique,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of any non-ASCII character."""
    return ((data | 0x20) - ord("a") < 26) | (data >= 0x80)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``, such as words. The spans of text ``i`` start at index ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> Spans:
        """Filter the spans by a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        offsets = np.searchsorted(indices, self.bounds)
        return Spans(self.data, self.starts[indices], self.lengths[indices], offsets)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at ``indices``."""
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return _mix_bits(
                blocks + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_spans = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[span_indices] + byte_offsets,
            self.lengths[span_indices] - byte_offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes.view(np.int64)


class TextBuffer:
    """A contiguous byte buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array) -> None:
        filled = pc.fill_null(column.cast(pa.string()), "")
        self.data, self.bounds = flatten_bytes(
            pc.binary_join_element_wise(filled, "", "\n")
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        return Spans(
            self.data,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~is_white_space(self.data))


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, with offsets.

    A text with fewer words produces a single shingle of all of them; one with no words has none.
    """
    word_counts, padding = np.diff(offsets), width - 1
    padded = np.zeros(len(word_hashes) + padding * (len(word_counts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + padding * parent_indices(offsets)] = (
        word_hashes.view(np.uint64)
    )
    combined = padded[: len(padded) - padding].copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += padded[step : step + len(combined)]
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
    starts = offsets[:-1] + padding * np.arange(len(word_counts))
    hashes = _mix_bits(combined[concat_ranges(starts, shingle_counts)]).view(np.int64)
    return segment_unique(hashes, lengths_to_offsets(shingle_counts))
