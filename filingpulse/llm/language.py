"""Language identification by cross-parsing (Ziv and Merhav, "A Measure of Relative Entropy").

A text is greedily parsed into the longest phrases that occur in a sample of each language. Each
phrase costs about log2(sample length) bits, which makes samples of different lengths comparable,
and the language with the lowest total cost is selected. A suffix automaton for each sample matches
phrases with one table lookup per byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import lengths_to_offsets, segment_filter, segment_sum
from filingpulse.llm.batches import Columns, to_valid_utf8, with_computed_columns
from filingpulse.llm.sampling import sample_per_stratum
from filingpulse.llm.texts import TextBuffer, is_letter

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
# Parsing is vectorized across blocks. A block boundary ends the current phrase in every language.
BLOCK_BYTES = 512
# Pads the last block of a text. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Baseline cost of encoding a text as raw bytes. A language must cost less to get a high score.
_LITERAL_BITS_PER_BYTE = 8


def _normalize_texts(column: pa.Array) -> list[bytes]:
    """Lowercase texts, collapse runs of ASCII non-letters to one space, and space-pad both ends."""
    texts = TextBuffer(pc.utf8_lower(column))
    letter_mask = is_letter(texts.data)
    masked_data = np.where(letter_mask, texts.data, np.uint8(ord(" ")))
    data, offsets = segment_filter(
        masked_data, texts.bounds, letter_mask | np.roll(letter_mask, 1)
    )
    flat = data.tobytes()
    return [
        b" " + flat[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _build_suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton of ``symbols``; 0 is the start state."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions


class CrossParser:
    """A sample's suffix automaton as a dense table, where a missing transition starts a new phrase.

    The first rows of the table are phrase-start states, one per symbol, so the phrase count is the
    number of visits to those states. The remaining rows are the automaton's own states.
    """

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample))
        unknown_symbol = len(alphabet)
        pad_symbol = len(alphabet) + 1
        self._width = width = len(alphabet) + 2
        self._symbols = bytearray([unknown_symbol] * 256)
        for symbol, byte in enumerate(alphabet):
            self._symbols[byte] = symbol
        self._symbols[_PAD_BYTE] = pad_symbol

        transitions = _build_suffix_automaton(sample.translate(self._symbols))
        table = np.empty(
            (width + len(transitions), width),
            np.min_scalar_type(width + len(transitions)),
        )
        table[:] = [*range(pad_symbol), width]
        for state, state_transitions in enumerate(transitions, start=width):
            for symbol, target in state_transitions.items():
                table[state, symbol] = width + target
        table[:unknown_symbol] = table[table[width, :unknown_symbol]]
        self._table = table.ravel()
        self._dead_end = unknown_symbol

    def count_phrases(self, blocks: bytes, num_blocks: int) -> np.ndarray:
        """Count the phrases in each block. ``blocks`` holds ``num_blocks`` byte-interleaved blocks."""
        steps = np.frombuffer(blocks.translate(self._symbols), np.uint8).reshape(
            -1, num_blocks
        )
        visited = np.empty(steps.shape, self._table.dtype)
        states = np.full(num_blocks, self._dead_end)
        width = np.intp(self._width)
        for symbols, next_states in zip(steps, visited):
            states = self._table.take(
                states * width + symbols, out=next_states, mode="clip"
            )
        return (visited < self._width).sum(axis=0)


# Each Python worker builds a language's transition table once, from the much smaller sample.
_get_cached_parser = lru_cache(maxsize=MAX_LANGUAGES)(CrossParser)


def count_phrases(texts: list[bytes], samples: Iterable[bytes]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per sample."""
    block_counts = [-(-len(text) // BLOCK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(num_blocks * BLOCK_BYTES, bytes([_PAD_BYTE]))
        for text, num_blocks in zip(texts, block_counts)
    )
    interleaved = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.tobytes()
    offsets = lengths_to_offsets(np.array(block_counts))
    phrase_counts = (
        _get_cached_parser(sample).count_phrases(interleaved, offsets[-1])
        for sample in samples
    )
    return np.column_stack([segment_sum(counts, offsets) for counts in phrase_counts])


@dataclass(frozen=True)
class LanguageModel:
    """A reference text sample for each language, ordered by language name."""

    samples: dict[str, bytes]

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's lowest-cost language and its probability normalized over all encodings."""
        if not self.samples:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        normalized_texts = _normalize_texts(texts)
        phrase_bits = [math.log2(len(sample) + 256) for sample in self.samples.values()]
        bits = count_phrases(normalized_texts, self.samples.values()) * phrase_bits
        literal_bits = [_LITERAL_BITS_PER_BYTE * len(text) for text in normalized_texts]
        excess_bits = np.column_stack([bits, literal_bits]) - bits.min(
            axis=1, keepdims=True
        )
        confidence = np.exp2(-np.logaddexp2.reduce(-excess_bits, axis=1))
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER_PATTERN), False
        )
        best = pa.array(list(self.samples)).take(bits.argmin(axis=1))
        return pc.if_else(has_letter, best, UNDETERMINED), pc.if_else(
            has_letter, confidence, 0.0
        )


def fit_language_model(
    docs_df: DataFrame,
    language_col: str = "lang",
    text_col: str = "text",
    texts_per_language: int = 256,
    passage_bytes: int = 160,
    seed: int = 0,
) -> LanguageModel:
    """Build per-language samples from documents that have a language label and at least one letter.

    The model size is bounded: each language uses at most ``texts_per_language`` distinct texts,
    sampled uniformly, and ``passage_bytes`` from a random offset in each. Languages with fewer
    texts get longer passages. Inputs with more than ``MAX_LANGUAGES`` languages are rejected.
    With the default sizes, each language uses about 4 MB in every Python worker.
    """
    labelled_df = docs_df.select(
        F.col(language_col).cast("string").alias("language"),
        to_valid_utf8(text_col).alias("text"),
    ).where(F.col("text").rlike(_LETTER_PATTERN))
    sampled_df = sample_per_stratum(
        labelled_df, "language", texts_per_language, MAX_LANGUAGES, seed
    )
    sample_bytes = texts_per_language * passage_bytes
    length = F.expr(f"{sample_bytes} div count(*) OVER (PARTITION BY language)")

    def extract_passages(texts: pa.Array, lengths: pa.Array) -> Columns:
        passages = []
        for text, max_length in zip(_normalize_texts(texts), lengths.to_pylist()):
            start = zlib.crc32(text) % max(len(text) - max_length + 1, 1)
            passages.append(text[start : start + max_length])
        return [passages]

    passages_df = with_computed_columns(
        sampled_df.withColumn("length", length),
        extract_passages,
        ["text", "length"],
        "passage binary",
    )
    samples = passages_df.groupBy("language").agg(F.collect_list("passage")).collect()
    return LanguageModel(
        {name: b"".join(sorted(passages)) for name, passages in sorted(samples)}
    )


def with_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1), predicted from the text alone.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties are broken by language name, with the score split between the tied languages. Text
    in a script not seen in training still gets the closest language, with a score near 0.

    Every row, including duplicates, is scored on its full text, and empty input gives empty output.
    Existing columns with the same names as the outputs are overwritten; all others pass through.
    """
    output_schema = "language string, language_score double"
    return with_computed_columns(
        docs_df,
        model.identify,
        [to_valid_utf8(text_col)],
        output_schema,
        chunk_bytes=2 << 20,
    )
