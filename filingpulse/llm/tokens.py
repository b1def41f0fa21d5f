"""Batch text tokenization using a ``tokenizers`` file."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filingpulse.llm.arrays import flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_LENGTH = 40
# Outside Latin-1, normalizing a letter can produce combining marks, which the tokenizer splits off.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?*#$%&)"
_PROBE_TEXT = (
    "The the THE\tquick,  (Brown)\n\nfox's 12 3.5! end. End...\r\nété?! Éa a*** "
)


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _TokenCache(dict):
    """Cache of packed token ids for short strings.

    Frequent strings tend to appear early, so nothing is evicted once the cache is full.
    """

    def __init__(self, tokenize: Callable[[str], list[int]]) -> None:
        super().__init__()
        self._ids_of = tokenize

    def __missing__(self, string: str) -> bytes:
        ids = self._ids_of(string)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < _MAX_CACHED_WORDS and len(string) <= _MAX_CACHED_LENGTH:
            self[string] = packed
        return packed

    def look_up(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            encoded.indices
        )


class Encoder:
    """Encodes texts without adding special tokens.

    Some tokenizers ignore case and whitespace and never merge letters with trailing punctuation.
    For those, a text can be encoded word by word, so frequent words are cached and plain words
    bypass the normalizer. A probe text checks whether the tokenizer qualifies; if it does not,
    each text is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._anything = _TokenCache(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        self._splits_into_words = False
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            char_map = _build_normalization_table(tokenizer)
            model = tokenizer.model
            self._letters = _TokenCache(
                lambda x: [t.id for t in model.tokenize(x.translate(char_map))]
            )
            probe_data, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
            self._splits_into_words = (
                probe_data.tobytes() == self._anything[_PROBE_TEXT]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        texts = pc.fill_null(texts, "")
        if self._splits_into_words:
            data, offsets = self._encode_by_word(texts)
        else:
            data, offsets = flatten_bytes(self._anything.look_up(texts))
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        data, offsets = flatten_bytes(
            self._encode_words(encoded.dictionary).take(encoded.indices)
        )
        return data, offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, suffixes, words)
        parts = self._letters.look_up(stems), self._anything.look_up(remainders)
        return pc.binary_join_element_wise(*parts, b"")


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each of the ``_PLAIN_LETTERS`` to its normalized, pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(x): "".join(part for part, _ in split(normalize(x))) for x in _PLAIN_LETTERS
    }


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """Return this Python worker's encoder, so its token cache is reused across tasks."""
    # Spark allocates one core per task, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
