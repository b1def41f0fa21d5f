"""Tests for best-fit bin packing (checked against a linear scan) and tokenizer round trips."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filingpulse.llm import packing, queries, tokens
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_rows

TEXT_FRAGMENTS = [
    *"aZ1 \n\x0b\x1c ́.,!)'<>|éÉΣİß中📈",
    "<|endoftext|>",
    "'s",
    "'RE",
    "the",
]


def expected_chunk_token_ids(rows, capacity):
    """Yield (doc id, chunk index, token id bytes) for each chunk, using the reference tokenizer."""
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, ids[start : start + capacity].tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokens.resolve_tokenizer_path(request.param)).read_text()
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@example(
    texts=[
        "İ. \u0958, <|ENDOFTEXT|>a",
        *(f"{chr(n)}a{chr(n)}. {chr(n)}" for n in range(600)),
    ]
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_places_each_item_in_best_fit_bin(capacity):
    rng = random.Random(capacity)
    packer = packing.BestFitPacker(capacity)
    bin_loads = []
    for length in (rng.randint(1, capacity) for _ in range(2000)):
        bin_id, offset = packer.place(length)
        assert offset == max(
            (x for x in bin_loads if x + length <= capacity), default=0
        )
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(capacity + 1)


def test_assembled_sequences_contain_each_chunk_exactly_once(spark):
    rng = random.Random(10)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(rng, rng.randrange(150))) for n in range(200)),
    ]
    tokenizer_path = tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = packing.tokenize_and_split(
        documents(spark, rows), tokenizer_path, 256, end_id=1
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(chunks_df, 256, pools=3)
    ).collect()

    actual = Counter(
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 256])
    )
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids in expected_chunk_token_ids(rows, 256)
    )
    assert len(sequences) <= sum(len(row.token_ids) for row in sequences) / 1024 + 12


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    chunks_df = documents(spark, [(n,) for n in range(60)]).selectExpr(
        "*", "doc_id % 4 + 1 AS length"
    )
    single_partition, multi_partition = (
        sorted(packing.pack_pieces(chunks_df.repartition(n), 5, 1).collect())
        for n in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and len({row.sequence_id for row in single_partition}) == 30
    )
    assert_extra_columns_preserved(single_partition)


def test_sequence_count_is_near_optimal_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    actual = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (doc_id, chunk_index, 4096 * chunk_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, chunk_index, ids in expected_chunk_token_ids(rows, 4096)
    )
    sequence_lengths = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2
