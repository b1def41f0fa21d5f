"""Tests for word splitting, shingling and sampling, checked against pure Python."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingpulse.llm.arrays import concat_ranges
from filingpulse.llm.sampling import sample_per_stratum
from filingpulse.llm.statistics import with_size_and_quality
from filingpulse.llm.texts import TextBuffer, build_shingle_sets
from tests.llm.corpus import documents, make_edge_case_rows, words_of
from tests.support import values

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "a",
    "A",
    "é",
    "\0",
    "\x1c",
    "12345678",
    "87654321",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_hashes_uniquely_identify_words_and_shingles(texts, width):
    words = TextBuffer(
        pc.ascii_lower(pa.array(["skipped", *texts], pa.string()))[1:]
    ).words()
    expected = [words_of(text) for text in texts]
    decoded = (
        words.spelled(concat_ranges(words.bounds[:-1], words.counts()))
        .cast(pa.string())
        .to_pylist()
    )
    assert decoded == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes()
    assert len(set(decoded)) == len(set(hashes)) == len(set(zip(decoded, hashes)))

    shingle_hashes, bounds = build_shingle_sets(hashes, words.bounds, width)
    actual_sets = [
        shingle_hashes[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ]
    expected_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in expected
    ]
    assert all(shingles == sorted(set(shingles)) for shingles in actual_sets)
    overlaps = [len(set(a) & set(b)) for a in actual_sets for b in actual_sets]
    assert overlaps == [len(a & b) for a in expected_sets for b in expected_sets]


def test_stratified_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "least(id, 5000) AS x", "if(id < 3, 'rare', 'hot') AS kind"
    )
    single_partition, multi_partition = (
        values(sample_per_stratum(df.repartition(n), "kind", 20, 2)) for n in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len(set(single_partition)) == len(single_partition) == 23
    )
    with pytest.raises(ValueError, match="more than 1"):
        sample_per_stratum(df, "kind", 20, 1)


def test_size_is_word_count_and_null_or_repetitive_text_has_low_quality(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "spam " * 50),
        (2, "plain words and nothing else"),
    ]
    actual = with_size_and_quality(documents(spark, rows)).collect()
    assert [row.size for row in actual] == [len(words_of(row.text)) for row in actual]
    weights = {row.doc_id: row.quality for row in actual}
    assert weights[1000] == 0.01 and weights[1] < 0.05 and weights[2] == 1


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(x'6120ff20c3') AS text")
    assert values(with_size_and_quality(malformed_df), "size") == [3]
