"""Tests for cross-parsing (checked against substring search) and language identification."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from filingpulse.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_rows, values


def parse_phrases_brute_force(text, sample):
    """Count the phrases in a greedy parse of each block, using a substring search at every step."""
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % language.BLOCK_BYTES
            and text[start : end + 1] in sample
        ):
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, derandomize=True)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(
        st.tuples(st.text("abc ", min_size=1), st.integers(1, 150)),
        min_size=1,
        max_size=4,
    ),
)
def test_automaton_phrase_counts_match_brute_force(sample, text_repeats):
    texts = [(text * repeats).encode() for text, repeats in text_repeats]
    samples = [sample.encode(), b"cab"]
    expected = [
        [parse_phrases_brute_force(text, sample) for sample in samples]
        for text in texts
    ]
    assert language.count_phrases(texts, samples).tolist() == expected


def test_identifies_short_texts_and_handles_edge_cases(spark):
    rng = random.Random(3)
    langs = ["aa"] * 50 + [*SYLLABLES]
    train_rows = [
        (n, generate_text(rng, 80, lang), lang) for n, lang in enumerate(langs)
    ]
    invalid_rows = [
        (*row, "zz") for row in make_edge_case_rows()[:3]
    ] + make_edge_case_rows()
    model = language.fit_language_model(
        documents(spark, train_rows + invalid_rows), texts_per_language=8
    )
    assert list(model.samples) == list(SYLLABLES)
    assert max(map(len, model.samples.values())) <= 8 * 160

    test_rows = [
        (n, generate_text(rng, 6, lang).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    actual = language.with_language(documents(spark, test_rows), model).collect()
    assert all(row.language == row.lang and row.language_score > 0.9 for row in actual)

    actual = language.with_language(
        documents(spark, [*make_edge_case_rows(), (0, "未知の文字")]), model
    ).collect()
    predictions = {
        row.doc_id: (row.language, round(row.language_score, 3)) for row in actual
    }
    assert len(actual) == len(make_edge_case_rows()) + 1
    assert [predictions[n] for n in (1000, 1001, 1002, 1004)] == [("und", 0)] * 4
    assert (
        predictions[1008] == ("aa", 1)
        and predictions[0][0] in SYLLABLES
        and predictions[0][1] == 0
    )
    assert_extra_columns_preserved(actual)


def test_prediction_uses_full_text_not_prefix(spark):
    rng = random.Random(4)
    model = language.fit_language_model(
        documents(
            spark,
            [
                (n, generate_text(rng, 500, lang), lang)
                for n, lang in enumerate(SYLLABLES)
            ],
        )
    )
    mixed_df = documents(
        spark,
        [(1, f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 9000, 'bb')}")],
    )
    assert values(language.with_language(mixed_df, model), "language") == ["bb"]


def test_breaks_ties_alphabetically_and_empty_model_predicts_und(spark):
    same_text_df = documents(
        spark, [(1, "one and the same", "second"), (2, "one and the same", "first")]
    )
    tied_row = language.with_language(
        same_text_df, language.fit_language_model(same_text_df)
    ).first()
    assert (tied_row.language, round(tied_row.language_score, 3)) == ("first", 0.5)
    empty_model = language.fit_language_model(documents(spark, []))
    assert values(language.with_language(same_text_df, empty_model), "language") == [
        "und",
        "und",
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    actual = queries.document_languages(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in actual)
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.99
    )
