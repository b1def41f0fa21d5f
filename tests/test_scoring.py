"""Tests for event text rendering, lexicon scoring and batched scorer calls."""

import time
import uuid
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from filingpulse.functions.scorers import PerTask
from filingpulse.operators import answers, history, scoring
from filingpulse.operators.batch_scoring import Pacing, call_in_batches
from filingpulse.operators.silver import to_silver
from filingpulse.plans.sentiment import from_model, score_texts
from filingpulse.queries import medallion, medallion_sql
from filingpulse.sources.table import Table
from tests.support import (
    LEXICON,
    START,
    TAXONOMY,
    assert_same_rows,
    make_df,
    record,
    make_reply,
    run_sql,
    stopped_at,
    values,
)

NO_RATE_LIMIT = Pacing(pause_seconds=0)


def texts(spark, bodies):
    return make_df(
        spark, "filing_texts", [{"text_id": n, "body": b} for n, b in enumerate(bodies)]
    )


def score(lake, bodies, scorer, rate_limit=NO_RATE_LIMIT):
    return score_texts(
        lake, "test", texts(lake.spark, bodies), "body", ["text_id"], scorer, rate_limit
    )


def make_logging_scorer(log_dir):
    """Return a scorer that logs each call's timestamp and texts to a separate file."""
    log_dir.mkdir()

    def scorer(batch):
        (log_dir / uuid.uuid4().hex).write_text(" ".join([str(time.time()), *batch]))
        return [("POSITIVE", {"Positive": int(text) / 1000}) for text in batch]

    return scorer


def read_logged_calls(log_dir):
    calls = [path.read_text().split() for path in log_dir.iterdir()]
    return sorted(
        (float(timestamp), list(map(int, batch))) for timestamp, *batch in calls
    )


def test_event_text_inserts_names_literally_and_truncates_by_code_point(spark):
    name = r"A$1 {company} \n 5%s"
    max_name_length = 4800 - len(TAXONOMY.fallback_template.replace("{company}", ""))
    names = [name, None, "📈" * max_name_length, "📈" * (max_name_length + 1)]
    rows = [
        record(n, company_name=text, event_type="UNLISTED")
        for n, text in enumerate(names)
    ]
    rendered = scoring.with_event_text(make_df(spark, "filings", rows), TAXONOMY)
    actual = values(rendered, "record_id", "event_text", "was_truncated")
    assert actual[0][1:] == (f"There is a general notice from {name}.", False)
    assert actual[1][1:] == ("There is a general notice from .", False)
    assert [(len(text), truncated) for _, text, truncated in actual[2:]] == [
        (4800, False),
        (4800, True),
    ]


def test_native_and_batched_lexicon_scorers_agree(spark, lake):
    expected = {
        "nothing polar here": ("NEUTRAL", 1.0),
        "Growth.": ("NEUTRAL", 0.5),
        "GROWTH,growth": ("POSITIVE", 0.6667),
        "loss2loss_loss": ("NEGATIVE", 0.75),
        "growth loss": ("MIXED", 0.6667),
        "growth loss loss loss": ("NEGATIVE", 0.4),
        "growth growth growth loss": ("POSITIVE", 0.4),
        "lossy éloss İloss": ("NEUTRAL", 1.0),
        "gains " * 31: ("POSITIVE", 0.9688),
    }
    native_df = scoring.with_lexicon_scores(
        texts(spark, expected), F.col("body"), LEXICON
    )
    batched_df, _ = score(lake, expected, LEXICON.scorer())
    for scored in (native_df, batched_df):
        actual = values(scored, "text_id", "sentiment_label", "sentiment_confidence")
        assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("count", [0, 1, 25, 26, 593])
def test_scorer_is_called_once_per_batch_across_multiple_actions(lake, tmp_path, count):
    scored, outcome = score(
        lake, map(str, range(count)), make_logging_scorer(tmp_path / "calls")
    )

    expected_scores = [(n, n / 1000) for n in range(count)]
    assert values(scored, "text_id", "sentiment_confidence") == expected_scores
    assert scored.where("fell_back").isEmpty()
    batches = [
        list(range(start, min(start + 25, count))) for start in range(0, count, 25)
    ]
    assert sorted(sent for _, sent in read_logged_calls(tmp_path / "calls")) == batches
    assert outcome.figures == {"batches": len(batches), "failed_batches": 0}


def test_batch_size_and_pause_are_configurable(lake, tmp_path):
    rate_limit = Pacing(batch_size=2, pause_seconds=0.2, parallel_calls=1)
    score(lake, "01234", make_logging_scorer(tmp_path / "calls"), rate_limit)
    times, batches = zip(*read_logged_calls(tmp_path / "calls"))
    assert sorted(batches) == [[0, 1], [2, 3], [4]]
    assert all(later - earlier >= 0.2 for earlier, later in zip(times, times[1:]))
    with pytest.raises(ValueError, match="Invalid pacing"):
        Pacing(batch_size=0)


def test_invalid_response_fails_only_its_own_batch(lake):
    def unreliable_scorer(batch):
        valid = ("NEGATIVE", {"negative": 0.9, "unheard of": 0.1})
        responses = {
            "fine": [valid, ("MIXED", {})],
            "short": [valid],
            "long": [valid] * 3,
            "garbled": [valid, ("MIXED", {"mixed": "high"})],
            "silent": None,
        }
        return responses[batch[0]]

    cases = ["fine", "raises", "short", "long", "garbled", "silent"]
    bodies = [text for case in cases for text in (case, None)]
    scored, outcome = score(
        lake, bodies, unreliable_scorer, Pacing(batch_size=2, pause_seconds=0)
    )

    actual = values(
        scored, "text_id", "sentiment_label", "sentiment_confidence", "fell_back"
    )
    successful_rows = [("NEGATIVE", 0.9, False), ("MIXED", 0.5, False)]
    assert [row[1:] for row in actual] == successful_rows + [
        ("NEUTRAL", 0.5, True)
    ] * 10
    assert outcome.figures == {"batches": 6, "failed_batches": 5}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_gold_from_stub_model_matches_gold_from_lexicon(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected, columns = run_sql(input_dir, medallion_sql.GOLD_FROM_LEXICON)
    gold = medallion.silver_to_gold_hosted_model(spark, input_dir)
    assert_same_rows(values(gold, *dict(columns)), expected)


def test_gold_keeps_all_rows_when_model_is_unavailable(spark, awkward_dir):
    def failing_scorer(batch):
        raise ConnectionError

    gold = medallion.silver_to_gold_hosted_model(
        spark, awkward_dir, failing_scorer, NO_RATE_LIMIT
    )
    expected, _ = run_sql(awkward_dir, medallion_sql.GOLD_FROM_REPLIES)
    actual = values(
        gold, "sentiment_label", "sentiment_confidence", "recommended_action"
    )
    assert actual == [("NEUTRAL", 0.5, "ROUTINE")] * len(expected)


@pytest.mark.parametrize(("share_texts", "most_lost"), [(False, 25), (True, 201)])
def test_failed_call_affects_one_batch_unless_texts_are_deduplicated(
    lake, share_texts, most_lost
):
    def scorer(batch):
        return (
            []
            if any("Unlucky" in text for text in batch)
            else [("MIXED", {})] * len(batch)
        )

    rows = [record(n, str(n % 150)) for n in range(200)] + [
        record(200, company_name="Unlucky")
    ]
    silver = to_silver(
        make_df(lake.spark, "filings", rows).drop("record_id", "arrived_at"), TAXONOMY
    )
    scored = from_model(lake, TAXONOMY, scorer, NO_RATE_LIMIT, share_texts).attach(
        silver
    )
    fallback_flags = values(scored, "fell_back")
    assert len(fallback_flags) == 201 and 0 < sum(fallback_flags) <= most_lost


def test_rerun_after_crash_does_not_resend_persisted_batches(lake, tmp_path):
    scorer = make_logging_scorer(tmp_path / "calls")
    bodies = list(map(str, range(10)))
    rate_limit = Pacing(
        batch_size=2, pause_seconds=0, parallel_calls=1, calls_per_task=2
    )
    with stopped_at(
        Table, "replace", lambda table, _: table.path.endswith("first_batch=4")
    ):
        score(lake, bodies, scorer, rate_limit)
    scored, _ = score(lake, bodies, scorer, rate_limit)

    assert values(scored, "sentiment_confidence") == [n / 1000 for n in range(10)]
    assert len(read_logged_calls(tmp_path / "calls")) == 5
    scored_subset, _ = score(lake, "7", scorer, rate_limit)
    assert values(scored_subset, "sentiment_confidence") == [0.007]


def test_concurrent_calls_resume_after_crash_without_skipping_batches(lake, tmp_path):
    parallelism = lake.spark.sparkContext.defaultParallelism
    scorer = make_logging_scorer(tmp_path / "calls")
    bodies = list(map(str, range(4 * parallelism)))
    rate_limit = Pacing(batch_size=1, pause_seconds=0, calls_per_task=1)
    with stopped_at(
        Table, "replace", lambda table, _: table.path.endswith(f"batch={parallelism}")
    ):
        score(lake, bodies, scorer, rate_limit)
    scored, _ = score(lake, bodies, scorer, rate_limit)

    assert values(scored, "sentiment_confidence") == [
        n / 1000 for n in range(4 * parallelism)
    ]
    sent = sorted(text for _, [text] in read_logged_calls(tmp_path / "calls"))
    assert sent == sorted(
        [*range(4 * parallelism), *range(2 * parallelism, 3 * parallelism)]
    )


def test_pending_batch_files_are_read_only_once(lake):
    rate_limit = Pacing(
        batch_size=2, pause_seconds=0, parallel_calls=2, calls_per_task=2
    )
    with patch(
        "filingpulse.plans.sentiment.call_in_batches", wraps=call_in_batches
    ) as spy:
        scored, _ = score(lake, ["growth growth"] * 23, LEXICON.scorer(), rate_limit)

    input_files = [
        file for call in spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert len(input_files) == len(set(input_files)) >= 3
    assert values(scored, "text_id", "sentiment_label") == [
        (n, "POSITIVE") for n in range(23)
    ]


def test_batches_contain_only_texts_and_scores_join_back_to_filings(lake):
    def scorer(batch):
        return [("MIXED", {"mixed": int(text.split("#")[1]) / 100}) for text in batch]

    rows = [record(n, str(n % 40), company_name=f"#{n % 40}#") for n in range(60)]
    silver = to_silver(
        make_df(lake.spark, "filings", rows).drop("record_id", "arrived_at"), TAXONOMY
    )
    scored = from_model(lake, TAXONOMY, scorer, NO_RATE_LIMIT).attach(silver)

    expected = sorted((str(n % 40), n % 40 / 100) for n in range(60))
    assert values(scored, "filing_id", "sentiment_confidence") == expected
    assert values(scored, *silver.columns) == values(silver)
    sent = lake.spark.read.parquet(lake.path("scoring/event_texts")).select(
        F.inline("members")
    )
    hash_ordered = scoring.with_event_text(silver, TAXONOMY).orderBy(
        F.xxhash64(*silver.columns)
    )
    assert values(sent) == list(
        enumerate(row.event_text for row in hash_ordered.collect())
    )


def test_nan_score_is_treated_as_missing(lake):
    scored, _ = score(lake, "a", lambda batch: [("MIXED", {"mixed": float("nan")})])
    assert values(scored, "sentiment_label", "sentiment_confidence") == [("MIXED", 0.5)]


def test_scorer_can_be_initialised_once_per_task(lake):
    def make_scorer():
        scorer_id = uuid.uuid4().hex
        return lambda batch: [(scorer_id, {})] * len(batch)

    rate_limit = Pacing(batch_size=1, pause_seconds=0, parallel_calls=2)
    scored, _ = score(lake, "abcdefghijklmnop", PerTask(make_scorer), rate_limit)
    assert len(set(values(scored, "sentiment_label"))) == 2


def test_signal_history_is_point_in_time_correct(spark):
    records = make_df(
        spark, "filings", [record(1, event_type="OTHER"), record(5, event_type="X")]
    )
    replies = make_df(
        spark, "sentiment_replies", [make_reply("f", "NEGATIVE", hours=3)]
    )
    history_df = history.signal_history(
        records, answers.predictions_from_replies(replies), TAXONOMY
    )
    snapshots = [
        history.signals_as_of(history_df, START + timedelta(hours=h))
        for h in (0, 1, 3, 9)
    ]
    assert [values(df, "event_type", "trading_signal") for df in snapshots] == [
        [],
        [("OTHER", "NEUTRAL")],
        [("OTHER", "BEARISH")],
        [("X", "BEARISH")],
    ]
