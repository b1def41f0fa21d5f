"""Tests for the error bounds of approximate aggregates and for model quality on held-out data."""

import itertools
import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from filingpulse.learning import distress, labels
from filingpulse.operators import sketches
from filingpulse.queries import learning, trends
from filingpulse.queries.layers_sql import GOLD
from tests.support import (
    TAXONOMY,
    make_df,
    read_rows,
    record,
    run_concurrently,
    run_sql,
    values,
)

CUTOFF = datetime(2026, 1, 1)
LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
QUERIES = (
    trends.approx_active_companies,
    trends.approx_confidence_quantiles,
    learning.learn_text_sentiment,
    learning.learn_fallback_labels,
    learning.learn_event_types,
    learning.learn_distress_risk,
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, folder):
    def run_query(query, session):
        return query(session, folder).collect()

    futures = run_concurrently(
        spark, {query: partial(run_query, query) for query in QUERIES}
    )
    return lambda query: futures[query].result()


def accuracy(pairs):
    matches = [predicted == label for predicted, label in pairs if label is not None]
    return sum(matches) / len(matches)


def test_approx_company_counts_are_within_tolerance_at_every_cube_level(result, folder):
    expected, _ = run_sql(
        folder,
        f"""WITH {GOLD}
        SELECT coalesce(report_month, 'ALL'), coalesce(sector_relevance, 'ALL'), count(*),
            count(DISTINCT cik)
        FROM (SELECT *, strftime(filing_day, '%Y-%m') AS report_month FROM enriched)
        WHERE cik <> '' AND filing_day IS NOT NULL
        GROUP BY CUBE (report_month, sector_relevance) HAVING count(*) > 0""",
    )
    actual = sorted(result(trends.approx_active_companies))
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    for row, (*_, exact_count) in zip(actual, sorted(expected)):
        assert row.company_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    records_df = spark.range(200_000).selectExpr(
        "string(id) AS cik", "'2026-01-01' AS filed_date", "'OTHER' AS event_type"
    )
    duplicated_df = records_df.union(records_df.where("cik < '5'")).repartition(3)
    estimates = {
        row.company_count
        for df in (records_df, records_df.coalesce(1), duplicated_df)
        for row in sketches.estimate_active_companies(df, TAXONOMY).collect()
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.05)]


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(result, folder):
    scores = {}
    for row in read_rows(folder, "sentiment_replies"):
        score = (
            (row["scores"] or {}).get(row["label"].lower())
            if row["label"] in LABELS
            else None
        )
        if score is not None:
            scores.setdefault((f"{row['replied_at']:%Y-%m}", row["label"]), []).append(
                score
            )
    actual = result(trends.approx_confidence_quantiles)
    assert {row[:2]: row.reply_count for row in actual} == {
        k: len(v) for k, v in scores.items()
    }
    for row in actual:
        sorted_scores = sorted(scores[row[:2]])
        tolerance = 0.01 * row.reply_count + 1
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = bisect_left(sorted_scores, value) + 1
            max_rank = bisect_right(sorted_scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_scores)
                <= max_rank + tolerance
            )


def test_text_sentiment_matches_analyst_labels_after_cutoff(result, folder, sample_dir):
    texts = [
        row for row in read_rows(folder, "filing_texts") if row["fetched_at"] >= CUTOFF
    ]
    analyst_labels = {row["text_id"]: row["analyst_label"] for row in texts}
    actual = result(learning.learn_text_sentiment)
    assert sorted(row.text_id for row in actual) == sorted(analyst_labels)
    assert all(
        r.sentiment_label in LABELS and 0.25 <= r.sentiment_confidence <= 1
        for r in actual
    )
    if folder == sample_dir:
        assert (
            accuracy(
                (row.sentiment_label, analyst_labels[row.text_id]) for row in actual
            )
            >= 0.8
        )


def test_fallback_labels_match_held_out_replies(result, folder, sample_dir):
    replies = read_rows(folder, "sentiment_replies")
    training_ids = {
        r["filing_id"]
        for r in replies
        if r["replied_at"] < CUTOFF and r["label"] in LABELS
    }
    filing_ids = {
        row["filing_id"] for row in read_rows(folder, "filings") if row["filing_id"]
    }
    actual = result(learning.learn_fallback_labels)
    assert sorted(row.filing_id for row in actual) == sorted(filing_ids - training_ids)
    assert all(
        row.predicted_label in LABELS and 0.25 <= row.probability <= 1 for row in actual
    )
    if folder == sample_dir:
        reply_labels = {row["filing_id"]: row["label"] for row in replies}
        assert (
            accuracy(
                (row.predicted_label, reply_labels.get(row.filing_id)) for row in actual
            )
            >= 0.8
        )


def test_predicts_event_types_for_held_out_and_unlabelled_texts(
    result, folder, sample_dir
):
    expected, _ = run_sql(
        folder,
        """SELECT text_id, known FROM filing_texts LEFT JOIN (
            SELECT filing_id, first(event_type ORDER BY arrived_at, record_id) AS known FROM filings
            WHERE filing_id <> '' GROUP BY 1 HAVING known IN (SELECT event_type FROM item_codes)
        ) USING (filing_id) WHERE known IS NULL OR fetched_at >= '2026-01-01'""",
    )
    valid_types = {row["event_type"] for row in read_rows(folder, "item_codes")}
    actual = result(learning.learn_event_types)
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert all(
        row.predicted_event_type in valid_types and 0 <= row.probability <= 1
        for row in actual
    )
    if folder == sample_dir:
        assert (
            accuracy((row.predicted_event_type, row.known_event_type) for row in actual)
            >= 0.75
        )


def test_distress_risk_ranks_critical_companies_higher(result, folder, sample_dir):
    expected, _ = run_sql(
        folder,
        """SELECT cik, count(*) FILTER (rule_sentiment = 'CRITICAL'
            AND arrived_at >= '2026-04-01' AND arrived_at < '2026-06-30') > 0
        FROM filings LEFT JOIN event_taxonomy USING (event_type)
        WHERE cik <> '' GROUP BY cik HAVING min(arrived_at) < '2026-04-01'""",
    )
    actual = result(learning.learn_distress_risk)
    assert sorted((row.cik, row.became_critical) for row in actual) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in actual)
    if folder == sample_dir:
        positive_scores = [row.risk for row in actual if row.became_critical]
        negative_scores = [row.risk for row in actual if not row.became_critical]
        assert (
            accuracy(
                (pos > neg, True) for pos in positive_scores for neg in negative_scores
            )
            >= 0.6
        )


def test_held_out_labels_do_not_leak_into_training(spark, lake):
    before_cutoff = CUTOFF - timedelta(days=1)
    rows = [
        (before_cutoff, "growth", "POSITIVE"),
        (before_cutoff, "no growth", "NEGATIVE"),
    ] * 3
    rows += [
        (CUTOFF, "No growth!", label)
        for label in ("POSITIVE",) * 9 + ("NEGATIVE", None)
    ]
    texts = [
        {"text_id": n, "fetched_at": fetched_at, "body": body, "analyst_label": label}
        for n, (fetched_at, body, label) in enumerate(rows)
    ]
    scored_df, outcome = labels.train_sentiment_classifier(
        lake, make_df(spark, "filing_texts", texts), CUTOFF.date()
    )
    assert values(scored_df.drop("text_id").distinct(), "trading_signal") == ["BEARISH"]
    assert outcome.figures == {
        "examples": 6,
        "rows": 11,
        "checked": 10,
        "accuracy": 0.1,
    }
    unseen_df = spark.sql("SELECT 'more growth' AS text")
    assert values(
        labels.TEXT_SENTIMENT_CLASSIFIER.predict(lake, unseen_df), "predicted_label"
    ) == ["POSITIVE"]


def test_duplicate_texts_do_not_dominate_training(spark, lake):
    examples = [("strong growth", "POSITIVE"), ("weak demand", "NEGATIVE")]
    examples += [("the same notice again", "POSITIVE")] * 1000
    labels.TEXT_SENTIMENT_CLASSIFIER.train(
        lake, spark.createDataFrame(examples, ["text", "known_label"])
    )
    predictions_df = labels.TEXT_SENTIMENT_CLASSIFIER.predict(
        lake, spark.sql("SELECT 'weak demand again' AS text")
    )
    assert values(predictions_df, "predicted_label") == ["NEGATIVE"]


def test_large_vocabulary_retains_rare_tokens(spark, lake):
    shared_text = " ".join(
        map("".join, itertools.product("abcdefghijklmnop", repeat=4))
    )
    examples = [
        (f"{shared_text} upturn", "POSITIVE"),
        (f"{shared_text} slump", "NEGATIVE"),
    ]
    labels.TEXT_SENTIMENT_CLASSIFIER.train(
        lake, spark.createDataFrame(examples, ["text", "known_label"])
    )
    input_df = spark.createDataFrame([("slump",), ("upturn",)], ["text"])
    predictions = values(
        labels.TEXT_SENTIMENT_CLASSIFIER.predict(lake, input_df),
        "text",
        "predicted_label",
    )
    assert predictions == [("slump", "NEGATIVE"), ("upturn", "POSITIVE")]


def test_training_periods_are_configurable(spark):
    filings_df = make_df(spark, "filings", [record(1, hours=-24 * 1000)])
    features_df = distress.build_company_features(
        filings_df, TAXONOMY, date(2026, 4, 1), training_periods=7
    )
    assert values(features_df, "target") == list(range(-7, 1))


def test_filings_after_cutoff_do_not_leak_into_risk_scores(spark, lake):
    def make_filing(record_id, cik, days, event_type):
        return record(
            record_id, str(record_id), hours=24 * days, cik=cik, event_type=event_type
        )

    past_filings = [
        make_filing(1, "fell", -150, "AUDITOR_CHANGE"),
        make_filing(2, "fell", -30, "BANKRUPTCY"),
        make_filing(3, "steady", -150, "OTHER"),
        make_filing(4, "shaky", -5, "AUDITOR_CHANGE"),
    ]
    future_filings = [
        make_filing(5, "shaky", 40, "BANKRUPTCY"),
        make_filing(6, "unknown", 40, "BANKRUPTCY"),
    ]
    risks = []
    for rows in (past_filings, past_filings + future_filings):
        scored_df, outcome = distress.train_distress_model(
            lake, make_df(spark, "filings", rows), TAXONOMY, date(2026, 4, 1)
        )
        risks.append(dict(values(scored_df, "cik", "risk")))
    assert risks[1] == pytest.approx(risks[0])
    assert risks[0]["shaky"] > risks[0]["steady"]
    assert math.isclose(outcome.figures["ranking_auc"], 1)
