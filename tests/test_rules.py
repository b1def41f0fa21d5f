"""Tests for row-level rules: taxonomy, defaults, periods, dates, confidence, signals, actions."""

from datetime import date, datetime

import pytest

from filingpulse.functions import dates, signals
from filingpulse.operators import silver
from filingpulse.operators.gold import with_reply_sentiment
from filingpulse.sources import lookups
from filingpulse.sources.lookups import Lexicon, Taxonomy
from tests.support import ITEM_CODES, TAXONOMY, make_df, record, make_reply, values


def values_by_record_id(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in values(df, "record_id", *columns)
    ]


def make_records_with_field(spark, field, field_values):
    return make_df(
        spark,
        "filings",
        [record(n, **{field: value}) for n, value in enumerate(field_values)],
    )


def test_event_types_map_to_taxonomy_attributes(spark):
    expected = {
        "EARNINGS_RELEASE": (4, "WATCH", "ALL_SECTORS", True, False),
        "ASSET_ACQUISITION": (5, "BULLISH", "FINANCE_STRATEGY", True, True),
        "MATERIAL_AGREEMENT": (3, "BULLISH", "LEGAL_STRATEGY", False, True),
        "EXECUTIVE_CHANGE": (4, "BEARISH", "GOVERNANCE", True, True),
        "RESTRUCTURING_LAYOFFS": (5, "BEARISH", "OPERATIONS_HR", True, True),
        "BANKRUPTCY": (5, "CRITICAL", "FINANCE_LEGAL", True, True),
        "AGREEMENT_TERMINATION": (3, "BEARISH", "LEGAL_STRATEGY", False, True),
        "ASSET_IMPAIRMENT": (4, "BEARISH", "FINANCE_ACCOUNTING", True, True),
        "EXCHANGE_DELISTING": (5, "CRITICAL", "FINANCE_COMPLIANCE", True, True),
        "AUDITOR_CHANGE": (4, "BEARISH", "FINANCE_COMPLIANCE", True, True),
        "CHARTER_AMENDMENT": (2, "NEUTRAL", "GOVERNANCE_LEGAL", False, False),
        "REGULATION_FD": (2, "NEUTRAL", "INVESTOR_RELATIONS", False, False),
        "FINANCIAL_STATEMENTS": (3, "WATCH", "FINANCE_ACCOUNTING", False, False),
        "OTHER_MATERIAL_EVENT": (2, "WATCH", "GENERAL", False, False),
        **dict.fromkeys(
            ["OTHER", "UNKNOWN", "bankruptcy", "", None],
            (1, "NEUTRAL", "GENERAL", False, False),
        ),
    }
    silver_df = silver.to_silver(
        make_records_with_field(spark, "event_type", expected), TAXONOMY
    )
    attribute_columns = (*silver.UNLISTED_EVENT, "is_high_severity", "is_market_moving")
    assert values_by_record_id(silver_df, *attribute_columns) == list(expected.values())
    assert values_by_record_id(silver_df, "event_type")[-3:] == [
        "bankruptcy",
        "",
        "UNKNOWN",
    ]


def test_missing_fields_use_defaults(spark):
    id_only_df = make_df(spark, "filings", [{"record_id": 1}])
    row = silver.to_silver(id_only_df, TAXONOMY, version="trial").first()
    assert (row.form_type, row.item_code, row.event_type) == (
        "8-K",
        "UNKNOWN",
        "UNKNOWN",
    )
    assert {
        row.filing_id,
        row.company_name,
        row.cik,
        row.filed_date,
        row.ingested_at,
    } == {""}
    assert row.etl_version == "trial"


def test_filing_period_uses_first_two_date_components_without_range_checks(spark):
    expected_periods = {
        "2025-03-17": (2025, 3),
        "2025-03-17T09:30:00": (2025, 3),
        "2026-13-45": (2026, 13),
        "17-07-2026": (17, 7),
        "20260-0517": (20260, 517),
        None: (2026, 1),
        "": (2026, 7),
        "2025-3-1": (2026, 7),
    }
    rejected_dates = [
        "2026/07/17",
        "2026071700",
        " 2026-07-17",
        "2026-0717\n",
        "not a date",
    ]
    accepted_df = silver.filter_accepted_filings(
        make_records_with_field(
            spark, "filed_date", [*expected_periods, *rejected_dates]
        )
    )
    assert values_by_record_id(accepted_df, "filing_year", "filing_month") == list(
        expected_periods.values()
    )


def test_fallback_periods_are_configurable(spark):
    undated_df = make_records_with_field(spark, "filed_date", [None, "soon"])
    result_df = silver.with_filing_period(undated_df, missing=(1, 2), short=(3, 4))
    assert values_by_record_id(result_df, "filing_year", "filing_month") == [
        (1, 2),
        (3, 4),
    ]


def test_parse_date_prefix_returns_null_for_invalid_dates(spark):
    date_strings = [
        "2024-02-29",
        "2024-02-29junk",
        "2026-02-29",
        "0000-01-01",
        "2026-3-01",
        "",
        None,
    ]
    records_df = make_records_with_field(spark, "filed_date", date_strings)
    parsed_df = records_df.withColumn("day", dates.parse_date_prefix("filed_date"))
    assert values_by_record_id(parsed_df, "day") == [date(2024, 2, 29)] * 2 + [None] * 5


def test_parse_epoch_seconds_requires_valid_timestamp_with_timezone(spark):
    valid_timestamps = [
        "2026-03-08T02:30:00Z",
        "2026-07-31T21:00:00-04:00",
        "1969-12-31T23:59:59+05:45",
    ]
    invalid_timestamps = [
        "2026-07-31T21:00:00",
        "2026-07-31T24:00:00Z",
        "2026-02-30T10:00:00Z",
        "n/a",
        None,
    ]
    records_df = make_records_with_field(
        spark, "filed_datetime", valid_timestamps + invalid_timestamps
    )
    epoch_seconds = values_by_record_id(
        records_df.withColumn("at", dates.parse_epoch_seconds("filed_datetime")), "at"
    )
    assert (
        epoch_seconds
        == [datetime.fromisoformat(text).timestamp() for text in valid_timestamps]
        + [None] * 5
    )


def test_signal_and_action_for_every_label_and_severity(spark):
    routine = ["ROUTINE"] * 5
    expected = {
        "NEGATIVE": ("BEARISH", [*routine[:3], "REVIEW", "IMMEDIATE_REVIEW"]),
        "POSITIVE": ("BULLISH", routine[:3] + ["MONITOR_OPPORTUNITY"] * 2),
        "MIXED": ("WATCH", ["MONITOR"] * 5),
        "NEUTRAL": ("NEUTRAL", routine),
        "negative": ("NEUTRAL", routine),
    }
    combinations = [(label, severity) for label in expected for severity in range(1, 6)]
    input_df = spark.createDataFrame(
        combinations, "sentiment_label string, severity_score long"
    )
    result_rows = input_df.select(
        "*", signals.trading_signal(), signals.recommended_action()
    ).collect()
    for label, severity, signal, action in result_rows:
        assert (signal, action) == (
            expected[label][0],
            expected[label][1][severity - 1],
        )


def test_confidence_uses_label_score_or_default(spark):
    replies = [
        make_reply("0", "POSITIVE", 0.03125),
        make_reply("1", "Mixed", 0.61235),
        make_reply("2", "NEGATIVE", None),
        make_reply("3", "UNSURE"),
        make_reply("4", None),
    ]
    filings_df = make_records_with_field(spark, "filing_id", "012345")
    scored_df = with_reply_sentiment(
        filings_df, make_df(spark, "sentiment_replies", replies)
    )
    assert values_by_record_id(
        scored_df, "sentiment_label", "sentiment_confidence", "fell_back"
    ) == [
        ("POSITIVE", 0.0313, False),
        ("Mixed", 0.6124, False),
        ("NEGATIVE", 0.5, False),
        ("UNSURE", 0.5, False),
        ("NEUTRAL", 0.5, True),
        ("NEUTRAL", 0.5, True),
    ]


def test_item_codes_map_to_event_types(spark):
    records_df = make_records_with_field(
        spark, "item_code", [" 1.03 ", "5.07", "1.03,9.01", " ", "UNKNOWN", None]
    )
    event_types = values_by_record_id(
        silver.with_item_event_type(records_df, ITEM_CODES), "event_type"
    )
    assert event_types == [
        "BANKRUPTCY",
        "OTHER",
        "OTHER",
        "UNKNOWN",
        "UNKNOWN",
        "UNKNOWN",
    ]


def test_lookups_reject_duplicate_keys_and_nulls(spark):
    with pytest.raises(ValueError, match="repeated values of event_type"):
        Taxonomy.load(
            make_df(spark, "event_taxonomy", TAXONOMY.rows + TAXONOMY.rows[:1])
        )
    with pytest.raises(ValueError, match=r"repeated values of word: \['fine'\]"):
        Lexicon([("fine", "POSITIVE"), ("fine", "NEGATIVE")])
    with pytest.raises(ValueError, match="holds nulls"):
        Lexicon([("fine", None)])


def test_lookup_too_large_to_broadcast_is_rejected(spark):
    oversized_df = spark.range(10**12).selectExpr(
        "string(id) AS word", "'POSITIVE' AS polarity"
    )
    with pytest.raises(ValueError, match="too large"):
        Lexicon.load(oversized_df)
    with pytest.raises(ValueError, match="too large"):
        Lexicon([("a" * lookups.MAX_LOOKUP_CHARS, "POSITIVE")])
