"""Streaming queries that process all available input and then terminate."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from filingpulse.functions.scorers import PerTask, Scorer
from filingpulse.operators.batch_scoring import Pacing
from filingpulse.plans import ingest, sentiment
from filingpulse.schemas import PERIOD, SCORES
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake
from filingpulse.streaming import (
    alerts,
    bursts,
    dedup,
    intake,
    medallion,
    relay,
    replies,
    scoring,
    signals,
)
from filingpulse.streaming.runner import AVAILABLE_NOW

_FILING_COLUMNS = ("filing_id", "company_name", "cik", "event_type")

# The lexicon scorer has no quota, so it needs no throttling.
_NO_RATE_LIMIT = Pacing(pause_seconds=0)


def land_stream_in_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed record into Bronze exactly once and return the Bronze table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    medallion.land_records(
        lake, inputs.filings.stream(), AVAILABLE_NOW
    ).awaitTermination()
    return lake.bronze.read_or_empty()


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed filing to Silver and Gold exactly once and return its signal."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    medallion.keep_gold_current(
        lake, record_stream, reply_stream, inputs.taxonomy, AVAILABLE_NOW
    ).awaitTermination()
    return lake.gold.read_or_empty().select(
        *_FILING_COLUMNS,
        "filed_date",
        "severity_score",
        "sentiment_label",
        "sentiment_confidence",
        "trading_signal",
        "recommended_action",
        *PERIOD,
    )


def live_feed_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lexicon-scored signal per unseen filing in the feed poll stream."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.adopt_tracker(lake, inputs.seen_filings.read())
    sentiment_source = sentiment.from_lexicon(inputs.taxonomy, inputs.lexicon)
    poll_stream = inputs.feed_polls.stream()
    medallion.follow_feed(
        lake,
        poll_stream,
        inputs.item_codes,
        inputs.taxonomy,
        sentiment_source,
        AVAILABLE_NOW,
    ).awaitTermination()
    gold_df = lake.gold.read_or_empty()
    return gold_df.select(
        *_FILING_COLUMNS, "severity_score", "sentiment_label", "trading_signal"
    )


def feed_to_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new feed filings to the record stream, score them and count their alerts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.adopt_tracker(lake, inputs.seen_filings.read())
    poll_stream = inputs.feed_polls.stream()
    record_stream = inputs.filings.stream()
    relay.relay_feed(
        lake, poll_stream, record_stream, inputs.item_codes, AVAILABLE_NOW
    ).awaitTermination()

    streams = lake.feed_records.stream(), lake.model_replies.stream()
    scoring.score_filings(
        lake,
        *streams,
        inputs.taxonomy,
        inputs.lexicon.scorer(),
        _NO_RATE_LIMIT,
        AVAILABLE_NOW,
    ).awaitTermination()
    alerts.raise_watchlist_alerts(
        lake, *streams, inputs.taxonomy, AVAILABLE_NOW
    ).awaitTermination()

    alert_counts_df = (
        alerts.watchlist_alerts(lake).read_or_empty().groupBy("filing_id").count()
    )
    feed_records_df = lake.feed_records.read_or_empty().join(
        alert_counts_df, "filing_id", "left"
    )
    return feed_records_df.selectExpr(
        "filing_id",
        "record_id",
        "arrived_at",
        *_FILING_COLUMNS[1:],
        "coalesce(count, 0) AS alert_count",
    )


def stream_score_filings(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | PerTask | None = None,
    rate_limit: Pacing = _NO_RATE_LIMIT,
) -> DataFrame:
    """Score each unlabelled streamed filing with ``scorer`` and return all stored replies."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    scorer = scorer or inputs.lexicon.scorer()
    scoring.score_filings(
        lake,
        record_stream,
        reply_stream,
        inputs.taxonomy,
        scorer,
        rate_limit,
        AVAILABLE_NOW,
    ).awaitTermination()
    score_exprs = (f"scores.{name} AS {name}_score" for name in SCORES.names)
    replies_df = scoring.reply_store(lake, inputs.sentiment_replies.read())
    return replies_df.selectExpr(
        "filing_id", "label AS sentiment_label", *score_exprs, "newly_scored"
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first record of each filing."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    dedup.deduplicate(lake, inputs.filings.stream(), AVAILABLE_NOW).awaitTermination()
    return dedup.unique_filings(lake).read_or_empty()


def stream_dedup_horizon(
    spark: SparkSession, data_dir: str, horizon: timedelta = dedup.DEFAULT_HORIZON
) -> DataFrame:
    """Deduplicate the stream, expiring each filing's state after ``horizon``."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    dedup.deduplicate_within(
        lake, record_stream, horizon, AVAILABLE_NOW
    ).awaitTermination()
    return dedup.emitted_filings(lake).read_or_empty()


def stream_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals per ten-minute window of filing time, including late-arriving filings."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    signals.count_signal_windows(
        lake, record_stream, reply_stream, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return signals.signal_windows(lake).read()


def stream_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signal summary incrementally from separate filing and reply streams."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    signals.summarise_signals(
        lake, record_stream, reply_stream, inputs.taxonomy, AVAILABLE_NOW
    ).awaitTermination()
    return (
        signals.signal_summary(lake).read().drop("confidence_points", "severity_total")
    )


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per company and bearish high-severity filing in the stream."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    alerts.raise_watchlist_alerts(
        lake, record_stream, reply_stream, inputs.taxonomy, AVAILABLE_NOW
    ).awaitTermination()
    return alerts.watchlist_alerts(lake).read_or_empty()


def stream_company_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest signal, updated incrementally from the stream."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    record_stream = inputs.filings.stream()
    reply_stream = inputs.sentiment_replies.stream()
    signals.track_company_states(
        lake, record_stream, reply_stream, AVAILABLE_NOW
    ).awaitTermination()
    return signals.company_states(lake).read().drop("record_id", "is_answered")


def stream_reply_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed record to its reply within one hour, using the fallback if unmatched."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replies.join_replies(
        lake,
        inputs.filings.stream(),
        inputs.sentiment_replies.stream(),
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return replies.joined_records(lake)


def stream_filing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows in which a company made at least three filings."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    bursts.detect_bursts(
        lake, inputs.filings.stream(), inputs.taxonomy, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return bursts.filing_bursts(lake)


def stream_intake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unusable and high-severity records per arrival hour."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    intake.count_intake(
        lake, inputs.filings.stream(), inputs.taxonomy, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return intake.intake_rates(lake).read()
