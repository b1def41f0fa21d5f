"""Queries for the Silver and Gold job reports, analytical views and dashboard pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.signals import NON_NEUTRAL_LABELS
from filingpulse.operators import reports, views
from filingpulse.operators.silver import filter_accepted_filings
from filingpulse.plans import dashboard, publish
from filingpulse.queries import layers
from filingpulse.sources.inputs import Inputs


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count and severity per event type."""
    return reports.event_distribution(layers.silver(spark, data_dir))


def top_high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-severity filings."""
    return reports.top_high_severity(layers.silver(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count and mean confidence per trading signal and sentiment label."""
    return reports.sentiment_distribution(layers.signals(spark, data_dir))


def top_bearish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bearish high-severity filings, ranked by severity and confidence."""
    return reports.top_bearish(layers.gold(spark, data_dir, "NEGATIVE"))


def top_bullish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bullish filings, ranked by confidence."""
    return reports.top_bullish(layers.gold(spark, data_dir, "POSITIVE"))


def immediate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 filings flagged for immediate review."""
    return reports.immediate_review(layers.gold(spark, data_dir, "NEGATIVE"))


def view_filing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing with its signal, confidence, severity, action and URL."""
    return views.FILING_FEED.of(layers.gold(spark, data_dir))


def view_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that are both bearish and high severity."""
    return views.WATCHLIST.of(layers.gold(spark, data_dir, "NEGATIVE"))


def view_watchlist_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that are bearish, high severity or both."""
    return views.WIDE_WATCHLIST.of(layers.gold(spark, data_dir))


def view_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count, mean confidence and mean severity per signal and action."""
    return views.SIGNAL_SUMMARY.of(layers.gold(spark, data_dir))


def view_sector_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count, mean severity and mean confidence per sector and signal."""
    return views.SECTOR_SIGNALS.of(layers.gold(spark, data_dir))


def filter_feed(
    spark: SparkSession,
    data_dir: str,
    signals: Sequence[str] = reports.DEFAULT_FEED_SIGNALS,
) -> DataFrame:
    """Filter the feed to ``signals``; an empty sequence returns all rows."""
    return reports.filter_feed(view_filing_feed(spark, data_dir), signals)


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, bearish, bullish and immediate-review filing counts."""
    return reports.feed_kpis(
        views.FILING_FEED.of(layers.gold(spark, data_dir, *NON_NEUTRAL_LABELS))
    )


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per trading signal."""
    return reports.signal_distribution(
        layers.signals(spark, data_dir, *NON_NEUTRAL_LABELS)
    )


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent event types."""
    return reports.top_event_types(
        filter_accepted_filings(Inputs(spark, data_dir).filings.read())
    )


def watchlist_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist page's detail table, including each filing's URL."""
    return reports.watchlist_detail(view_watchlist(spark, data_dir))


def watchlist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist's size, immediate-review count and mean severity."""
    return reports.watchlist_kpis(view_watchlist(spark, data_dir))


def watchlist_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist filings per severity score."""
    return reports.severity_distribution(view_watchlist(spark, data_dir))


def watchlist_action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist filings per recommended action."""
    return reports.action_distribution(view_watchlist(spark, data_dir))


def signal_action_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up filings by signal and action, with count and mean confidence at each level."""
    return reports.signal_action_rollup(view_signal_summary(spark, data_dir))


def sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per sector. Signals are not needed, so classifier replies are not read."""
    filings = layers.silver(spark, data_dir).withColumn("filing_count", F.lit(1))
    return reports.sector_totals(filings)


def sector_signal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per sector, pivoted to one column per signal."""
    gold = layers.gold(spark, data_dir, *NON_NEUTRAL_LABELS)
    return reports.sector_signal_matrix(views.SECTOR_SIGNALS.of(gold))


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, publish its views in this session and return each view's size."""
    lake = layers.build_gold_lake(spark, data_dir)
    publish.publish_views(lake)
    return publish.get_view_sizes(lake)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, refresh all dashboard pages and return the counts for each chart."""
    lake = layers.build_gold_lake(spark, data_dir)
    dashboard.refresh_dashboard(lake)
    return dashboard.read_dashboard(lake, "chart_counts")
