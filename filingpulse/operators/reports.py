"""Reports over Silver, Gold and the views: distributions, KPIs and top-N lists.

Counts are partially aggregated before the shuffle, and top-N queries keep ``n`` rows per task, so
neither is sensitive to data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.signals import CONFIDENCE_PLACES, SIGNALS, to_basis_points

DEFAULT_FEED_SIGNALS = ("BULLISH", "BEARISH")

_FEED_COLUMNS = (
    "company_name",
    "event_type",
    "filed_date",
    "trading_signal",
    "confidence_pct",
    "severity_score",
    "recommended_action",
)
_FILING_COLUMNS = ("filing_id", "company_name", "event_type")


def _count_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("filing_count"))


def _top_n(
    rows: DataFrame, columns: Sequence[str], descending: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows by the ``descending`` columns, using the rest as tiebreakers."""
    tiebreakers = (name for name in columns if name not in descending)
    return (
        rows.select(*columns).orderBy(*map(F.desc, descending), *tiebreakers).limit(n)
    )


def _has_signal(signal: str) -> Column:
    return F.col("trading_signal") == signal


def _needs_immediate_review() -> Column:
    return F.col("recommended_action") == "IMMEDIATE_REVIEW"


def event_distribution(silver: DataFrame, n: int = 20) -> DataFrame:
    """Count filings per event type and return the top ``n`` by severity, then count."""
    counts = _count_by(silver, "event_type", "preliminary_sentiment", "severity_score")
    return _top_n(counts, counts.columns, ("severity_score", "filing_count"), n)


def top_high_severity(silver: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` high-severity filings by severity score."""
    columns = (
        *_FILING_COLUMNS,
        "severity_score",
        "preliminary_sentiment",
        "filed_date",
    )
    return _top_n(silver.where("is_high_severity"), columns, ("severity_score",), n)


def sentiment_distribution(gold: DataFrame) -> DataFrame:
    """Return the filing count and mean confidence per signal and label, most frequent first.

    The mean is computed over integer basis points, so rounding does not depend on row order.
    """
    mean_basis_points = F.sum(to_basis_points()) / F.count("*")
    return (
        gold.groupBy("trading_signal", "sentiment_label")
        .agg(
            F.count("*").alias("filing_count"),
            (F.round(mean_basis_points) / 10**CONFIDENCE_PLACES).alias(
                "avg_confidence"
            ),
        )
        .orderBy(F.desc("filing_count"), "sentiment_label")
    )


def top_bearish(gold: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` bearish high-severity filings by severity, then confidence."""
    columns = (
        *_FILING_COLUMNS,
        "severity_score",
        "sentiment_label",
        "sentiment_confidence",
        "recommended_action",
    )
    bearish = gold.where(_has_signal("BEARISH") & F.col("is_high_severity"))
    return _top_n(bearish, columns, ("severity_score", "sentiment_confidence"), n)


def top_bullish(gold: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` bullish filings by confidence, regardless of severity."""
    columns = (*_FILING_COLUMNS, "sentiment_confidence", "recommended_action")
    return _top_n(
        gold.where(_has_signal("BULLISH")), columns, ("sentiment_confidence",), n
    )


def immediate_review(gold: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` filings with action IMMEDIATE_REVIEW, ordered by filing ID."""
    columns = (*_FILING_COLUMNS, "filed_date", "trading_signal", "sentiment_confidence")
    return _top_n(gold.where(_needs_immediate_review()), columns, (), n)


def filter_feed(
    feed: DataFrame, signals: Sequence[str] = DEFAULT_FEED_SIGNALS
) -> DataFrame:
    """Return the feed page's table filtered to ``signals``. An empty sequence keeps all rows."""
    filtered = feed.where(F.col("trading_signal").isin(*signals)) if signals else feed
    return filtered.select(*_FEED_COLUMNS)


def feed_kpis(feed: DataFrame) -> DataFrame:
    """Return the feed page's KPIs as a single row."""
    return feed.agg(
        F.count("*").alias("total_filings"),
        F.count_if(_has_signal("BEARISH")).alias("bearish_count"),
        F.count_if(_has_signal("BULLISH")).alias("bullish_count"),
        F.count_if(_needs_immediate_review()).alias("immediate_review_count"),
    )


def signal_distribution(feed: DataFrame) -> DataFrame:
    """Count filings per trading signal, most frequent first."""
    return _count_by(feed, "trading_signal").orderBy(
        F.desc("filing_count"), "trading_signal"
    )


def top_event_types(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent event types."""
    counts = _count_by(feed, "event_type")
    return _top_n(counts, counts.columns, ("filing_count",), n)


def watchlist_detail(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist page's table: the feed columns plus the filing URL."""
    return watchlist.select(*_FEED_COLUMNS, "filing_url")


def watchlist_kpis(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist page's KPIs. ``watchlist_size`` counts filings, not companies."""
    return watchlist.agg(
        F.count("*").alias("watchlist_size"),
        F.count_if(_needs_immediate_review()).alias("immediate_review_count"),
        F.round(F.avg("severity_score"), 1).alias("avg_severity"),
    )


def severity_distribution(watchlist: DataFrame) -> DataFrame:
    """Count filings per severity score, lowest severity first."""
    return _count_by(watchlist, "severity_score").orderBy("severity_score")


def action_distribution(watchlist: DataFrame) -> DataFrame:
    """Count filings per recommended action, most frequent first."""
    counts = _count_by(watchlist, "recommended_action")
    return counts.orderBy(F.desc("filing_count"), "recommended_action")


def signal_action_rollup(summary: DataFrame) -> DataFrame:
    """Roll up the signal summary: grand total (depth 0), signal (1), and signal and action (2)."""
    weighted_confidence = F.sum(F.col("avg_confidence_pct") * F.col("filing_count"))
    depth = 2 - F.grouping("trading_signal") - F.grouping("recommended_action")
    return (
        summary.rollup("trading_signal", "recommended_action")
        .agg(
            depth.cast("long").alias("depth"),
            F.sum("filing_count").alias("filing_count"),
            (weighted_confidence / F.sum("filing_count")).alias("avg_confidence_pct"),
        )
        .fillna("ALL")
    )


def sector_totals(sector_signals: DataFrame) -> DataFrame:
    """Sum filing counts per sector across all signals, lowest count first."""
    return (
        sector_signals.groupBy("sector_relevance")
        .agg(F.sum("filing_count").alias("filing_count"))
        .orderBy("filing_count", "sector_relevance")
    )


def sector_signal_matrix(sector_signals: DataFrame) -> DataFrame:
    """Pivot to one row per sector with a count column for each of the four signals."""
    counts = (
        F.sum(F.when(_has_signal(signal), F.col("filing_count")).otherwise(0)).alias(
            f"{signal.lower()}_count"
        )
        for signal in SIGNALS
    )
    return sector_signals.groupBy("sector_relevance").agg(*counts)
