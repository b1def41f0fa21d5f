"""Signal trends over time and comparisons against the taxonomy rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.functions import signals
from filingpulse.functions.dates import Period, parse_date_prefix
from filingpulse.operators.gold import with_reply_label, with_trading_signal
from filingpulse.operators.identity import get_first_arrivals


def daily_signal_trend(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each signal's count, share and rolling 7-day count for every day with filings."""
    dated = records.withColumn("filing_day", parse_date_prefix("filed_date"))
    filings = get_first_arrivals(
        dated.where(F.col("filing_day").isNotNull()), "filing_day"
    )
    daily_counts = (
        with_trading_signal(with_reply_label(filings, replies))
        .groupBy("filing_day")
        .agg(
            F.count("*").alias("day_total"),
            *(
                F.count_if(F.col("trading_signal") == name).alias(name)
                for name in signals.SIGNALS
            ),
        )
    )
    signal_counts = daily_counts.unpivot(
        ["filing_day", "day_total"],
        list(signals.SIGNALS),
        "trading_signal",
        "filing_count",
    )
    signal_window = Window.partitionBy("trading_signal").orderBy(
        F.unix_date("filing_day")
    )
    return signal_counts.select(
        "filing_day",
        "trading_signal",
        "filing_count",
        (F.col("filing_count") / F.col("day_total")).alias("day_share"),
        F.sum("filing_count").over(signal_window.rangeBetween(-6, 0)).alias("count_7d"),
    )


def _in_period(year: int, month: int) -> Column:
    return (F.col("filing_year") == year) & (F.col("filing_month") == month)


def monthly_sector_change(gold: DataFrame, period: Period) -> DataFrame:
    """Compute the month-over-month change in filing count per sector and signal for ``period``.

    On the stored Gold table, partition pruning limits the scan to these two months.
    """
    year, month = period
    if not 1 <= month <= 12:
        raise ValueError(f"Not a calendar month: {period}")
    is_current = _in_period(year, month)
    is_previous = _in_period(year, month - 1) if month > 1 else _in_period(year - 1, 12)
    scaled_delta = 100 * (F.col("filing_count") - F.col("previous_count"))
    return (
        gold.where(is_current | is_previous)
        .groupBy("sector_relevance", "trading_signal")
        .agg(
            F.count_if(is_current).alias("filing_count"),
            F.count_if(is_previous).alias("previous_count"),
        )
        .withColumn("change_pct", F.try_divide(scaled_delta, F.col("previous_count")))
    )


def rule_model_agreement(gold: DataFrame) -> DataFrame:
    """Cross-tabulate rule-based sentiment and classifier signal. Requires ``fell_back``."""
    rule = F.col("rule_based_sentiment")
    signal = F.col("trading_signal")
    pair_counts = gold.groupBy(rule, signal).agg(
        F.count("*").alias("filing_count"),
        F.count_if("fell_back").alias("fallback_count"),
    )
    rule_total = F.sum("filing_count").over(Window.partitionBy(rule))
    return pair_counts.withColumns(
        {
            "rule_share": F.col("filing_count") / rule_total,
            "agrees": (rule == signal) | ((rule == "CRITICAL") & (signal == "BEARISH")),
        }
    )


def taxonomy_change_impact(gold: DataFrame, overrides: Mapping[str, int]) -> DataFrame:
    """Count filings and companies whose action would change under new event type severities."""
    severity_map = F.create_map(
        *(F.lit(value) for pair in overrides.items() for value in pair)
    )
    severity = F.try_element_at(
        severity_map.cast("map<string,long>"), F.col("event_type")
    )
    affected = gold.where(F.col("event_type").isin(list(overrides)))
    actions = affected.withColumn("proposed_severity", severity).select(
        "event_type",
        F.col("recommended_action").alias("old_action"),
        signals.recommended_action(severity="proposed_severity").alias("new_action"),
        F.nullif("cik", F.lit("")).alias("cik"),
    )
    return (
        actions.where(F.col("old_action") != F.col("new_action"))
        .groupBy("event_type", "old_action", "new_action")
        .agg(
            F.count("*").alias("filing_count"),
            F.count_distinct("cik").alias("company_count"),
        )
    )
