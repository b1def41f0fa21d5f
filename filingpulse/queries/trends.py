"""Queries for signal trends, taxonomy rule comparisons and approximate monitoring metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from filingpulse.functions.dates import Period
from filingpulse.functions.signals import NON_NEUTRAL_LABELS
from filingpulse.operators import sketches, trends
from filingpulse.queries import layers
from filingpulse.sources.inputs import Inputs

REPORT_MONTH = (2026, 6)

# Proposed severity overrides by event type.
SEVERITY_PROPOSAL = {
    "EXECUTIVE_CHANGE": 3,
    "MATERIAL_AGREEMENT": 4,
    "AUDITOR_CHANGE": 5,
}


def daily_signal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per day and signal, with daily shares and a rolling seven-day total."""
    inputs = Inputs(spark, data_dir)
    return trends.daily_signal_trend(
        inputs.filings.read(), inputs.sentiment_replies.read()
    )


def monthly_sector_change(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute the month-over-month change in signals per sector from the stored Gold table."""
    return trends.monthly_sector_change(
        layers.build_gold_lake(spark, data_dir).gold.read(), period
    )


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the classifier's signal matches the event type's rule-based sentiment."""
    return trends.rule_model_agreement(layers.gold(spark, data_dir))


def taxonomy_change_impact(
    spark: SparkSession, data_dir: str, proposal: Mapping[str, int] = SEVERITY_PROPOSAL
) -> DataFrame:
    """Count filings whose recommended action would change under the proposed severities."""
    return trends.taxonomy_change_impact(
        layers.gold(spark, data_dir, *NON_NEUTRAL_LABELS), proposal
    )


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of filing companies per month and sector, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_active_companies(inputs.filings.read(), inputs.taxonomy)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate classifier confidence quantiles per month and label for drift detection."""
    return sketches.estimate_confidence_quantiles(
        Inputs(spark, data_dir).sentiment_replies.read()
    )


def approx_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter companies in the stream and their record counts."""
    return sketches.find_heavy_filers(Inputs(spark, data_dir).filings.read())
