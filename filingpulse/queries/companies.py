"""Queries for company-level analytics and co-filer relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingpulse.operators import cofilers, companies
from filingpulse.plans import upkeep
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each company's name history with validity dates."""
    lake = Lake.scratch(spark)
    upkeep.rebuild_company_names(lake, Inputs(spark, data_dir).filings.read())
    return upkeep.company_names(lake).read()


def company_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per watchlisted company, with its latest watchlist event."""
    inputs = Inputs(spark, data_dir)
    return companies.company_watchlist(
        inputs.filings.read(), inputs.taxonomy, inputs.sentiment_replies.read()
    )


def company_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's severity-weighted net signal over a trailing 30-day window."""
    inputs = Inputs(spark, data_dir)
    return companies.rolling_risk(
        inputs.filings.read(), inputs.taxonomy, inputs.sentiment_replies.read()
    )


def signal_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings where a company's signal flips between bullish and bearish within 30 days."""
    inputs = Inputs(spark, data_dir)
    return companies.signal_reversals(
        inputs.filings.read(), inputs.sentiment_replies.read()
    )


def distress_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each event type and signal was followed by a bankruptcy or delisting."""
    inputs = Inputs(spark, data_dir)
    return companies.distress_precursors(
        inputs.filings.read(), inputs.taxonomy, inputs.sentiment_replies.read()
    )


def top_companies_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by total event severity for each month and sector."""
    inputs = Inputs(spark, data_dir)
    return companies.top_companies_per_sector(inputs.filings.read(), inputs.taxonomy)


def link_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each amendment to its likely original filing to avoid double-counting events."""
    return companies.link_amendments(Inputs(spark, data_dir).filings.read())


def cofiler_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify corporate groups as connected components of the joint-filing graph."""
    return cofilers.cofiler_groups(Inputs(spark, data_dir).filings.read())


def distress_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies linked by joint filings to a bankrupt or delisted company, with hop counts."""
    inputs = Inputs(spark, data_dir)
    return cofilers.distress_exposure(inputs.filings.read(), inputs.taxonomy)
