"""Transform raw records to Silver: fill defaults, derive the period and enrich by event type.

All transformations are row-wise, support both batch and streaming, and require no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import dates
from filingpulse.functions.signals import HIGH_SEVERITY
from filingpulse.schemas import RAW_FIELDS
from filingpulse.sources.lookups import ItemCodes, Taxonomy

# Defaults for null raw fields. Fields not listed here default to an empty string.
RAW_DEFAULTS = {"form_type": "8-K", "item_code": "UNKNOWN", "event_type": "UNKNOWN"}

# Default profile for event types missing from the taxonomy.
UNLISTED_EVENT = {
    "severity_score": 1,
    "preliminary_sentiment": "NEUTRAL",
    "sector_relevance": "GENERAL",
}

# Rule-based sentiments that are expected to move a share price.
MARKET_MOVING = ("BEARISH", "BULLISH", "CRITICAL")

# Lineage tag that downstream consumers expect on every Silver row.
ETL_VERSION = "glue-etl-v1"


def normalize_filings(records: DataFrame) -> DataFrame:
    """Fill nulls in the raw fields with their defaults. Other values are unchanged."""
    raw_columns = [name for name in records.columns if name in RAW_FIELDS]
    return records.fillna({name: RAW_DEFAULTS.get(name, "") for name in raw_columns})


def with_filing_period(
    records: DataFrame,
    date_column: str = "filed_date",
    missing: dates.Period = dates.MISSING_DATE_PERIOD,
    short: dates.Period = dates.SHORT_DATE_PERIOD,
) -> DataFrame:
    """Add ``filing_year`` and ``filing_month``. Must run before null dates are filled."""
    year, month = dates.filing_period(date_column, missing, short)
    return records.withColumns({"filing_year": year, "filing_month": month})


def filter_accepted_filings(records: DataFrame) -> DataFrame:
    """Keep records whose date maps to a period, then add that period and fill defaults."""
    return normalize_filings(with_filing_period(records.where(dates.has_period())))


def with_event_profile(filings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Join severity, rule-based sentiment and sector on exact event type (UNKNOWN if null)."""
    profiles = taxonomy.broadcast(filings.sparkSession).selectExpr(
        "event_type",
        "severity_score",
        "rule_sentiment AS preliminary_sentiment",
        "sector AS sector_relevance",
    )
    normalized = filings.fillna({"event_type": RAW_DEFAULTS["event_type"]})
    return normalized.join(profiles, "event_type", "left").fillna(UNLISTED_EVENT)


def with_flags(
    filings: DataFrame, severity_threshold: int = HIGH_SEVERITY
) -> DataFrame:
    """Add ``is_high_severity`` and ``is_market_moving`` to filings with an event profile."""
    return filings.withColumns(
        {
            "is_high_severity": F.expr(f"severity_score >= {severity_threshold}"),
            "is_market_moving": F.expr(f"preliminary_sentiment IN {MARKET_MOVING}"),
        }
    )


def enrich(
    accepted: DataFrame, taxonomy: Taxonomy, version: str = ETL_VERSION
) -> DataFrame:
    """Enrich the output of ``filter_accepted_filings`` to Silver rows, preserving extra columns."""
    flagged = with_flags(with_event_profile(accepted, taxonomy))
    return flagged.withColumn("etl_version", F.lit(version))


def to_silver(
    records: DataFrame, taxonomy: Taxonomy, version: str = ETL_VERSION
) -> DataFrame:
    """Return one Silver row per accepted record, without deduplicating."""
    return enrich(filter_accepted_filings(records), taxonomy, version)


def with_item_event_type(df: DataFrame, item_codes: ItemCodes) -> DataFrame:
    """Map ``item_code`` to ``event_type``: UNKNOWN if the code is missing, OTHER if unmapped."""
    lookup = item_codes.broadcast(df.sparkSession).toDF("listed_code", "listed_type")
    code = F.trim("item_code")
    event_type = F.when(code.isNull() | code.isin("", "UNKNOWN"), "UNKNOWN").otherwise(
        F.coalesce("listed_type", F.lit("OTHER"))
    )
    return (
        df.join(lookup, code == F.col("listed_code"), "left")
        .withColumn("event_type", event_type)
        .drop("listed_code", "listed_type")
    )
