"""Batch pipeline from Bronze through Silver to Gold: full rebuilds and incremental merges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.dates import start_of_day
from filingpulse.functions.scorers import Scorer
from filingpulse.operators import bronze, views
from filingpulse.operators.batch_scoring import Pacing
from filingpulse.plans import merge, publish, rebuild, sentiment
from filingpulse.schemas import PERIOD
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Lexicon, Taxonomy

# Records arriving on or after this date belong to the latest load.
LATEST_LOAD_START = date(2026, 7, 1)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the raw JSON files and return it."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    rebuild.rebuild_silver(
        lake, inputs.taxonomy, bronze.filter_filing_files(inputs.bronze_files.read())
    )
    return lake.silver.read()


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze files and return them with their rejection reason."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    rebuild.quarantine_rejects(
        lake, bronze.filter_filing_files(inputs.bronze_files.read())
    )
    return rebuild.rejected_files(lake).read()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw files by stage: listed, read, rejected, classified or given the fallback label."""
    inputs = Inputs(spark, data_dir)
    return bronze.stage_counts(
        inputs.bronze_files.read(), inputs.sentiment_replies.read()
    )


def _rebuild_and_read_gold(
    lake: Lake,
    inputs: Inputs,
    taxonomy: Taxonomy,
    sentiment_source: sentiment.Sentiment,
) -> DataFrame:
    rebuild.rebuild_silver_from_records(lake, taxonomy, inputs.filings.read())
    rebuild.rebuild_gold(lake, sentiment_source)
    return lake.gold.read()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records to Silver, rebuild Gold with the classifier replies and return it."""
    inputs = Inputs(spark, data_dir)
    sentiment_source = sentiment.from_replies(inputs.sentiment_replies.read())
    return _rebuild_and_read_gold(
        Lake.scratch(spark), inputs, inputs.taxonomy, sentiment_source
    )


def silver_to_gold_lexicon(
    spark: SparkSession,
    data_dir: str,
    taxonomy: Taxonomy | None = None,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Rebuild Gold with lexicon-based sentiment and return each filing's signal."""
    inputs = Inputs(spark, data_dir)
    taxonomy = taxonomy or inputs.taxonomy
    sentiment_source = sentiment.from_lexicon(taxonomy, lexicon or inputs.lexicon)
    return _rebuild_and_read_gold(
        Lake.scratch(spark), inputs, taxonomy, sentiment_source
    ).select(
        "filing_id",
        "company_name",
        "cik",
        "event_type",
        "filed_date",
        "severity_score",
        "sentiment_label",
        "sentiment_confidence",
        "trading_signal",
        "recommended_action",
    )


def silver_to_gold_hosted_model(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    rate_limit: Pacing | None = None,
) -> DataFrame:
    """Rebuild and return Gold, sending event texts to ``scorer`` in rate-limited batches.

    Defaults to the word-count scorer, which has no quota and needs no throttling.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    if scorer is None:
        scorer = inputs.lexicon.scorer()
        rate_limit = rate_limit or Pacing(pause_seconds=0)
    sentiment_source = sentiment.from_model(
        lake, inputs.taxonomy, scorer, rate_limit or Pacing()
    )
    return _rebuild_and_read_gold(lake, inputs, inputs.taxonomy, sentiment_source)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from raw JSON files to views and return the signal summary."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    sentiment_source = sentiment.from_replies(inputs.sentiment_replies.read())
    documents = bronze.filter_filing_files(inputs.bronze_files.read())
    rebuild.full_refresh(lake, inputs.taxonomy, sentiment_source, documents)
    return publish.read_view(lake, views.SIGNAL_SUMMARY)


def _split_by_arrival(records: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("arrived_at") < start_of_day(cutoff)
    return records.where(is_before_cutoff), records.where(~is_before_cutoff)


def upsert_gold(
    spark: SparkSession, data_dir: str, latest_load_start: date = LATEST_LOAD_START
) -> DataFrame:
    """Upsert the history, then the latest load, into Gold; return each filing's latest version."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    sentiment_source = sentiment.from_replies(inputs.sentiment_replies.read())
    for load in _split_by_arrival(inputs.filings.read(), latest_load_start):
        merge.upsert_gold(lake, load, inputs.taxonomy, sentiment_source)
    current_gold = merge.current_gold(lake).read_or_empty()
    return current_gold.select(
        "filing_id",
        "record_id",
        "version_count",
        "company_name",
        "cik",
        "event_type",
        "severity_score",
        "trading_signal",
        "recommended_action",
        *PERIOD,
    )


def refresh_late_months(
    spark: SparkSession, data_dir: str, latest_load_start: date = LATEST_LOAD_START
) -> DataFrame:
    """Backfill Silver, add the latest load and report which monthly partitions were rewritten."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    history, latest_load = _split_by_arrival(inputs.filings.read(), latest_load_start)
    rebuild.rebuild_silver_from_records(lake, inputs.taxonomy, history)
    load_id = f"from-{latest_load_start}"
    merge.refresh_months(lake, latest_load, inputs.taxonomy, load_id)
    return merge.summarize_load_by_month(lake, load_id)
