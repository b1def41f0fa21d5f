"""Data quality queries: validation, schema drift, reconciliation and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.operators import bronze, quality
from filingpulse.plans import upkeep
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the single-filing Bronze files into JSON Lines and return monthly statistics."""
    documents = bronze.filter_filing_files(Inputs(spark, data_dir).bronze_files.read())
    lake = Lake.scratch(spark)
    upkeep.compact_bronze(lake, documents)
    return upkeep.compaction_by_month(lake, documents)


def reconcile_bronze_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each filing is in Bronze, the stream or both, and if its event types match."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile(
        bronze.filter_filing_files(inputs.bronze_files.read()), inputs.filings.read()
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw files, including when each was first seen."""
    return bronze.profile_schema_drift(
        bronze.filter_filing_files(Inputs(spark, data_dir).bronze_files.read())
    )


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into valid and flagged sets and return one row per violation."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    upkeep.validate_records(lake, inputs.filings.read(), inputs.taxonomy)
    flagged = upkeep.flagged_records(lake).read()
    return flagged.select("record_id", F.explode("violations").alias("violation"))


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field changes when a filing is resent."""
    return quality.count_resend_changes(Inputs(spark, data_dir).filings.read())


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the latency from publication to arrival in the stream."""
    return quality.detection_latency(Inputs(spark, data_dir).filings.read())
