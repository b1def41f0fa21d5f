"""Queries that parse, fingerprint and deduplicate filings from feed polls and raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filingpulse.operators import feed, identity, quality
from filingpulse.plans import ingest
from filingpulse.schemas import RAW_FIELDS
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's unseen filings into Bronze and return the table's contents."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.adopt_tracker(lake, inputs.seen_filings.read())
    ingest.ingest_feed(lake, inputs.feed_polls.read(), inputs.item_codes)
    return lake.bronze.read_or_empty().select(*RAW_FIELDS)


def feed_entries(
    spark: SparkSession, data_dir: str, form: str = feed.DEFAULT_FORM
) -> DataFrame:
    """Flatten the feed into one row per poll and filing of type ``form``."""
    polls = Inputs(spark, data_dir).feed_polls.read()
    entries, _ = ingest.flatten_feed(Lake.scratch(spark), polls, form)
    return entries


def understated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed filings in which a later item is more severe than the first."""
    inputs = Inputs(spark, data_dir)
    polls = feed.parse_polls(inputs.feed_polls.read())
    return feed.understated_filings(polls, inputs.item_codes, inputs.taxonomy)


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's parse status, preceding time gap and whether filings were missed."""
    return feed.poll_health(feed.parse_polls(Inputs(spark, data_dir).feed_polls.read()))


def classify_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's event type from its item code and flag mismatches with the poller's."""
    inputs = Inputs(spark, data_dir)
    return quality.compare_item_codes(inputs.filings.read(), inputs.item_codes)


def fingerprint_filings(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = identity.FINGERPRINT_FIELDS,
) -> DataFrame:
    """Hash each record's ``fields`` into a fingerprint and flag its first occurrence."""
    records = Inputs(spark, data_dir).filings.read()
    fingerprints, _ = ingest.fingerprint_records(Lake.scratch(spark), records, fields)
    return fingerprints


def drop_seen_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by filing ID and drop filings already in the tracker."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.adopt_tracker(lake, inputs.seen_filings.read())
    new_filings, _ = ingest.admit_records(lake, inputs.filings.read())
    return new_filings.select("filing_id", "record_id", *RAW_FIELDS[1:])
