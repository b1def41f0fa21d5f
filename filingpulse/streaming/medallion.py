"""Streaming jobs that update Bronze, Silver and Gold using the same rules as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions.dates import filing_period, has_period
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import to_gold
from filingpulse.operators.silver import to_silver, with_filing_period
from filingpulse.plans.merge import apply_answers
from filingpulse.plans.publish import refresh_views
from filingpulse.plans.sentiment import Sentiment
from filingpulse.schemas import RECORD_TYPES, STRING, schema_of
from filingpulse.session import run_concurrently
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import ItemCodes, Taxonomy
from filingpulse.sources.periods import count_rows_per_period
from filingpulse.sources.table import Table
from filingpulse.streaming.first_arrivals import start_on_first_arrivals
from filingpulse.streaming.late_replies import PairedBatch, start_on_records_and_replies
from filingpulse.streaming.relay import start_on_new_filings
from filingpulse.streaming.runner import EVERY_TEN_MINUTES, MicroBatch, Trigger


def land_records(
    lake: Lake, records: DataFrame, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Deduplicate the stream by ``record_id`` and append the raw records to Bronze as JSON."""

    def process_batch(batch: MicroBatch) -> None:
        bronze_df = batch.rows.withColumn(
            "ingest_date", F.col("arrived_at").cast("date")
        )
        batch.append(lake.bronze, bronze_df)

    return start_on_first_arrivals(
        lake, "land_records", records, ["record_id"], process_batch, trigger
    )


def rejected_records(lake: Lake) -> Table:
    """Return the quarantine table of records and feed filings rejected from Silver, with reasons."""
    schema = schema_of(**RECORD_TYPES, reason=STRING)
    return lake.table(
        "quarantine/stream_records", schema, key=("record_id", "filing_id")
    )


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    reason = F.when(~has_period(), "BAD_FILED_DATE").when(
        ~all_non_empty("filing_id"), "NO_FILING_ID"
    )
    return records.withColumn("reason", reason)


def _append_layers(
    lake: Lake,
    batch: MicroBatch,
    silver_df: DataFrame,
    scored_df: DataFrame,
    validated_df: DataFrame,
    rebalance: bool = True,
) -> None:
    lake.finish_rewrites()
    rejected_df = validated_df.where("reason IS NOT NULL").hint("rebalance")
    run_concurrently(
        silver_df.sparkSession,
        lambda: batch.append(lake.silver, silver_df, rebalance),
        lambda: batch.append(lake.gold, to_gold(scored_df), rebalance),
        lambda: batch.append(rejected_records(lake), rejected_df),
    )


def _stream_rebuilt_filing_ids(lake: Lake, job_name: str) -> DataFrame:
    """Stream the filing IDs in Gold as of the job's first start or its restart after a rebuild."""
    known_filings = lake.table(
        f"state/known_filings/{job_name}", schema_of(filing_id=STRING)
    )
    marker_path = lake.path(f"checkpoints/{job_name}/adopted_gold_build")
    gold_build = lake.gold_build()
    if files.read_marker(lake.spark, marker_path) != gold_build:
        lake.finish_rewrites()
        known_filings.append(lake.gold.read_or_empty())
        files.write_marker(lake.spark, marker_path, gold_build)
    return known_filings.stream()


def keep_gold_current(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    taxonomy: Taxonomy,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Append each filing's first valid record to Silver and Gold, skipping filings already in Gold.

    A filing defaults to NEUTRAL with confidence 0.5. When its reply arrives, its monthly Gold
    partition is rewritten.
    """
    job_name = "keep_gold_current"

    def process_batch(batch: PairedBatch) -> None:
        new_records_df = batch.rows.where("record_id IS NOT NULL")
        scored_df = to_silver(new_records_df.where("reason IS NULL"), taxonomy)
        rejected_df = new_records_df.where("rejected_id IS NOT NULL")
        _append_layers(lake, batch, scored_df, scored_df, rejected_df, rebalance=False)
        if batch.answered_filings:
            answered_df = with_filing_period(batch.answered.where("reason IS NULL"))
            apply_answers(
                lake,
                answered_df,
                batch.answered_filings,
                count_rows_per_period(answered_df),
            )
        refresh_views(lake)

    # Key rejected records separately so deduplication cannot pick one over a valid record.
    validated_df = _with_rejection_reason(records).withColumn(
        "rejected_id", F.expr("if(reason IS NULL, NULL, record_id)")
    )
    candidates_df = validated_df.unionByName(
        _stream_rebuilt_filing_ids(lake, job_name), allowMissingColumns=True
    )
    period = F.struct(*filing_period("record.filed_date"))
    return start_on_records_and_replies(
        lake,
        job_name,
        candidates_df,
        reply_stream,
        process_batch,
        trigger,
        per="rejected_id",
        cluster_by=period,
    )


def follow_feed(
    lake: Lake,
    polls: DataFrame,
    item_codes: ItemCodes,
    taxonomy: Taxonomy,
    sentiment: Sentiment,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Ingest new filings from the feed polls into Bronze, Silver and Gold.

    Filings are deduplicated against the lake's tracker. A filing with a malformed date is written
    to Bronze and then quarantined in ``rejected_records``.
    """

    def process_batch(batch: MicroBatch, known_df: DataFrame) -> None:
        if not batch.rows.isEmpty():
            batch.append(lake.bronze, batch.rows)
            silver_df = to_silver(batch.rows, taxonomy)
            _append_layers(
                lake,
                batch,
                silver_df,
                sentiment.attach(silver_df),
                _with_rejection_reason(batch.rows),
            )
            refresh_views(lake)

    return start_on_new_filings(
        lake, "follow_feed", polls, item_codes, process_batch, trigger
    )
