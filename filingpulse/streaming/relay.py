"""Stream new filings from the feed and forward them to the record stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.operators import feed
from filingpulse.operators.sequences import with_row_number
from filingpulse.plans import ingest
from filingpulse.schemas import LONG, schema_of
from filingpulse.session import cached, run_concurrently
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import ItemCodes
from filingpulse.streaming.first_arrivals import (
    get_first_records_for_new_keys,
    with_running_counts,
)
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    MicroBatch,
    Trigger,
    start_job,
)

_KEY_COLUMNS = ("filing_id", "failed_poll_id")


def start_on_new_filings(
    lake: Lake,
    job_name: str,
    polls: DataFrame,
    item_codes: ItemCodes,
    process_batch: Callable[[MicroBatch, DataFrame], None],
    trigger: Trigger,
    extra_known_filings: DataFrame | None = None,
    noted: Column | bool = False,
) -> StreamingQuery:
    """Start a job that passes ``process_batch`` one record per new filing in ``polls``.

    Filings are deduplicated against the lake's tracker (shared with batch ingestion) and the
    ``extra_known_filings`` stream. Both feed the job's state, so each micro-batch reads them
    incrementally. Their rows that match ``noted`` are also passed to ``process_batch``. New filings
    are added to the tracker, and unreadable polls are quarantined.
    """

    def process_new_filings(batch: MicroBatch) -> None:
        with (
            cached(batch.rows) as batch_df,
            cached(
                get_first_records_for_new_keys(
                    batch_df, _KEY_COLUMNS, feed.LISTING_ORDER
                )
            ) as deduped_df,
        ):
            ingest.quarantine_unreadable_polls(lake, deduped_df)
            new_records_df = feed.listings_to_records(
                deduped_df.where("status = 'OK'"), item_codes
            )
            process_batch(
                replace(batch, rows=new_records_df),
                batch_df.where("status IS NULL AND total IS NULL"),
            )
            batch.append(lake.tracker, ingest.to_tracker_entries(new_records_df))

    # A known filing has a null poll timestamp, so it sorts before any listing of the same filing.
    listings_df = feed.extract_listings_and_failures(ingest.parse_for_ingest(polls))
    for known_df in (lake.tracker.stream().select("filing_id"), extra_known_filings):
        if known_df is not None:
            listings_df = listings_df.unionByName(known_df, allowMissingColumns=True)
    # The running count is enough to exclude known filings, so drop their rows to avoid rereading them.
    is_required = F.expr("status IS NOT NULL OR total IS NOT NULL") | noted
    return start_job(
        lake,
        job_name,
        with_running_counts(listings_df, _KEY_COLUMNS).where(is_required),
        process_new_filings,
        trigger,
    )


def relay_feed(
    lake: Lake,
    polls: DataFrame,
    records: DataFrame,
    item_codes: ItemCodes,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Append each new filing in ``polls`` to ``lake.feed_records`` and Bronze exactly once.

    A filing is new if it is in neither the lake's tracker nor ``records``, the stream from other
    producers. It gets a negative record ID below all existing IDs to avoid collisions.
    """
    min_id_table = lake.snapshot_table(
        "state/lowest_record_id", schema_of(record_id=LONG)
    )

    def process_batch(batch: MicroBatch, known_df: DataFrame) -> None:
        used_ids_df = known_df.select("record_id").union(
            min_id_table.read(before=batch.number)
        )
        first_id = (
            min(used_ids_df.agg(F.min("record_id")).first()[0] or 0, 0)
            - batch.rows.count()
        )
        numbered_df = with_row_number(batch.rows, ["arrived_at", "filing_id"])
        feed_records_df = numbered_df.withColumn(
            "record_id", F.col("row_number") + first_id
        )
        min_id_df = feed_records_df.sparkSession.range(
            first_id, first_id + 1, 1, 1
        ).toDF("record_id")
        run_concurrently(
            feed_records_df.sparkSession,
            lambda: batch.append(lake.feed_records, feed_records_df),
            lambda: batch.append(lake.bronze, feed_records_df),
            lambda: min_id_table.write(min_id_df, batch.number),
        )

    external_ids_df = records.select("filing_id", "record_id")
    return start_on_new_filings(
        lake,
        "relay_feed",
        polls,
        item_codes,
        process_batch,
        trigger,
        external_ids_df,
        noted=F.col("record_id") < 0,
    )
