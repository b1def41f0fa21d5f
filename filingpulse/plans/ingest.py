"""Incremental batch ingestion of new filings from feed polls and raw records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.dates import to_utc_ntz
from filingpulse.functions.text import all_non_empty
from filingpulse.operators import feed, identity
from filingpulse.operators.groups import prefilter_by_keys
from filingpulse.plans.report import JobReport, report
from filingpulse.schemas import FEED_POLLS, FILINGS, RECORD_TYPES, STRING, schema_of
from filingpulse.session import cached
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import ItemCodes
from filingpulse.sources.table import Table, materialize


def unreadable_polls(lake: Lake) -> Table:
    """Return the quarantine table for polls with a missing or malformed response."""
    return lake.table("quarantine/feed_polls", FEED_POLLS, key=("poll_id",))


def records_without_id(lake: Lake) -> Table:
    """Return the quarantine table for records without a ``filing_id``."""
    return lake.table("quarantine/records_without_id", FILINGS, key=("record_id",))


def records_with_blank_key(lake: Lake) -> Table:
    """Return the quarantine table for records missing a fingerprint field."""
    return lake.table("quarantine/records_with_blank_key", FILINGS, key=("record_id",))


def admitted_records(lake: Lake) -> Table:
    """Return the table of records ingested by ``admit_records``, each tagged with its run ID."""
    return lake.table(
        "bronze/admitted_records", schema_of(**RECORD_TYPES, run_id=STRING)
    )


def set_aside(quarantine: Table, rows: DataFrame) -> int:
    """Idempotently append ``rows`` to a quarantine table and return the distinct input count."""
    with cached(rows.to(quarantine.schema).distinct()) as distinct_rows:
        count = distinct_rows.count()
        if count:
            quarantine.append_new(distinct_rows)
    return count


def parse_for_ingest(polls: DataFrame) -> DataFrame:
    """Parse polls, keeping the raw XML only for unreadable ones to reduce cache size."""
    return feed.parse_polls(polls).withColumn(
        "xml", F.expr("if(status = 'OK', NULL, xml)")
    )


def quarantine_unreadable_polls(lake: Lake, parsed_polls: DataFrame) -> int:
    """Quarantine polls that could not be parsed and return their count."""
    return set_aside(unreadable_polls(lake), parsed_polls.where("status != 'OK'"))


def adopt_tracker(lake: Lake, entries: DataFrame) -> None:
    """Merge new entries from another tracker into the lake's tracker."""
    lake.tracker.append_new(entries)


def import_tracker_if_changed(lake: Lake, source: Table) -> None:
    """Run ``adopt_tracker`` unless ``source`` has the same size and path as at the last import."""
    marker = lake.path("state/adopted_tracker")
    version = f"{files.get_folder_size(lake.spark, source.path)} in {source.path}"
    if files.read_marker(lake.spark, marker) != version:
        adopt_tracker(lake, source.read())
        files.write_marker(lake.spark, marker, version)


def to_tracker_entries(filings: DataFrame) -> DataFrame:
    """Build tracker entries for ``filings`` with the current UTC timestamp."""
    return filings.select(
        "filing_id", to_utc_ntz(F.current_timestamp()).alias("marked_at")
    )


def _filter_unseen(lake: Lake, filings: DataFrame) -> DataFrame:
    """Return the filings not yet in the lake's tracker. Expects ``filings`` to be cached."""
    seen = prefilter_by_keys(
        lake.tracker.read_or_empty(), filings, "filing_id", filings.count()
    )
    return identity.drop_seen(filings, seen)


def _ingest_unseen(
    lake: Lake, job: str, filings: DataFrame, output: Table
) -> tuple[str, int]:
    """Append new ``filings`` to ``output``, update the tracker, and return the run ID and count.

    The two writes are not atomic, so an in-progress marker is set until both complete. A run that
    finds the marker resumes the interrupted run and first syncs the tracker with ``output``. This
    prevents data loss and duplicates, even if the input has since changed.
    """
    marker = lake.path(f"state/unfinished/{job}")
    run_id = files.read_marker(lake.spark, marker)
    if run_id:
        existing_ids = (
            output.read_or_empty().where(all_non_empty("filing_id")).select("filing_id")
        )
        lake.tracker.append_new(to_tracker_entries(existing_ids.distinct()))
    else:
        run_id = uuid.uuid4().hex
        files.write_marker(lake.spark, marker, run_id)

    with cached(filings):
        new_filings, count = materialize(_filter_unseen(lake, filings))
    if count:
        output.append(new_filings.withColumn("run_id", F.lit(run_id)))
        lake.tracker.append(to_tracker_entries(new_filings))
    files.write_marker(lake.spark, marker, "")
    return run_id, count


def ingest_feed(
    lake: Lake, polls: DataFrame, item_codes: ItemCodes, form: str = feed.DEFAULT_FORM
) -> JobReport:
    """Ingest new filings from ``polls`` into Bronze and record them in the tracker."""
    with cached(parse_for_ingest(polls)) as parsed:
        unreadable_count = quarantine_unreadable_polls(lake, parsed)
        records = feed.feed_records(parsed, item_codes, form)
        _, ingested_count = _ingest_unseen(lake, "ingest_feed", records, lake.bronze)
    return report(
        "ingest_feed", {"unreadable_polls": unreadable_count, "landed": ingested_count}
    )


def flatten_feed(
    lake: Lake, polls: DataFrame, form: str = feed.DEFAULT_FORM
) -> tuple[DataFrame, JobReport]:
    """Write and return one row per poll and ``form`` entry; quarantine unreadable polls."""
    with cached(parse_for_ingest(polls)) as parsed:
        unreadable_count = quarantine_unreadable_polls(lake, parsed)
        entries = feed.feed_entries(parsed, form)
        table = lake.table("bronze/feed_entries", entries.schema)
        write_metrics = table.replace_counted(entries)
    metrics = {"unreadable_polls": unreadable_count, "entries": write_metrics["rows"]}
    return table.read(), report("flatten_feed", metrics)


def admit_records(lake: Lake, records: DataFrame) -> tuple[DataFrame, JobReport]:
    """Write, track and return one record for each filing that has not been ingested yet."""
    missing_id_count = set_aside(
        records_without_id(lake), records.where(~all_non_empty("filing_id"))
    )
    output = admitted_records(lake)
    run_id, count = _ingest_unseen(
        lake, "admit_records", identity.get_first_ingested(records), output
    )
    admitted = output.read_or_empty().where(F.col("run_id") == run_id).drop("run_id")
    return admitted, report(
        "admit_records", {"without_id": missing_id_count, "admitted": count}
    )


def fingerprint_records(
    lake: Lake, records: DataFrame, fields: Sequence[str] = identity.FINGERPRINT_FIELDS
) -> tuple[DataFrame, JobReport]:
    """Fingerprint each record on ``fields`` and quarantine records where any of them is blank."""
    fingerprinted = identity.with_fingerprint(records, fields)
    blank_key_count = set_aside(
        records_with_blank_key(lake), fingerprinted.where("fingerprint IS NULL")
    )
    job_report = report("fingerprint_records", {"blank_key": blank_key_count})
    return identity.mark_first_records(fingerprinted), job_report
