"""Streaming deduplication of filings, either globally or within a time horizon."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions.text import all_non_empty
from filingpulse.operators.groups import prefilter_by_keys, split_by_keys
from filingpulse.operators.horizon import deduplicate_within_horizon
from filingpulse.schemas import LONG, STRING, TIMESTAMP, schema_of
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.snapshots import SnapshotTable
from filingpulse.sources.table import Table
from filingpulse.streaming.first_arrivals import start_on_first_arrivals
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    MicroBatch,
    Trigger,
    start_job,
)

DEFAULT_HORIZON = timedelta(days=7)

_EMISSION_TYPES = {"record_id": LONG, "filing_id": STRING, "arrived_at": TIMESTAMP}
_EMITTED_SCHEMA = schema_of(**_EMISSION_TYPES, cik=STRING, event_type=STRING)
_UNIQUE_RECORDS_SCHEMA = schema_of(
    filing_id=STRING,
    record_id=LONG,
    arrived_at=TIMESTAMP,
    cik=STRING,
    accession_number=STRING,
    event_type=STRING,
    filed_date=STRING,
)


def unique_filings(lake: Lake) -> Table:
    """Return the table holding the first record of each filing."""
    return lake.table("live/unique_filings", _UNIQUE_RECORDS_SCHEMA, key=("filing_id",))


def deduplicate(
    lake: Lake, records: DataFrame, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Append each filing's first record to ``unique_filings``; drop duplicates, however late."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append(unique_filings(lake), batch.rows)

    valid = records.where(all_non_empty("filing_id")).to(_UNIQUE_RECORDS_SCHEMA)
    return start_on_first_arrivals(
        lake, "deduplicate", valid, ["filing_id"], write_batch, trigger
    )


def emitted_filings(lake: Lake) -> Table:
    """Return the output table of ``deduplicate_within``."""
    return lake.table("live/emitted_filings", _EMITTED_SCHEMA, key=("record_id",))


def remembered_filings(lake: Lake) -> SnapshotTable:
    """Return the state table of emitted records that still suppress duplicates."""
    return lake.snapshot_table("state/remembered_filings", schema_of(**_EMISSION_TYPES))


def _read_expired_emissions(
    lake: Lake, batch_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Read past output that may suppress records in ``batch_df``, if the batch is out of order."""
    marker_path = lake.path("state/latest_deduplicated_arrival")
    bound_exprs = (agg_func("arrived_at").cast("string") for agg_func in (F.min, F.max))
    min_arrival, max_arrival = batch_df.agg(*bound_exprs).first()
    high_water_mark = files.read_marker(lake.spark, marker_path)
    if max_arrival and max_arrival > high_water_mark:
        files.write_marker(lake.spark, marker_path, max_arrival)
    if not min_arrival or "" < high_water_mark <= min_arrival:
        return batch_df.limit(0)
    start, end = (
        F.lit(bound).cast("timestamp_ntz") for bound in (min_arrival, max_arrival)
    )
    emitted = emitted_filings(lake).read_or_empty()
    return emitted.where(F.col("arrived_at").between(start - F.lit(horizon), end))


def deduplicate_within(
    lake: Lake,
    records: DataFrame,
    horizon: timedelta = DEFAULT_HORIZON,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Drop a record if its filing was emitted at most ``horizon`` earlier, and evict older state.

    Unlike ``dropDuplicatesWithinWatermark``, which evicts state only between micro-batches, the
    output does not depend on batch boundaries. An out-of-order batch, such as a replay, is also
    deduplicated against the stored output for its time range.
    """

    def write_batch(batch: MicroBatch) -> None:
        state = remembered_filings(lake)
        prev_state = state.read(before=batch.number).to(_EMITTED_SCHEMA)
        count = batch.rows.count()
        candidates, unmatched = split_by_keys(
            prev_state, batch.rows, "filing_id", count
        )
        expired = _read_expired_emissions(lake, batch.rows, horizon)
        candidates = candidates.union(
            prefilter_by_keys(expired, batch.rows, "filing_id", count)
        )
        # On an arrival tie, is_new sorts a previously emitted record before its redelivery.
        combined = batch.rows.select(F.lit(True).alias("is_new"), "*").unionByName(
            candidates.withColumn("is_new", F.lit(False))
        )
        emitted = deduplicate_within_horizon(combined, horizon)
        batch.append(emitted_filings(lake), emitted.where("is_new"))
        latest_arrival = batch.rows.union(prev_state).agg(F.max("arrived_at")).scalar()
        is_recent = F.col("arrived_at") >= latest_arrival - F.lit(horizon)
        state.write(
            emitted.to(_EMITTED_SCHEMA).union(unmatched).where(is_recent), batch.number
        )

    valid = records.where(all_non_empty("filing_id")).to(_EMITTED_SCHEMA)
    return start_job(lake, "deduplicate_within", valid, write_batch, trigger)
