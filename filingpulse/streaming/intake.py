"""Ingestion metrics: total, invalid and high-severity record counts per arrival-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions import dates
from filingpulse.functions.signals import HIGH_SEVERITY
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.silver import with_event_profile
from filingpulse.schemas import LONG, TIMESTAMP, schema_of
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.snapshots import SnapshotTable
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    MicroBatch,
    Trigger,
    update_running_totals,
    start_job,
)

_COUNT_COLUMNS = ("record_count", "unusable_count", "high_severity_count")


def intake_rates(lake: Lake) -> SnapshotTable:
    """Return the table of running counts per window."""
    schema = schema_of(window_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG))
    return lake.snapshot_table("live/intake_rates", schema)


def count_intake(
    lake: Lake,
    records: DataFrame,
    taxonomy: Taxonomy,
    width: timedelta = timedelta(hours=1),
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Count all records, including duplicates, per tumbling window of ``arrived_at``.

    Windows never close, so every delivered record is counted, even if it is out of order.
    """

    def write_batch(batch: MicroBatch) -> None:
        table = intake_rates(lake)
        totals = update_running_totals(
            batch.rows, table.read(before=batch.number), ["window_start"]
        )
        table.write(totals, batch.number)

    window_start = dates.time_bucket("arrived_at", width) * (
        width // timedelta(seconds=1)
    )
    is_invalid = ~(dates.has_period() & all_non_empty("filing_id"))
    conditions = F.lit(True), is_invalid, F.col("severity_score") >= HIGH_SEVERITY
    increments = with_event_profile(records, taxonomy).select(
        dates.from_epoch_seconds(window_start).alias("window_start"),
        *(
            cond.cast("long").alias(name)
            for cond, name in zip(conditions, _COUNT_COLUMNS)
        ),
    )
    return start_job(lake, "count_intake", increments, write_batch, trigger)
