"""Join the record stream to the classifier reply stream within a deadline.

Spark's watermarked outer join emits an unmatched record only after later data has arrived, and it
processes all records of a filing in one task. Instead, rows that can still match are buffered in a
small state table: the latest records are readable immediately, and each micro-batch is a batch join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions import signals
from filingpulse.operators.gold import with_scoring_fallback, with_trading_signal
from filingpulse.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from filingpulse.sources.lake import Lake
from filingpulse.sources.snapshots import SnapshotTable
from filingpulse.sources.table import Table
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    MicroBatch,
    Trigger,
    get_max_timestamps,
    start_job,
)

DEFAULT_DEADLINE = timedelta(hours=1)

_RECORD_TYPES = {"record_id": LONG, "filing_id": STRING, "arrived_at": TIMESTAMP}
_ANSWER_TYPES = {
    "replied_at": TIMESTAMP,
    "sentiment_label": STRING,
    "sentiment_confidence": DOUBLE,
}
_PENDING_SCHEMA = schema_of(**_RECORD_TYPES, **_ANSWER_TYPES)
_JOINED_SCHEMA = schema_of(
    **_RECORD_TYPES, **_ANSWER_TYPES, trading_signal=STRING, fell_back=BOOLEAN
)


def settled_records(lake: Lake) -> Table:
    """Return the table of records past their deadline, each with its reply or the fallback."""
    return lake.table("live/settled_records", _JOINED_SCHEMA, key=("record_id",))


def pending_rows(lake: Lake) -> SnapshotTable:
    """Return the table of records (``arrived_at``) and replies (``replied_at``) that can still match."""
    return lake.snapshot_table("state/waiting_for_replies", _PENDING_SCHEMA)


def joined_records(lake: Lake, deadline: timedelta = DEFAULT_DEADLINE) -> DataFrame:
    """Return all settled records plus provisional join results for the pending ones."""
    pending_df = pending_rows(lake).read()
    # An in-flight micro-batch may have settled records that are still pending in this snapshot.
    is_before_pending = (
        F.col("arrived_at") < pending_df.agg(F.min("arrived_at")).scalar()
    )
    settled_df = settled_records(lake).read_or_empty().where(is_before_pending)
    return settled_df.unionByName(_join_replies(pending_df, pending_df, deadline)).drop(
        "arrived_at"
    )


def _join_replies(
    records: DataFrame, replies: DataFrame, deadline: timedelta
) -> DataFrame:
    left_df = records.where(F.col("arrived_at").isNotNull())
    right_df = replies.where(F.col("replied_at").isNotNull())
    join_condition = (F.col("filing_id") == F.col("answered_id")) & (
        F.abs(F.col("replied_at") - F.col("arrived_at")) <= F.lit(deadline)
    )
    joined_df = (
        left_df.select(*_RECORD_TYPES)
        .distinct()
        .join(
            right_df.select(F.col("filing_id").alias("answered_id"), *_ANSWER_TYPES),
            join_condition,
            "left",
        )
    )
    return with_trading_signal(with_scoring_fallback(joined_df)).to(_JOINED_SCHEMA)


def join_replies(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    deadline: timedelta = DEFAULT_DEADLINE,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Join each record to the reply within ``deadline`` of its arrival, or apply the fallback.

    Each stream must arrive in event-time order, but one may run far ahead of the other.
    """
    arrived_at = F.col("arrived_at")
    replied_at = F.col("replied_at")

    def process_batch(batch: MicroBatch) -> None:
        pending_table = pending_rows(lake)
        candidates_df = batch.rows.unionByName(pending_table.read(before=batch.number))
        max_arrived_at, max_replied_at = get_max_timestamps(
            candidates_df, "arrived_at", "replied_at"
        )

        def is_finalized(event_time: Column) -> Column:
            """Return true once no record at ``event_time``, or reply to one, can still arrive."""
            return (
                (event_time < max_arrived_at)
                & (event_time < max_replied_at - F.lit(deadline))
            ).eqNullSafe(True)

        settled_df = _join_replies(
            candidates_df.where(is_finalized(arrived_at)), candidates_df, deadline
        )
        batch.append(settled_records(lake), settled_df)
        is_expired = is_finalized(F.coalesce(arrived_at, replied_at + F.lit(deadline)))
        pending_table.write(candidates_df.where(~is_expired).distinct(), batch.number)

    replies_df = reply_stream.select(
        "filing_id",
        "replied_at",
        F.col("label").alias("sentiment_label"),
        signals.confidence().alias("sentiment_confidence"),
    )
    combined_df = records.select(*_RECORD_TYPES).unionByName(
        replies_df, allowMissingColumns=True
    )
    return start_job(lake, "join_replies", combined_df, process_batch, trigger)
