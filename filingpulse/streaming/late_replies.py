"""Join a record stream with a reply stream, allowing any arrival order and unbounded lateness.

The state store holds each filing's reply and the arrival dates of its records. New records look up
their reply there. Unmatched records are buffered in a table partitioned by day, and when the reply
arrives, only the partitions for that filing's dates are read back. No micro-batch scans the full
history of replies or records, and state never expires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from filingpulse.operators.gold import get_labelled_replies, with_scoring_fallback
from filingpulse.operators.groups import (
    NUM_SALTS,
    broadcast_if_small,
    sortable_row_struct,
    spread_join,
)
from filingpulse.schemas import ARRIVAL_ORDER, DATE, schema_of
from filingpulse.session import cached, run_concurrently
from filingpulse.sources.lake import Lake
from filingpulse.streaming.runner import MicroBatch, Trigger, start_job

SENTIMENT_COLUMNS = ("sentiment_label", "sentiment_confidence")


@dataclass(frozen=True)
class PairedBatch(MicroBatch):
    """A micro-batch of records joined with their replies.

    ``rows`` holds the new records with their reply, or the fallback sentiment if there is none yet.
    ``answered`` holds records from earlier batches that used the fallback and now have a reply.
    ``answered_filings`` is an upper bound on the number of filings in ``answered``.
    """

    answered: DataFrame
    answered_filings: int

    def bookings(self) -> DataFrame:
        """Return deltas with a ``sign``: a late reply retracts the fallback and adds its label."""
        retractions = with_scoring_fallback(
            self.answered.drop(*SENTIMENT_COLUMNS).to(_build_nullable_schema(self.rows))
        )
        additions = self.rows.unionByName(self.answered).withColumn("sign", F.lit(1))
        return additions.unionByName(retractions.withColumn("sign", F.lit(-1)))


def _build_nullable_schema(rows: DataFrame, **extra_columns: DataType) -> StructType:
    return schema_of(
        **{field.name: field.dataType for field in rows.schema}, **extra_columns
    )


def _with_state(records: DataFrame, replies: DataFrame, per: str | None) -> DataFrame:
    """Union the events of both streams with the updated ``state`` of each key in the micro-batch.

    The key is (``filing_id``, ``part``). The filing-level key has a null ``part`` and holds the
    reply and arrival dates.

    The event and state branches each scan the input, so each selects only the columns it needs:
    the state never reads the record payload, and a reply event carries only its key.
    """
    record_part = (F.col(per) if per else F.lit(None)).cast("string")
    parts = F.explode(F.array_distinct(F.array(F.lit(None), record_part)))
    record = sortable_row_struct(records.columns, ["filing_id"], ARRIVAL_ORDER)
    is_record = F.col("part").eqNullSafe(record_part)
    record_events = records.withColumn("part", parts).select(
        "filing_id",
        "part",
        is_record.alias("is_record"),
        F.when(is_record, record).alias("record"),
        F.when(F.col("part").isNull(), F.col("arrived_at").cast("date")).alias("day"),
        (~is_record).alias("is_of_part"),
    )
    reply_events = get_labelled_replies(replies).select(
        "filing_id", F.struct("replied_at", *SENTIMENT_COLUMNS).alias("answer")
    )
    events = record_events.unionByName(reply_events, allowMissingColumns=True)
    state = F.struct(
        F.count_if("is_record").alias("record_count"),
        *(F.count(name).alias(f"{name}_count") for name in ("day", "answer")),
        F.min("answer").dropFields("replied_at").alias("answer"),
        F.collect_set("day").alias("days"),
    )
    states = events.groupBy("filing_id", "part").agg(state.alias("state"))
    return events.drop("is_record", "answer").unionByName(
        states, allowMissingColumns=True
    )


def _extract_changes(events_and_states: DataFrame) -> DataFrame:
    """Return each key's first ``record``, if new, and whether its ``answer`` arrived late.

    On a filing-level key, ``part_rows`` counts the filing's records with a non-null ``part``.
    """
    state = F.max("state")
    is_reply = F.expr("is_of_part IS NULL AND state IS NULL")
    counts = {
        "record": F.count("record"),
        "day": F.count("day"),
        "answer": F.count_if(is_reply),
    }

    def is_unseen(event: str) -> Column:
        return counts[event] == state[f"{event}_count"]

    return (
        events_and_states.groupBy("filing_id", "part")
        .agg(
            F.when(is_unseen("record"), F.min("record")).alias("record"),
            state["answer"].alias("answer"),
            state["days"].alias("days"),
            (
                is_unseen("answer") & ~is_unseen("day") & state["answer"].isNotNull()
            ).alias("is_late"),
            F.count_if("is_of_part").alias("part_rows"),
        )
        .where("record IS NOT NULL OR is_late OR part_rows > 0")
    )


@dataclass(frozen=True)
class _ChangeSummary:
    """Statistics from one pass over the changes, used to decide which further passes are needed."""

    late_filings_by_day: dict[date, int]
    has_own_records: bool
    most_part_rows: int


def _summarize_changes(changes: DataFrame) -> _ChangeSummary:
    late_day = F.explode_outer(F.when(F.col("is_late"), F.col("days")))
    daily_stats = (
        changes.withColumn("late_day", late_day)
        .groupBy("late_day")
        .agg(
            F.count("*").alias("filings"),
            F.bool_or(F.expr("part IS NULL AND record IS NOT NULL")).alias(
                "has_own_records"
            ),
            F.max("part_rows").alias("part_rows"),
        )
        .collect()
    )
    return _ChangeSummary(
        {row.late_day: row.filings for row in daily_stats if row.late_day is not None},
        any(row.has_own_records for row in daily_stats),
        max((row.part_rows for row in daily_stats), default=0),
    )


def _find_skewed_filings(changes: DataFrame) -> list[str]:
    """Return the ids of skewed filings that need salting.

    Any other filing has few part-level rows, or less than ``1 / NUM_SALTS`` of the total.
    """
    skewed = (
        changes.where(F.col("part_rows") > NUM_SALTS)
        .orderBy(F.desc("part_rows"))
        .limit(NUM_SALTS)
    )
    return [row.filing_id for row in skewed.select("filing_id").collect()]


@contextmanager
def _first_records(
    changes: DataFrame, per: str | None, summary: _ChangeSummary
) -> Iterator[DataFrame]:
    """Yield the new first records with their filing's ``answer``, for repeated reads in the block.

    Filing-level records already carry the reply. Only part-level records need a join, which runs
    once and only against the replies for their filings.
    """
    first_records = changes.where("record IS NOT NULL")
    filing_records = first_records.where("part IS NULL").select(
        "filing_id", "record.*", "answer"
    )
    if not summary.most_part_rows:
        yield filing_records
        return
    part_records = first_records.where("part IS NOT NULL").select(
        "filing_id", "record.*"
    )
    replies = changes.where("part_rows > 0 AND answer IS NOT NULL").select(
        "filing_id", "answer"
    )
    hot_keys = (
        _find_skewed_filings(changes) if summary.most_part_rows > NUM_SALTS else []
    )
    with cached(
        spread_join(part_records, replies, "filing_id", per, hot_keys)
    ) as joined:
        # This action populates the cache. Otherwise, concurrent writers would each run the join.
        if joined.isEmpty():
            yield filing_records
        elif summary.has_own_records:
            # The null literal lets a filter on ``per`` prune the scan of filing-level records.
            yield filing_records.withColumn(per, F.lit(None)).unionByName(joined)
        else:
            yield joined


def start_on_records_and_replies(
    lake: Lake,
    job_name: str,
    records: DataFrame,
    replies: DataFrame,
    store: Callable[[PairedBatch], None],
    trigger: Trigger,
    per: str | None = None,
    cluster_by: Column | None = None,
) -> StreamingQuery:
    """Start a job that passes each filing's first record to ``store``, and again on a late reply.

    If ``per`` is given, records are deduplicated by filing and that column. A record with a null
    ``arrived_at`` sorts first and is not buffered for a late reply.

    ``cluster_by`` is an expression on the ``record`` struct. New records without a ``per`` value
    are rebalanced by it, so writes to tables partitioned the same way need no extra shuffle.
    """
    key = ("filing_id", per) if per else ("filing_id",)
    pending = lake.table(
        f"state/unanswered/{job_name}",
        _build_nullable_schema(records, day=DATE),
        ("day",),
        key,
    )

    def with_sentiment(rows: DataFrame) -> DataFrame:
        sentiment_columns = (f"answer.{name}" for name in SENTIMENT_COLUMNS)
        return with_scoring_fallback(rows.select(*records.columns, *sentiment_columns))

    def process_batch(batch: MicroBatch) -> None:
        changes = _extract_changes(batch.rows)
        if cluster_by is not None:
            changes = (
                changes.withColumn("group", cluster_by)
                .hint("rebalance", "group")
                .drop("group")
            )
        with cached(changes), _first_records(
            changes, per, summary := _summarize_changes(changes)
        ) as first_records:
            late_changes = changes.where("is_late")
            counts_by_day = summary.late_filings_by_day
            count = sum(counts_by_day.values())
            late_replies = broadcast_if_small(
                late_changes.select("filing_id", "answer"), count
            )
            matched = pending.read_partitions(counts_by_day).join(
                late_replies, "filing_id"
            )

            new_records = with_sentiment(first_records)
            paired = PairedBatch(
                new_records,
                batch.number,
                batch.is_retry,
                with_sentiment(matched),
                count,
            )
            dated_records = new_records.withColumn(
                "day", F.col("arrived_at").cast("date")
            )
            run_concurrently(
                changes.sparkSession,
                lambda: store(paired),
                lambda: batch.append(
                    pending, dated_records.where("fell_back AND day IS NOT NULL")
                ),
            )

    return start_job(
        lake, job_name, _with_state(records, replies, per), process_batch, trigger
    )
