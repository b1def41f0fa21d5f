"""Sessionize each company's records into bursts separated by an inactivity gap.

``session_window`` cannot count distinct filings in a stream without holding a burst's ids in one
state row, and a busy company's burst never ends. Instead, only the bounds of open bursts are
carried between micro-batches, and their filing ids are stored in a table. When a burst closes, it
is aggregated into one row and its ids become eligible for eviction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions.dates import time_bucket
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.groups import prefilter_by_keys, salt
from filingpulse.operators.silver import with_event_profile
from filingpulse.schemas import LONG, STRING, TIMESTAMP, schema_of
from filingpulse.session import cached
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.snapshots import MergedTable, SnapshotTable
from filingpulse.sources.table import Table
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    MicroBatch,
    Trigger,
    get_max_timestamps,
    start_job,
)

DEFAULT_SESSION_GAP = timedelta(hours=72)

_BURST_KEY = ["cik", "burst_start"]
_BURST_BOUND_TYPES = {"cik": STRING, "burst_start": TIMESTAMP, "burst_end": TIMESTAMP}


def open_bursts(lake: Lake) -> SnapshotTable:
    """Return the state table of bursts that a new record could still extend."""
    return lake.snapshot_table("state/open_bursts", schema_of(**_BURST_BOUND_TYPES))


def closed_bursts(lake: Lake) -> Table:
    """Return the table of all closed bursts, regardless of filing count."""
    schema = schema_of(**_BURST_BOUND_TYPES, filing_count=LONG, max_severity=LONG)
    return lake.table("live/closed_bursts", schema, key=tuple(_BURST_KEY))


def _deduplicate_burst_filings(filings: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("burst_end", "max_severity"))
    return filings.groupBy(*_BURST_KEY, "filing_id").agg(*max_exprs)


def _burst_filings(lake: Lake) -> MergedTable:
    """Return the table of filings in open bursts and bursts closed since the last compaction."""
    schema = schema_of(**_BURST_BOUND_TYPES, filing_id=STRING, max_severity=LONG)
    return lake.merged_table(
        "state/burst_filings", schema, "filing_id", _deduplicate_burst_filings
    )


def _prefilter_by_bursts(filings: DataFrame, bursts: DataFrame) -> DataFrame:
    """Prefilter ``filings`` to those in ``bursts`` without a shuffle. May keep false positives."""
    keyed_dfs = [
        df.withColumn("burst", F.struct(*_BURST_KEY)) for df in (filings, bursts)
    ]
    return prefilter_by_keys(*keyed_dfs, "burst", bursts.count()).drop("burst")


def _summarize_bursts(filings: DataFrame, bursts: DataFrame) -> DataFrame:
    return (
        _prefilter_by_bursts(filings, bursts)
        .groupBy(*_BURST_KEY)
        .agg(
            F.max("burst_end").alias("burst_end"),
            F.count_distinct("filing_id").alias("filing_count"),
            F.max("max_severity").alias("max_severity"),
        )
        .join(bursts, _BURST_KEY, "left_semi")
    )


def filing_bursts(lake: Lake, min_filings: int = 3) -> DataFrame:
    """Return the open and closed bursts with at least ``min_filings`` distinct filings."""
    active = _summarize_bursts(_burst_filings(lake).read(), open_bursts(lake).read())
    bursts = closed_bursts(lake).read_or_empty().unionByName(active)
    # Deduplicate: a burst appears twice after a replay, or while a micro-batch is closing it.
    max_exprs = (
        F.max(name).alias(name) for name in bursts.columns if name not in _BURST_KEY
    )
    return (
        bursts.where(F.col("filing_count") >= min_filings)
        .groupBy(*_BURST_KEY)
        .agg(*max_exprs)
    )


def _with_burst_start(intervals: DataFrame, pause: timedelta) -> DataFrame:
    """Sessionize each company's time intervals, labelling each with its ``burst_start``."""
    window = Window.partitionBy("cik").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("first_at") <= previous_end + F.lit(pause)
    starts = intervals.withColumn(
        "start", F.when(within_gap, None).otherwise(F.col("first_at"))
    )
    return starts.withColumn("burst_start", F.max("start").over(window)).drop("start")


def detect_bursts(
    lake: Lake,
    records: DataFrame,
    taxonomy: Taxonomy,
    pause: timedelta = DEFAULT_SESSION_GAP,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Assign records to bursts, which close when a company is inactive for longer than ``pause``.

    Input must be delivered in arrival order. Read the result with ``filing_bursts``.
    """
    # Records in the same time bucket of width ``pause`` always share a burst, so they can be
    # pre-aggregated to at most one row per company and bucket.
    arrival_bucket = time_bucket("arrived_at", pause)

    def write_batch(batch: MicroBatch) -> None:
        state = open_bursts(lake)
        filings = _burst_filings(lake)
        prev_bursts = state.read(before=batch.number)
        intervals = (
            batch.rows.groupBy("cik", "slice")
            .agg(
                F.min("burst_end").alias("first_at"),
                F.max("burst_end").alias("last_at"),
                F.collect_set("salt").alias("salts"),
            )
            .unionByName(
                prev_bursts.toDF("cik", "first_at", "last_at"), allowMissingColumns=True
            )
        )
        with cached(_with_burst_start(intervals, pause)) as sessionized:
            [latest_arrival] = get_max_timestamps(sessionized, "last_at")
            bursts = sessionized.groupBy(*_BURST_KEY).agg(
                F.max("last_at").alias("burst_end")
            )
            active = bursts.where(F.col("burst_end") >= latest_arrival - F.lit(pause))
            closed = bursts.union(prev_bursts).join(active, _BURST_KEY, "left_anti")
            salted_intervals = sessionized.withColumn("salt", F.explode("salts"))
            added = batch.rows.join(salted_intervals, ["cik", "slice", "salt"]).to(
                filings.schema
            )
            batch.append(
                closed_bursts(lake),
                _summarize_bursts(added.union(filings.read()), closed),
            )
            filings.merge(added, keep=lambda df: _prefilter_by_bursts(df, active))
            state.write(active, batch.number)

    valid_records = records.where(all_non_empty("cik", "filing_id"))
    bucketed = with_event_profile(valid_records, taxonomy).select(
        "cik",
        "filing_id",
        F.col("arrived_at").alias("burst_end"),
        F.col("severity_score").alias("max_severity"),
        arrival_bucket.alias("slice"),
        salt("record_id").alias("salt"),
    )
    return start_job(lake, "detect_bursts", bucketed, write_batch, trigger)
