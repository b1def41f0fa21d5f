"""Live signal tables: windowed counts, the signal summary and per-company state.

A filing counts as NEUTRAL with confidence 0.5 until its reply arrives, and is then reclassified.
The record and reply streams may interleave in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions import dates
from filingpulse.functions.signals import to_basis_points
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import with_recommended_action, with_trading_signal
from filingpulse.operators.groups import sortable_row_struct
from filingpulse.operators.silver import normalize_filings, with_event_profile
from filingpulse.schemas import (
    ARRIVAL_ORDER,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    schema_of,
)
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.snapshots import MergedTable, SnapshotTable
from filingpulse.streaming.late_replies import PairedBatch, start_on_records_and_replies
from filingpulse.streaming.runner import (
    EVERY_TEN_MINUTES,
    Trigger,
    update_running_totals,
)


def signal_windows(lake: Lake) -> SnapshotTable:
    """Return the table of filing counts by filing-time window (UTC) and signal."""
    schema = schema_of(window_start=TIMESTAMP, trading_signal=STRING, filing_count=LONG)
    return lake.snapshot_table("live/signal_windows", schema)


def count_signal_windows(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    width: timedelta = timedelta(minutes=10),
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Count each filing once in the tumbling window that contains its filing time.

    Filings can arrive months late, so there is no watermark and past window counts are updated.
    """
    keys = ["window_start", "trading_signal"]
    published = F.col("published")
    window_start = published - F.pmod(published, F.lit(width // timedelta(seconds=1)))

    def process_batch(batch: PairedBatch) -> None:
        table = signal_windows(lake)
        deltas_df = with_trading_signal(batch.bookings()).select(
            dates.from_epoch_seconds(window_start).alias("window_start"),
            "trading_signal",
            F.col("sign").alias("filing_count"),
        )
        totals_df = update_running_totals(
            deltas_df, table.read(before=batch.number), keys
        )
        table.write(totals_df.where(F.col("filing_count") > 0), batch.number)

    valid_df = records.select(
        "filing_id",
        *ARRIVAL_ORDER,
        dates.parse_epoch_seconds("filed_datetime").alias("published"),
    ).where(all_non_empty("filing_id") & published.isNotNull())
    return start_on_records_and_replies(
        lake, "count_signal_windows", valid_df, reply_stream, process_batch, trigger
    )


def signal_summary(lake: Lake) -> SnapshotTable:
    """Return the live signal summary table, including the exact sums used to compute its averages."""
    schema = schema_of(
        trading_signal=STRING,
        recommended_action=STRING,
        filing_count=LONG,
        avg_confidence_pct=DOUBLE,
        avg_severity=DOUBLE,
        confidence_points=LONG,
        severity_total=LONG,
    )
    return lake.snapshot_table("live/signal_summary", schema)


def summarise_signals(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    taxonomy: Taxonomy,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Update the signal summary incrementally, counting the first record of each filing."""
    keys = ["trading_signal", "recommended_action"]
    sign = F.col("sign")

    def process_batch(batch: PairedBatch) -> None:
        table = signal_summary(lake)
        deltas_df = with_recommended_action(
            with_trading_signal(batch.bookings())
        ).select(
            *keys,
            sign.alias("filing_count"),
            (sign * to_basis_points()).alias("confidence_points"),
            (sign * F.col("severity_score")).alias("severity_total"),
        )
        totals_df = update_running_totals(
            deltas_df, table.read(before=batch.number), keys
        )
        averages = {
            "avg_confidence_pct": F.col("confidence_points")
            / F.col("filing_count")
            / 100,
            "avg_severity": F.col("severity_total") / F.col("filing_count"),
        }
        table.write(
            totals_df.where(F.col("filing_count") > 0).withColumns(averages),
            batch.number,
        )

    filings_df = with_event_profile(
        records.where(all_non_empty("filing_id")), taxonomy
    ).select("filing_id", *ARRIVAL_ORDER, "severity_score")
    return start_on_records_and_replies(
        lake, "summarise_signals", filings_df, reply_stream, process_batch, trigger
    )


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    order_columns = "last_day", "record_id", "is_answered"
    state_struct = sortable_row_struct(
        states_df.columns, ("cik", "last_bearish_day"), order_columns
    )
    return (
        states_df.groupBy("cik")
        .agg(
            F.max(state_struct).alias("latest"),
            F.max("last_bearish_day").alias("last_bearish_day"),
        )
        .select("cik", "latest.*", "last_bearish_day")
    )


def company_states(lake: Lake) -> MergedTable:
    """Return the table of each company's latest filing, latest signal and last bearish date."""
    schema = schema_of(
        cik=STRING,
        filing_id=STRING,
        company_name=STRING,
        event_type=STRING,
        trading_signal=STRING,
        last_day=DATE,
        last_bearish_day=DATE,
        record_id=LONG,
        is_answered=BOOLEAN,
    )
    return lake.merged_table("live/company_states", schema, "cik", _get_latest_states)


def track_company_states(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Upsert each micro-batch into ``company_states``, writing only the affected companies.

    Every column is a max aggregate, so late or duplicate records cannot overwrite newer state.
    """

    def process_batch(batch: PairedBatch) -> None:
        state_columns = {
            "last_bearish_day": F.when(
                F.col("trading_signal") == "BEARISH", F.col("last_day")
            ),
            "is_answered": ~F.col("fell_back"),
        }
        filings_df = with_trading_signal(batch.rows.unionByName(batch.answered))
        company_states(lake).merge(filings_df.withColumns(state_columns))

    valid_df = (
        normalize_filings(records)
        .withColumn("last_day", dates.parse_date_prefix("filed_date"))
        .where(all_non_empty("cik", "filing_id") & F.col("last_day").isNotNull())
        .select(
            "cik", "filing_id", *ARRIVAL_ORDER, "company_name", "event_type", "last_day"
        )
    )
    return start_on_records_and_replies(
        lake,
        "track_company_states",
        valid_df,
        reply_stream,
        process_batch,
        trigger,
        per="record_id",
    )
