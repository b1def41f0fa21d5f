"""Run streaming queries that process each micro-batch with batch code via ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.session import session_defaults, session_settings
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.table import Table

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, Any]
EVERY_TEN_MINUTES: Trigger = {"processingTime": "10 minutes"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State grows with the number of filings, so keep it off-heap and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive execution for stateful streams. The batch code needs it to handle skew.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. If interrupted, it is replayed with the same rows and batch number."""

    rows: DataFrame
    number: int
    is_retry: bool

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` exactly once. Only retries incur the cost of checking for existing rows."""
        if self.is_retry:
            table.append_new(df)
        else:
            table.append(df, rebalance=rebalance)


def start_job(
    lake: Lake,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start the job or resume it from its checkpoint. ``process_batch`` must be idempotent on retry."""
    marker_path = lake.path(f"checkpoints/{job_name}/last_started_batch")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = files.read_marker(lake.spark, marker_path) == str(batch_id)
        if not is_retry:
            files.write_marker(lake.spark, marker_path, str(batch_id))
        with session_settings(batch_df.sparkSession, _BATCH_SETTINGS):
            process_batch(MicroBatch(batch_df, batch_id, is_retry))

    with session_defaults(stream.sparkSession, _STATE_STORE_SETTINGS):
        return (
            stream.writeStream.queryName(f"{job_name} in {lake.root}")
            .option("checkpointLocation", lake.path(f"checkpoints/{job_name}"))
            .outputMode("update")
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )


def update_running_totals(
    deltas_df: DataFrame, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas_df`` to the running totals, summing each of its non-key columns by ``keys``."""
    measure_columns = [name for name in deltas_df.columns if name not in keys]
    combined_df = deltas_df.unionByName(totals_df.select(*deltas_df.columns))
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )


def get_max_timestamps(df: DataFrame, *columns: str) -> list[Column]:
    """Return the maximum of each timestamp column as a literal, or null if it has no values."""
    # Collect as strings, because Python datetimes would be read back in the system time zone.
    max_timestamps = df.agg(*(F.max(name).cast("string") for name in columns)).first()
    return [F.lit(timestamp).cast("timestamp_ntz") for timestamp in max_timestamps]
