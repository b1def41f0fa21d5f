"""Exact streaming deduplication that keeps the *first* row for each key.

``dropDuplicates`` keeps an arbitrary row within a micro-batch and shuffles all rows for a key to
one task. Here, the state store holds only keys and counts to identify new keys, and their first
rows are selected within the micro-batch. Both steps use partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.operators.groups import sortable_row_struct
from filingpulse.schemas import ARRIVAL_ORDER
from filingpulse.sources.lake import Lake
from filingpulse.streaming.runner import MicroBatch, Trigger, start_job


def with_running_counts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one row per micro-batch and key, holding the key's running record count in ``total``."""
    running_counts = records.groupBy(*keys).agg(F.count("*").alias("total"))
    return records.unionByName(running_counts, allowMissingColumns=True)


def get_first_records_for_new_keys(
    batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first record for each new key in a ``with_running_counts`` micro-batch."""
    columns = [name for name in batch_df.columns if name != "total"]
    order_by = [name for name in order_by if name not in keys]
    is_record = F.col("total").isNull()
    first = F.min(F.when(is_record, sortable_row_struct(columns, keys, order_by)))
    return (
        batch_df.groupBy(*keys)
        .agg(
            first.alias("record"),
            (F.count_if(is_record) == F.max("total")).alias("is_new_key"),
        )
        .where("is_new_key")
        .select(*keys, "record.*")
    )


def start_on_first_arrivals(
    lake: Lake,
    job_name: str,
    records: DataFrame,
    keys: Sequence[str],
    write_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a job that passes only each key's first record to ``write_batch``. Keys never expire."""

    def process_batch(batch: MicroBatch) -> None:
        write_batch(
            replace(batch, rows=get_first_records_for_new_keys(batch.rows, keys))
        )

    return start_job(
        lake, job_name, with_running_counts(records, keys), process_batch, trigger
    )
