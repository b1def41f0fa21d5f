"""Crash-safe, in-place rewrites of a table's monthly partitions.

Overwriting a partition is not atomic, so the new data is first staged in full in a subdirectory
that readers ignore. If a job fails during the commit, the next job completes that commit first.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingpulse.functions.dates import Period
from filingpulse.schemas import PERIOD
from filingpulse.sources import files
from filingpulse.sources.table import Table, empty_frame

_SMALL_FILE_BYTES = 4 << 20


def count_rows_per_period(df: DataFrame) -> dict[Period, int]:
    """Return the row count for each (year, month) partition present in ``df``."""
    counts = df.groupBy(*PERIOD).count().collect()
    return {(year, month): count for year, month, count in counts}


def find_fragmented_periods(table: Table, max_small_files: int) -> set[Period]:
    """Return the periods with more than ``max_small_files`` small files. Reads no data columns."""
    df = table.spark.read.load(table.path, table.file_format, table.schema)
    small_files_df = df.where(F.col("_metadata.file_size") < _SMALL_FILE_BYTES)
    counts = count_rows_per_period(
        small_files_df.select(*PERIOD, "_metadata.file_name").distinct()
    )
    return {period for period, count in counts.items() if count > max_small_files}


def in_periods(periods: Collection[Period]) -> Column:
    """Return a predicate on the partition columns that prunes a scan to ``periods``."""
    return F.concat_ws("-", *PERIOD).isin(
        [f"{year}-{month}" for year, month in periods]
    )


def rewrite_periods(table: Table, df: DataFrame, periods: Collection[Period]) -> None:
    """Overwrite ``periods`` with ``df``. Call ``commit_pending_rewrite`` before reading."""
    if not periods:
        return
    if not any(
        files.exists(table.spark, _partition_path(table, period)) for period in periods
    ):
        table.append(df)
        return
    _staging_table(table).replace(df)
    files.write_marker(
        table.spark, _pending_marker_path(table), json.dumps(sorted(periods))
    )
    commit_pending_rewrite(table)


def commit_pending_rewrite(table: Table) -> None:
    """Commit the staged rewrite of ``table``, if one is pending."""
    pending = files.read_marker(table.spark, _pending_marker_path(table))
    if not pending:
        return
    df = _staging_table(table).read()
    table.replace_partitions(df)
    data_schema = StructType(
        [field for field in table.schema if field.name not in PERIOD]
    )
    for empty_period in set(map(tuple, json.loads(pending))) - set(
        count_rows_per_period(df)
    ):
        empty_df = empty_frame(table.spark, data_schema)
        Table(table.spark, _partition_path(table, empty_period), data_schema).replace(
            empty_df
        )
    files.write_marker(table.spark, _pending_marker_path(table), "")


def _partition_path(table: Table, period: Period) -> str:
    return "/".join(
        [table.path, *(f"{name}={value}" for name, value in zip(PERIOD, period))]
    )


def _staging_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/_rewrite/rows", table.schema)


def _pending_marker_path(table: Table) -> str:
    return f"{table.path}/_rewrite/pending"
