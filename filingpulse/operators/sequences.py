"""Ordered window operations that avoid sorting an entire key or table in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.session import cut_lineage


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal buckets and add the bucket ID as ``range``.

    Unlike blocks derived from the values, these stay balanced on skewed data. The boundaries are
    sampled, so the result is materialized to keep them stable.
    """
    return cut_lineage(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` per key (null for the first).

    ``order`` must be unique per key, and ``block`` must split it into contiguous ranges, such as
    days. Each block is sorted independently. A second window then groups only the first and last
    row of each block by key, to compute the lag across block boundaries.
    """
    value = F.struct(*columns)
    block_window = Window.partitionBy(key, "block").orderBy(*order)
    lagged = df.withColumn("block", block).withColumns(
        {
            "previous": F.lag(value).over(block_window),
            "next_block": F.lead("block").over(block_window),
        }
    )
    interior_block = F.when(F.col("previous").isNotNull(), F.col("next_block"))
    boundary_window = Window.partitionBy(key, interior_block).orderBy(*order)
    previous = F.coalesce("previous", F.lag(value).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("block", "next_block")


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    block: Column | None = None,
    store: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Add a global, zero-based, consecutive ``row_number``. ``order`` must be unique.

    Ranges are sorted and numbered in parallel, then offset by the row count of preceding ranges.
    Range boundaries are sampled, so ``store`` must materialize them. To skip sampling, pass a
    non-null ``block`` that splits the order into a few thousand evenly sized, contiguous ranges.
    """
    if block is None:
        partitioned = df.repartitionByRange(*order)
        block = F.spark_partition_id()
    else:
        partitioned = df.repartition(block)
    position_columns = {"range": block, "serial": F.monotonically_increasing_id()}
    bucketed = store(
        partitioned.sortWithinPartitions(*order).withColumns(position_columns)
    )
    # One row per range keeps both the unpartitioned window and the broadcast small.
    sizes = bucketed.groupBy("range").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = sizes.select("range", (preceding_count - F.col("first")).alias("shift"))
    return bucketed.join(F.broadcast(offsets), "range").select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("row_number")
    )


def with_preceding_sum(
    df: DataFrame, key: str, order: Sequence[str], amount: str
) -> DataFrame:
    """Add ``total_before``, the running sum of ``amount`` per key, excluding the current row.

    ``key`` must be non-null and ``order`` unique per key. Each key's rows are split into ranges
    that are summed in parallel, then offset by the totals of preceding ranges.
    """
    bucketed = with_range_buckets(df, [key, *order])
    totals = bucketed.groupBy(key, "range").agg(F.sum(amount).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(key).orderBy("range")
    ) - F.col("total")
    offsets = totals.select(key, "range", preceding_total.alias("shift"))
    running_sum = F.sum(amount).over(Window.partitionBy(key, "range").orderBy(*order))
    return bucketed.join(offsets, [key, "range"]).select(
        *df.columns,
        (F.col("shift") + running_sum - F.col(amount)).alias("total_before"),
    )


def forward_fill(
    bucketed: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` per key. Expects the output of ``with_range_buckets``."""
    sort_key = F.struct(*order)
    last_values = (
        F.max_by(c, F.when(F.col(c).isNotNull(), sort_key)).alias(c) for c in columns
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited = F.struct(
        *(F.last(c, ignorenulls=True).over(preceding).alias(c) for c in columns)
    )
    end_values = bucketed.groupBy(key, "range").agg(*last_values)
    start_values = end_values.select(key, "range", inherited.alias("inherited"))
    window = Window.partitionBy(key, "range").orderBy(*order)
    filled = {
        c: F.coalesce(F.last(c, ignorenulls=True).over(window), f"inherited.{c}")
        for c in columns
    }
    return (
        bucketed.join(start_values, [key, "range"])
        .withColumns(filled)
        .drop("inherited")
    )
