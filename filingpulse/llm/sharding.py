"""Size-balanced sharding that co-locates groups of rows, using Karmarkar-Karp differencing.

Each group starts as its own partial partition. The two partial partitions with the largest spread
are merged repeatedly, pairing the largest subset of one with the smallest of the other, until only
one remains. Unlike greedy assignment, this lets large differences cancel out.

The few large groups are partitioned first. The rest are hashed into pools of bounded size that are
partitioned in parallel, each offsetting its share of the imbalance left by the large groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.llm.batches import unique_column_name
from filingpulse.operators.groups import salt
from filingpulse.operators.sequences import with_preceding_sum
from filingpulse.shipping import ship_package
from filingpulse.sources.table import materialize


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int]
) -> list[int]:
    """Return the shard index for each of ``sizes``, given the shards' ``initial_loads``."""
    shards = len(initial_loads)
    # A subset is a (load, root member) pair. Members below ``shards`` represent the shards.
    parents = list(range(shards + len(sizes)))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Sort a partial partition's non-empty subsets by descending load and key it for the heap."""
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == shards else 0) - subsets[0][
            0
        ], subsets

    heap = [
        make_heap_entry([(size, member)])
        for member, size in enumerate(sizes, start=shards)
    ]
    heap.append(
        make_heap_entry([(load, shard) for shard, load in enumerate(initial_loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Each side's largest subsets pair with the other's empty ones, so they carry over unchanged.
        left_unpaired = shards - len(right)
        right_unpaired = shards - len(left)
        subsets = left[:left_unpaired] + right[:right_unpaired]
        for (left_load, left_root), (right_load, right_root) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            parents[max(left_root, right_root)] = min(left_root, right_root)
            subsets.append((left_load + right_load, min(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[shards:]


def _partition_pools(
    groups: DataFrame, num_pools: int, loads: Sequence[int], total_size: int
) -> DataFrame:
    """Add a ``shard`` to groups whose sizes sum to ``total_size``, balancing existing ``loads``."""
    shards = len(loads)

    def partition_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.select(["group", "size"]).sort_by("group")
        sizes = pool["size"].to_pylist()
        fraction = sum(sizes) / max(total_size, 1)
        # Rotate the shard order per pool so that ties do not always favour the same shard.
        shard_order = [(shard + key[0].as_py()) % shards for shard in range(shards)]
        assignments = partition_by_differencing(
            sizes, [round(loads[shard] * fraction) for shard in shard_order]
        )
        return pool.append_column(
            "shard", pa.array([shard_order[index] for index in assignments], pa.int32())
        )

    ship_package(groups.sparkSession)
    pools = groups.withColumn("pool", salt("group", num_pools)).groupBy("pool")
    return materialize(
        pools.applyInArrow(partition_pool, "group binary, size long, shard int")
    )[0]


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, pool_groups: int
) -> DataFrame:
    num_groups, total_size = groups.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    # At most ``pool_groups`` groups can exceed this size, so they fit in a single pool.
    is_large = F.col("size") > total_size // pool_groups
    large_groups = _partition_pools(groups.where(is_large), 1, [0] * shards, total_size)
    load_by_shard = dict(large_groups.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(shards)]
    num_pools = num_groups // pool_groups + 1
    return large_groups.union(
        _partition_pools(
            groups.where(~is_large), num_pools, loads, total_size - sum(loads)
        )
    )


def text_bytes(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte, or 1 for null text."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    shards: int,
    group_column: str = "text",
    size_column: str = "size",
    id_column: str = "doc_id",
    pool_groups: int = 50_000,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` in that shard.

    Rows with the same ``group_column`` value get adjacent slots in one shard; nulls form one group.
    Null or negative sizes count as 0. Duplicate rows each get a slot. Groups are never split, so an
    oversized group produces an oversized shard, and some shards stay empty if there are fewer
    groups than shards. Size ties are broken by group digest, so reruns are deterministic. Existing
    ``shard`` and ``slot`` columns are replaced, and empty input produces empty output. The input is
    scanned twice and shuffled once.
    """
    if shards < 1 or pool_groups < 1:
        raise ValueError("There must be at least one shard, and one group per pool.")
    digest = F.coalesce(F.unhex(F.md5(F.col(group_column).cast("string"))), F.lit(b""))
    # Salt the group key so that a large group's rows are not all numbered in a single task.
    salted_key = [digest.alias("group"), salt(id_column).alias("salt")]
    row_size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    buckets, _ = materialize(
        df.groupBy(*salted_key).agg(
            F.sum(row_size).alias("size"), F.count("*").alias("rows")
        )
    )
    groups = buckets.groupBy("group").agg(F.sum("size").alias("size"))
    assigned_buckets = buckets.join(
        _assign_groups_to_shards(groups, shards, pool_groups).drop("size"), "group"
    )
    bucket_offsets = with_preceding_sum(
        assigned_buckets.drop("size"), "shard", ["group", "salt"], "rows"
    )

    *join_keys, location_column = (
        unique_column_name(df, name) for name in ("group", "salt", "place")
    )
    locations = bucket_offsets.select(
        "group", "salt", F.struct("shard", "total_before")
    ).toDF(*join_keys, location_column)
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(id_column, size_column)
        )
        - 1
    )
    output_columns = {
        "shard": F.col(location_column)["shard"],
        "slot": F.col(location_column)["total_before"] + index_in_bucket,
    }
    joined_df = df.withColumns(dict(zip(join_keys, salted_key))).join(
        locations, join_keys
    )
    return joined_df.withColumns(output_columns).drop(*join_keys, location_column)


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, sorted by slot.

    Each shard is a ``shard=N`` partition with one subpartition per ``rows_per_file`` slots, so
    multiple tasks can write it in parallel.
    """
    chunk_column = unique_column_name(assigned_df, "chunk")
    chunked_df = assigned_df.withColumn(
        chunk_column, F.expr(f"slot div {rows_per_file:d}")
    )
    sorted_df = chunked_df.repartition("shard", chunk_column).sortWithinPartitions(
        "shard", chunk_column, "slot"
    )
    sorted_df.write.partitionBy("shard", chunk_column).parquet(path)
