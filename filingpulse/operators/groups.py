"""Skew-tolerant helpers for per-key deduplication, aggregation and joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt buckets: the maximum number of tasks that one key's rows are distributed across.
NUM_SALTS = 1024

# Broadcast row limit. With a few fixed-width columns, this amounts to tens of MB.
MAX_BROADCAST_KEYS = 1_000_000


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` columns, breaking ties on the other columns.

    Uses an aggregate rather than a ranking window: map-side partial aggregation limits the
    shuffle to at most one row per key and task.
    """
    return _pick_row_per_key(rows, keys, order, F.min)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns; see ``first_row_per_key``."""
    return _pick_row_per_key(rows, keys, order, F.max)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts first. Rows with a null key are all kept.

    Duplicates are rare, so the key column is checked first and full rows are shuffled only if needed.
    """
    keyed = rows.where(F.col(key).isNotNull())
    if keyed.groupBy(F.col(key).alias("key")).count().where("count > 1").isEmpty():
        return rows
    sort_key = F.struct(
        *(F.col("row")[name] for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    row_structs = keyed.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    deduplicated = (
        row_structs.groupBy("key")
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return deduplicated.union(rows.where(F.col(key).isNull()))


def sortable_row_struct(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Pack all non-key columns into a struct that sorts by ``order`` first."""
    return F.struct(*order, *(name for name in columns if name not in (*keys, *order)))


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(
        agg_func(sortable_row_struct(rows.columns, keys, order)).alias("row")
    )
    return aggregated.select(
        *(name if name in keys else f"row.{name}" for name in rows.columns)
    )


def salt(spread_by: Column | str, num_salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt in ``[0, num_salts)`` for distributing a skewed key's rows."""
    return F.pmod(F.xxhash64(spread_by), F.lit(num_salts))


def with_group_summary(
    rows: DataFrame,
    key: str,
    spread_by: str,
    max_keys: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row. Rows with a null key are dropped.

    A window or a plain join would put all rows of a key into one task. If ``max_keys``, a
    guaranteed upper bound on the key count, is small, the summaries are broadcast. Otherwise rows
    are salted by a hash of ``spread_by``, and each summary is replicated across its key's salts.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if fits_broadcast(max_keys):
        return rows.join(F.broadcast(rows.groupBy(key).agg(*agg_exprs)), key)
    salted = rows.withColumn("salt", salt(spread_by))
    summaries = salted.groupBy(key).agg(
        F.collect_set("salt").alias("salts"), *agg_exprs
    )
    salted_summaries = summaries.select(
        key, F.explode("salts").alias("salt"), *aggregates
    )
    return salted.join(salted_summaries, [key, "salt"]).drop("salt")


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Left join to a ``lookup`` of any size with one row per ``key``, salting to handle skew.

    Rows are salted by a hash of ``spread_by``, and each lookup row is replicated across its key's
    salts. ``rows`` is scanned twice unless ``hot_keys`` is given, in which case only those keys
    and the null key are salted, and each side is scanned and shuffled once.
    """
    if hot_keys is None:
        salted = rows.withColumn("salt", salt(spread_by))
        salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    else:
        is_hot = F.col(key).isin(list(hot_keys)) | F.col(key).isNull()
        salted = rows.withColumn("salt", F.when(is_hot, salt(spread_by)).otherwise(0))
        salt_values = F.sequence(
            F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0).cast("long")
        )
        salted_lookup = lookup.withColumn("salt", F.explode(salt_values))
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if ``row_count`` is within the broadcast limit."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def fits_broadcast(row_count: int | None) -> bool:
    """Return whether ``row_count`` narrow, fixed-width rows are within the broadcast limit."""
    return row_count is not None and row_count <= MAX_BROADCAST_KEYS


def split_by_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split a large ``table`` into the rows that may share a key with ``batch``, and the rest.

    For a small batch, 8-byte key hashes are broadcast to filter the table as it is scanned, which
    avoids shuffling the full history for a few new rows. Otherwise every row is a candidate.
    """
    if not fits_broadcast(batch_row_count):
        return table, table.where(F.lit(False))
    hashes = F.broadcast(batch.select(F.xxhash64(key).alias("key_hash")))
    hash_matches = F.xxhash64(key) == F.col("key_hash")
    return table.join(hashes, hash_matches, "left_semi"), table.join(
        hashes, hash_matches, "left_anti"
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_row_count: int
) -> DataFrame:
    """Filter a large ``table`` to the rows that may join with ``batch``; see ``split_by_keys``."""
    return split_by_keys(table, batch, key, batch_row_count)[0]
