"""Deterministic sampling: hash-based uniform values, bounded training samples and holdout folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Oversample in the prefilter so that the chance of keeping too few rows is negligible.
_OVERSAMPLING = 4
_SPARE_ROWS = 64


def hash_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` and ``seed`` to a deterministic value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def sample_per_stratum(
    df: DataFrame, stratum: str, sample_size: int, max_strata: int, seed: int = 0
) -> DataFrame:
    """Sample the ``sample_size`` distinct rows with the lowest hashes in each non-null ``stratum``.

    The first scan estimates each stratum's distinct count, so the second only has to rank a small
    multiple of ``sample_size`` rows. Raises ``ValueError`` for more than ``max_strata`` strata.
    """
    hashed_df = df.where(F.col(stratum).isNotNull()).withColumn(
        "draw", hash_uniform("*", seed=seed)
    )
    estimates = (
        hashed_df.groupBy(stratum)
        .agg(F.approx_count_distinct("draw"))
        .take(max_strata + 1)
    )
    if len(estimates) > max_strata:
        raise ValueError(f"{stratum} has more than {max_strata} different values.")
    if not estimates:
        return df.limit(0)
    oversample_size = _OVERSAMPLING * sample_size + _SPARE_ROWS
    rates = F.create_map(
        *(
            F.lit(x)
            for name, count in estimates
            for x in (name, oversample_size / count)
        )
    )
    row_number = F.row_number().over(Window.partitionBy(stratum).orderBy("draw"))
    candidates_df = hashed_df.where(F.col("draw") < rates[F.col(stratum)]).distinct()
    return (
        candidates_df.withColumn("draw", row_number)
        .where(F.col("draw") <= sample_size)
        .drop("draw")
    )


def sample_rows(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows, independently of how ``df`` is partitioned."""
    single_stratum_df = df.withColumn("stratum", F.lit(0))
    return sample_per_stratum(single_stratum_df, "stratum", sample_size, 1, seed).drop(
        "stratum"
    )
