"""File-based tables with an explicit schema, and their read and write operations."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingpulse.session import small_file_settings, new_scratch_folder
from filingpulse.sources import files

# By default, a file stream silently skips files over a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.range(0).drop("id").to(schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A table stored under ``path``. Writes drop extra columns and fill missing ones with null.

    ``key`` optionally lists the columns that uniquely identify a row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Fails if it does not exist."""
        if not self.partition_by:
            return self.spark.read.load(self.path, self.file_format, self.schema)
        with small_file_settings(self.spark):
            return self.spark.read.load(self.path, self.file_format, self.schema).to(
                self.schema
            )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given ``values`` of the first partition column without listing the others."""
        partition_paths = (
            f"{self.path}/{self.partition_by[0]}={value}" for value in values
        )
        paths = [path for path in partition_paths if files.exists(self.spark, path)]
        if not paths:
            return empty_frame(self.spark, self.schema)
        with small_file_settings(self.spark):
            df = self.spark.read.load(
                paths, self.file_format, self.schema, basePath=self.path
            )
        return df.to(self.schema)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first, with no file age limit."""
        reader = self.spark.readStream.schema(self.schema).format(self.file_format)
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream needs a directory or a glob. This glob also matches a single-file table.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.load(f"{parent}{slash}{{{name}}}").to(self.schema)

    def replace(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table. Rows already clustered by partition need no rebalance."""
        writer = self._writer(self._sized(rows) if rebalance else rows)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="static")

    def replace_counted(
        self, rows: DataFrame, rebalance: bool = True, **metrics: Column
    ) -> dict[str, int]:
        """Like ``replace``, but return the row count and ``metrics`` observed during the write."""
        observation = Observation()
        # Observe in the write stage, where retried tasks are counted only once.
        observed_df = (self._sized(rows) if rebalance else rows).observe(
            observation,
            F.count("*").alias("rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        self.replace(observed_df, rebalance=False)
        return observation.get

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = self._writer(self._sized(rows))
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append ``rows`` to the table. Rows already clustered by partition need no rebalance."""
        # With the default attempt id, this write would also commit a killed write's leftover files.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        writer = self._writer(self._sized(rows) if rebalance else rows)
        writer.save(self.path, mode="append", **attempt_options)

    def append_new(self, rows: DataFrame) -> None:
        """Append only the ``rows`` whose key is not in the table, making reruns idempotent."""
        if not self.key:
            raise ValueError(f"{self.path} has no key.")
        incoming_df = rows.to(self.schema).alias("offered")
        join_cond = F.expr(
            " AND ".join(f"offered.{name} <=> stored.{name}" for name in self.key)
        )
        self.append(
            incoming_df.join(
                self.read_or_empty().alias("stored"), join_cond, "left_anti"
            )
        )

    def _sized(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones span many tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.to(self.schema)
            .write.format(self.file_format)
            .partitionBy(*self.partition_by)
        )


def materialize(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write ``rows`` to shared scratch storage and return the reloaded DataFrame and row count.

    Prefer this to a checkpoint in iterative jobs. A checkpoint keeps the optimizer's size estimate,
    which every self-join squares until the numbers are large enough to stall query planning.
    """
    table = Table(rows.sparkSession, new_scratch_folder(rows.sparkSession), rows.schema)
    row_count = table.replace_counted(rows)["rows"]
    return table.read(), row_count
