"""Data lake table layout under a single storage root."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingpulse import schemas
from filingpulse.session import new_scratch_folder
from filingpulse.sources import files
from filingpulse.sources.periods import commit_pending_rewrite
from filingpulse.sources.snapshots import MergedTable, Snapshots, SnapshotTable
from filingpulse.sources.table import Table

_GOLD_BUILD_MARKER = "state/gold_build"


class Lake:
    """Shared lake tables and factory methods for job-specific tables.

    Each table supports one writer at a time. If ``database`` is set, Gold and its views are
    published there; otherwise they are session-scoped.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database
        if not self.root:
            raise ValueError("The storage root must name a folder.")
        self.bronze = Table(
            spark,
            self.path("bronze/filings"),
            schemas.BRONZE,
            partition_by=("ingest_date",),
            key=("record_id", "filing_id"),
            file_format="json",
        )
        filing_key = ("filing_id",)
        self.silver = self.table(
            "silver/filings", schemas.SILVER, schemas.PERIOD, key=filing_key
        )
        # The same Silver files including each row's load_id, which rewrites must preserve.
        self.silver_by_load = replace(self.silver, schema=schemas.SILVER_BY_LOAD)
        self.gold = self.table(
            "gold/signals", schemas.GOLD, schemas.PERIOD, key=filing_key
        )
        self.tracker = self.table(
            "state/seen_filings", schemas.SEEN_FILINGS, key=filing_key
        )
        # Records and replies that the lake's own jobs publish to the streams.
        self.feed_records = self.table(
            "streams/filings", schemas.FILINGS, key=filing_key
        )
        self.model_replies = self.table(
            "streams/sentiment_replies", schemas.SENTIMENT_REPLIES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared folder."""
        return cls(spark, new_scratch_folder(spark))

    def finish_rewrites(self) -> None:
        """Commit any interrupted Silver or Gold rewrite before a job uses those tables."""
        commit_pending_rewrite(self.silver_by_load)
        commit_pending_rewrite(self.gold)

    def gold_build(self) -> str:
        """Return the ID of the latest full Gold build, which other jobs use to detect rebuilds."""
        return files.read_marker(self.spark, self.path(_GOLD_BUILD_MARKER)) or "none"

    def begin_gold_build(self) -> None:
        """Write a new build ID to signal that Gold is about to be fully overwritten."""
        files.write_marker(self.spark, self.path(_GOLD_BUILD_MARKER), uuid.uuid4().hex)

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the storage root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        key: tuple[str, ...] = (),
    ) -> Table:
        """Return a plain Parquet table."""
        return Table(self.spark, self.path(name), schema, partition_by, key)

    def snapshot_table(self, name: str, schema: StructType) -> SnapshotTable:
        """Return a Parquet table that is rewritten from its previous snapshot."""
        return SnapshotTable(Snapshots(self.spark, self.path(name)), schema)

    def merged_table(
        self,
        name: str,
        schema: StructType,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> MergedTable:
        """Return a Parquet table that supports small incremental updates without a full rewrite."""
        return MergedTable(
            Snapshots(self.spark, self.path(name)), schema, key, merge_fn
        )
