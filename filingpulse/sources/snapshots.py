"""Versioned tables that are derived from their previous version, such as running totals.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite would lose data.
Writes therefore alternate between blue and green directories: a new version is written to the
inactive one and committed by writing its version marker. Readers always see a complete version,
and a retried write starts from the same previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingpulse.operators.groups import split_by_keys
from filingpulse.sources import files
from filingpulse.sources.table import Table, empty_frame

# Compact the change log once it exceeds this fraction of the base size, or this many files.
_MAX_CHANGED_SHARE = 0.25
_MAX_CHANGE_FILES = 2000


@dataclass(frozen=True)
class Snapshots:
    """Blue/green snapshot directories under ``path``. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def folder(self, before: int | None = None) -> str | None:
        """Return the directory of the latest committed version (below ``before``, if given)."""
        committed = self._stored()
        eligible = [
            version for version in committed if before is None or version < before
        ]
        return committed[max(eligible)] if eligible else None

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield the inactive directory and commit it as ``version`` if the block succeeds."""
        latest_version = max(self._stored(), default=-1)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}. "
                "Was the checkpoint of its stream replaced?"
            )
        active_dir = self.folder(before=version)
        inactive_dir = next(
            folder for folder in self._folders() if folder != active_dir
        )
        files.write_marker(self.spark, f"{inactive_dir}.version", "")
        yield inactive_dir
        files.write_marker(self.spark, f"{inactive_dir}.version", str(version))

    def _folders(self) -> tuple[str, str]:
        return f"{self.path}/blue", f"{self.path}/green"

    def _stored(self) -> dict[int, str]:
        markers = {
            f: files.read_marker(self.spark, f"{f}.version") for f in self._folders()
        }
        return {int(marker): folder for folder, marker in markers.items() if marker}


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned Parquet table backed by ``Snapshots``."""

    snapshots: Snapshots
    schema: StructType

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given); empty if there is none."""
        spark = self.snapshots.spark
        folder = self.snapshots.folder(before)
        if folder is None:
            return empty_frame(spark, self.schema)
        return Table(spark, folder, self.schema).read()

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version``. It may be derived from ``read(before=version)``."""
        with self.snapshots.publishing(version) as folder:
            Table(self.snapshots.spark, folder, self.schema).replace(df)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: ``combine`` reduces a base and its change log to the current rows.

    ``combine`` operates per ``key`` and must be insensitive to duplicates, like ``max``. This makes
    a merge idempotent and keeps its cost proportional to the changed data.
    """

    snapshots: Snapshots
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current rows. Rows with unchanged keys are not shuffled."""
        folder = self.snapshots.folder()
        if folder is None:
            return empty_frame(self.snapshots.spark, self.schema)
        base, changes = (table.read() for table in self._parts(folder))
        candidates, unchanged = split_by_keys(base, changes, self.key, changes.count())
        return (
            self.combine(candidates.unionByName(changes))
            .to(self.schema)
            .unionByName(unchanged)
        )

    def merge(
        self, df: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Upsert ``df``. ``keep`` is a retention filter applied when the base is rewritten."""
        combined_df = self.combine(df.to(self.schema))
        folder = self.snapshots.folder()
        if folder is not None:
            base, changes = self._parts(folder)
            changes.append(combined_df)
            file_count, changes_size = files.get_folder_size(base.spark, changes.path)
            _, base_size = files.get_folder_size(base.spark, base.path)
            if (
                changes_size <= _MAX_CHANGED_SHARE * base_size
                and file_count <= _MAX_CHANGE_FILES
            ):
                return
            combined_df = self.read()
        with self.snapshots.publishing() as folder:
            base, changes = self._parts(folder)
            base.replace(keep(combined_df))
            changes.replace(empty_frame(base.spark, self.schema))

    def _parts(self, folder: str) -> list[Table]:
        spark = self.snapshots.spark
        return [
            Table(spark, f"{folder}/{subdir}", self.schema)
            for subdir in ("base", "changes")
        ]
