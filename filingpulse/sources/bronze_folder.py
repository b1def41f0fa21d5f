"""Read the Bronze folder as a table of JSON documents: ``file_path``, ``modified_at``, ``content``.

Bronze stores documents in three forms: uncompacted files saved by a poller, one per filing;
JSON Lines landed by the ingest jobs; and the compacted table built from the uncompacted files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.dates import to_utc_ntz, format_year_month
from filingpulse.operators.bronze import has_filing_path
from filingpulse.operators.groups import broadcast_if_small
from filingpulse.schemas import BRONZE_FILES, STRING, schema_of
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.table import Table, empty_frame, materialize

_LANDED_FILE_PATTERN = r"\Aingest_date=[^/]+/part-[^/]+\.json\z"
_RECORD_KEY = ',"record":'
_COMPACTED_FOLDERS_MARKER = "state/packed_folders"

FILE_VERSION = ("file_path", "modified_at")

# Hadoop's default local file system fails during checksum lookup if a file name contains a colon.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    encoded = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(files.absolute_path(spark, folder)) + 2))


def _to_documents(source_df: DataFrame, content: str, folder: str) -> DataFrame:
    return source_df.select(
        _relative_path(source_df.sparkSession, folder).alias("file_path"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col(content).cast("string").alias("content"),
    )


def _escape_glob_paths(root: str, names: Iterable[str]) -> list[str]:
    """Build paths under ``root``, escaping glob characters so Spark reads ``names`` literally."""
    return [f"{root}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in names]


def read_uncompacted_files(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> DataFrame:
    """Read one document per ``FOLDER/NAME.json`` in ``folders``, listing files on the executors.

    Folders are passed explicitly because Spark would skip those starting with an underscore or dot.
    """
    paths = _escape_glob_paths(root, folders)
    if not paths:
        return empty_frame(spark, BRONZE_FILES)
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.json",
        **_NO_LOCAL_CHECKSUMS,
    }
    files_df = spark.read.load(paths, "binaryFile", **options).where("length > 0")
    is_uncompacted = has_filing_path() & ~F.col("file_path").rlike(_LANDED_FILE_PATTERN)
    return _to_documents(files_df, "content", root).where(is_uncompacted)


def _read_compacted_folders(lake: Lake) -> dict[str, int]:
    return json.loads(
        files.read_marker(lake.spark, lake.path(_COMPACTED_FOLDERS_MARKER)) or "{}"
    )


def list_uncompacted_folders(lake: Lake) -> dict[str, int]:
    """Map each Bronze folder changed since its last compaction to its modification time.

    If the store does not track folder modification times, every folder is always returned.
    """
    compacted = _read_compacted_folders(lake)
    current = files.list_subfolders(lake.spark, lake.bronze.path)
    return {
        name: mtime
        for name, mtime in current.items()
        if not mtime or compacted.get(name) != mtime
    }


def mark_packed(lake: Lake, folders: Mapping[str, int]) -> None:
    """Record that ``folders`` are fully compacted as of the given modification times."""
    marker_json = json.dumps(_read_compacted_folders(lake) | dict(folders))
    files.write_marker(lake.spark, lake.path(_COMPACTED_FOLDERS_MARKER), marker_json)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one document per line from the JSON Lines files landed by the ingest jobs."""
    partitions = [
        name
        for name in files.list_subfolders(spark, folder)
        if name.startswith("ingest_date=")
    ]
    if not partitions:
        return empty_frame(spark, BRONZE_FILES)
    lines_df = spark.read.text(
        _escape_glob_paths(folder, partitions), recursiveFileLookup=True
    )
    return _to_documents(lines_df, "value", folder).where(
        F.col("file_path").rlike(_LANDED_FILE_PATTERN)
    )


def compacted_table(lake: Lake) -> Table:
    """Return the compacted JSON Lines table, partitioned by the month each file was saved."""
    schema = schema_of(value=STRING, saved_month=STRING)
    path = lake.path("bronze/packed")
    return Table(
        lake.spark, path, schema, partition_by=("saved_month",), file_format="text"
    )


def unpackable_files(lake: Lake) -> Table:
    """Return the quarantine table for files skipped by compaction.

    These files do not contain a single JSON object and are stored unchanged.
    """
    return lake.table("quarantine/unpackable_files", BRONZE_FILES, key=FILE_VERSION)


def to_compacted_lines(documents_df: DataFrame) -> DataFrame:
    """Serialize each JSON object as one line with ``source_path``, ``modified_at`` and ``record``.

    The record is copied without parsing to preserve unknown keys, duplicate keys and number
    formatting. Replacing line breaks is safe because strict JSON only allows them between tokens.
    """
    metadata_json = F.to_json(
        F.struct(
            F.col("file_path").alias("source_path"),
            F.col("modified_at").cast("string").alias("modified_at"),
        )
    )
    record = F.regexp_replace("content", r"[\r\n]\s*", " ")
    line = F.concat(
        F.left(metadata_json, F.length(metadata_json) - 1),
        F.lit(_RECORD_KEY),
        record,
        F.lit("}"),
    )
    saved_month = format_year_month(F.col("modified_at"))
    return documents_df.select(line.alias("value"), saved_month.alias("saved_month"))


def parse_compacted_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines produced by ``to_compacted_lines`` back into documents."""
    record_key_pos = F.instr("value", _RECORD_KEY)
    metadata = F.from_json(
        F.concat(F.left("value", record_key_pos - 1), F.lit("}")),
        "source_path string, modified_at string",
    )
    record_start = record_key_pos + len(_RECORD_KEY)
    return lines_df.withColumn("origin", metadata).select(
        F.col("origin.source_path").alias("file_path"),
        F.col("origin.modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.substr("value", record_start, F.length("value") - record_start).alias(
            "content"
        ),
    )


def _get_latest_versions(
    uncompacted_df: DataFrame, compacted_df: DataFrame
) -> DataFrame:
    """Return the latest version of each file, preferring ``compacted_df`` on ties.

    Only paths and timestamps are compared. Outdated versions are removed with an anti join,
    broadcast when small to avoid shuffling file contents.
    """
    tagged_dfs = [
        uncompacted_df.withColumn("is_kept", F.lit(False)),
        compacted_df.withColumn("is_kept", F.lit(True)),
    ]
    versions = F.sort_array(F.collect_set(F.struct("modified_at", "is_kept")))
    outdated_df, _ = materialize(
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .groupBy("file_path")
        .agg(versions.alias("versions"))
        .selectExpr("file_path", "inline(slice(versions, 1, size(versions) - 1))")
    )

    def drop_outdated(documents_df: DataFrame, is_compacted: bool) -> DataFrame:
        outdated_keys_df = outdated_df.where(F.col("is_kept") == is_compacted).select(
            *FILE_VERSION
        )
        return documents_df.join(
            broadcast_if_small(outdated_keys_df, outdated_keys_df.count()),
            [*FILE_VERSION],
            "anti",
        )

    return drop_outdated(uncompacted_df, False).unionByName(
        drop_outdated(compacted_df, True)
    )


def read_documents(lake: Lake) -> DataFrame:
    """Read every Bronze document once, skipping file listing for fully compacted folders."""
    spark = lake.spark
    landing = lake.bronze
    compacted = compacted_table(lake)
    if compacted.exists() and not landing.exists():
        files_df = landed_df = empty_frame(spark, BRONZE_FILES)
    elif not landing.exists():
        raise FileNotFoundError(
            f"[PATH_NOT_FOUND] There is no Bronze folder at {landing.path}."
        )
    else:
        files_df = read_uncompacted_files(
            spark, landing.path, list_uncompacted_folders(lake)
        )
        landed_df = read_landed_lines(spark, landing.path)
    if compacted.exists():
        compacted_df = parse_compacted_lines(compacted.read()).unionByName(
            unpackable_files(lake).read_or_empty()
        )
        files_df = _get_latest_versions(files_df, compacted_df)
    return files_df.unionByName(landed_df)
