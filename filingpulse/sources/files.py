"""Listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_subfolders(spark: SparkSession, path: str) -> dict[str, int]:
    """Map subfolder names in ``path``, including hidden ones, to their modification times."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    folders = (status for status in fs.listStatus(hadoop_path) if status.isDirectory())
    return {
        status.getPath().getName(): status.getModificationTime() for status in folders
    }


def qualified_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so it resolves identically in any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line marker file to ``path``."""
    write_bytes(spark, path, f"{line}\n".encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the marker at ``path``, or an empty string if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""
