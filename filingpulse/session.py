"""Spark session setup and helpers for scratch storage, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Allow adaptive query execution (AQE) to resize partitions for cached plans too.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(
    app_name: str = "filingpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults, preserving ``spark-submit`` SQL settings."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_settings(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but apply only settings that are not already set."""
    return session_settings(spark, _filter_unset_settings(spark, settings))


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune the session for listing many folders or reading many small files.

    By default, Spark starts a task per folder and per 32 files, so task overhead dominates.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return session_defaults(spark, settings)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    files on a single machine are lost with it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="filingpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/filingpulse-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. Lost partitions are recomputed.

    Uses ``DISK_ONLY`` because the data can be as large as the input, and sorts and joins in the
    block need the memory.
    """
    with session_defaults(rows.sparkSession, _ADAPTIVE_CACHING):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_bounded(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int
) -> Iterator[Any]:
    """Run up to ``at_once`` Spark actions concurrently and yield their results in order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = deque()
        for action in actions:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(futures) == at_once:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
