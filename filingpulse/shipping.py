"""Distribute this package to executors so it only needs to be installed on the driver."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from filingpulse.session import new_scratch_folder
from filingpulse.sources import files

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to Python workers once per SparkContext.

    Skipped if the package was imported from an archive, because the workers already have it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = files.qualified_path(spark, f"{new_scratch_folder(spark)}.zip")
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_to.add(sc)
