"""Make this package importable inside Spark tasks."""

from __future__ import annotations

import gc
import io
import sys
import threading
import weakref
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from whalewatch.storage import new_scratch_dir, write_file_atomic

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per SparkContext."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            archive_path = f"{new_scratch_dir(spark, 'whalewatch')}.zip"
            write_file_atomic(spark, archive_path, _build_package_archive())
            spark.sparkContext.addPyFile(archive_path)
            _shipped_contexts.add(spark.sparkContext)


def freeze_imports_for_gc() -> None:
    """Exclude the Python worker's imported modules from garbage collection.

    Call this in short tasks: workers run GC after every task, and traversing NumPy, Arrow and
    pandas objects can take longer than the task itself.
    """
    _freeze_gc(len(sys.modules))


@cache
def _freeze_gc(module_count: int) -> None:
    gc.collect()
    gc.freeze()


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
