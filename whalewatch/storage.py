"""Shared scratch space, reliable checkpoints, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import atexit
import json
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder, which lasts as long as the
    process. A cluster must name one, because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(_CHECKPOINT_DIR_CONF, None)
            or checkpoint_dir
            or _get_local_temp_dir(spark)
        )
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="whalewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, target: str | None, purpose: str) -> str:
    """Return a job's output directory: `target` if set, or a new scratch path for a trial run."""
    output_dir = target or new_scratch_dir(spark, purpose)
    _log.info("storing %s at %s", purpose, output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet to the shared directory and read it back.

    As with `materialize`, the result survives executor loss. It is also compressed, has size
    statistics, and supports predicate pushdown and column pruning.
    """
    return _write_and_read(df, new_scratch_dir(df.sparkSession, purpose), partition_by)


class Workspace:
    """Stores the intermediate tables of a multi-step job; see `workspace`."""

    def __init__(self, directory: str) -> None:
        self._folder = directory

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write and read back `df` like `stored`. The result is valid until the workspace closes."""
        return _write_and_read(df, f"{self._folder}/{uuid.uuid4().hex}", partition_by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a temporary directory for intermediate tables and delete it on exit.

    Within the context, Spark cleans up each step's shuffle files as soon as the step finishes, so
    peak disk usage is that of the largest step rather than the sum of all steps.
    """
    file_system, workspace_path = resolve_hadoop_path(
        spark, new_scratch_dir(spark, "workspace")
    )
    file_system.mkdirs(workspace_path)
    try:
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield Workspace(workspace_path.toString())
    finally:
        file_system.delete(workspace_path, True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_and_read(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(
    spark: SparkSession, directory: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names directly under `directory`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if not folders_only or entry.isDirectory()
    )


def count_glob_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the entries directly under `directory` whose names match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return (
        len(file_system.listStatus(hadoop_path, glob_filter))
        if file_system.exists(hadoop_path)
        else 0
    )


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON document. The path must not already exist."""
    write_file_atomic(spark, path, json.dumps(content, indent=1).encode())


def write_file_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file. The path must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not store {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json_atomic`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
