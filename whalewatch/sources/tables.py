"""Write Parquet tables idempotently and load directories of tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.concurrency import map_concurrently
from whalewatch.operators.relational import union_by_name
from whalewatch.sizing import is_small
from whalewatch.storage import count_glob_matches, list_entry_names

_log = logging.getLogger(__name__)

_WRITER_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"

# Spark error conditions raised when a path contains no Parquet data.
_UNREADABLE_TABLE_ERRORS = ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


def check_safe_to_overwrite(
    spark: SparkSession, path: str, output_glob: str = _WRITER_OUTPUT_GLOB
) -> None:
    """Raise `FileExistsError` if `path` contains entries that do not match `output_glob`.

    Overwriting a table clears its directory, so a mistyped path could delete unrelated files.
    """
    if count_glob_matches(spark, path, "*") > count_glob_matches(
        spark, path, output_glob
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier result")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output at `path`, and read it back."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by `partition_column` into balanced tasks, sorted for `overwrite_partitions`.

    A small partition is written as one file, while a large one is split across many tasks.
    """
    if is_small(df):
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    else:
        repartitioned_df = df.hint("rebalance", partition_column)
    return repartitioned_df.sortWithinPartitions(partition_column, "client_id")


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write `df` with dynamic partition overwrite. Partitions absent from `df` are preserved."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**(options or {})).partitionBy(partition_column).parquet(path)


def load_tables(
    spark: SparkSession, directory: str
) -> tuple[dict[str, DataFrame], list[str]]:
    """Return the tables in `directory`, keyed by file stem, and the names of unreadable entries."""

    def try_read_table(entry: str) -> DataFrame | None:
        try:
            return spark.read.option("mergeSchema", True).parquet(
                f"{directory}/{entry}"
            )
        except (Py4JJavaError, PySparkException) as error:
            if not any(
                condition in str(error) for condition in _UNREADABLE_TABLE_ERRORS
            ):
                raise
            _log.warning(
                "skipping %s in %s: it is not a readable table", entry, directory
            )
            return None

    entries = [
        name
        for name in list_entry_names(spark, directory)
        if not name.startswith(("_", "."))
    ]
    dfs_by_entry = dict(zip(entries, map_concurrently(spark, try_read_table, entries)))
    tables = {
        PurePosixPath(entry).stem: df
        for entry, df in dfs_by_entry.items()
        if df is not None
    }
    return tables, [entry for entry, df in dfs_by_entry.items() if df is None]


def union_tables(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """Union all tables, recording each row's source table in `name_column`."""
    return union_by_name(
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    )
