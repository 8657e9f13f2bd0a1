"""Parquet tables that support exactly-once streaming appends and upserts.

Parquet files are immutable, and rewriting a table for every micro-batch does not scale. Each
micro-batch therefore writes only its own rows, to a directory named after its batch ID, which is
overwritten if the batch is replayed. Only one stream may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from whalewatch.storage import (
    list_entry_names,
    exists,
    materialize,
    read_json,
    write_json_atomic,
)

Trigger = Mapping[str, Any]

# Partition width for time-partitioned tables. It must not change once a table has been created.
LEDGER_RETENTION_PERIOD = timedelta(weeks=13)

_BATCH_PREFIX = "batch_id="
_PARTITION_PREFIX = "part="
_INDEX_FILE = "_index.json"


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` for each micro-batch.

    By default, the query processes all available data and stops; a restart with the same
    `checkpoint_dir` resumes from there. Pass a trigger such as `{"processingTime": "1 minute"}` to
    keep it running.
    """
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


@dataclass(frozen=True)
class BatchPartitionedTable:
    """An append-only table with one partition per micro-batch, including empty batches."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any previous attempt at the same batch."""
        df.write.mode("overwrite").parquet(_get_batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all committed batches, with their `batch_id`."""
        num_committed = _count_committed_batches(spark, self.path, "_SUCCESS")
        reader = spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(*([self.path] if num_committed else [])).filter(
            F.col("batch_id") < num_committed
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: its latest version, or their sum if `adds_up`.

    `keys` and `values` are DDL schema strings. Rows are partitioned by `part`, a low-cardinality
    integer expression derived from the key. A batch writes only the partitions it touches, and
    compacts any of those that have reached `max_versions`. Each batch's index maps partitions to the
    batches that make them up, so reads never list or open other data. Cleanup of directories that
    no index references is left to the storage retention policy.
    """

    path: str
    keys: str
    values: str
    part: Column
    adds_up: bool = False
    max_versions: int = 20

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(
            self.versions(
                spark, _count_committed_batches(spark, self.path, _INDEX_FILE)
            )
        )

    def look_up(self, keys_df: DataFrame, before_batch: int) -> DataFrame:
        """Return the rows for the keys in `keys_df` as they were before batch `before_batch`.

        `keys_df` is evaluated twice. Reading only earlier batches keeps batch replays idempotent.
        """
        versions_df = self.versions(
            keys_df.sparkSession, before_batch, self._parts_of(keys_df)
        )
        return self._merged(
            versions_df.join(keys_df, _get_field_names(self.keys), "left_semi")
        )

    def versions(
        self,
        spark: SparkSession,
        before_batch: int,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Return unmerged rows and their `batch_id` before a batch, for some or all partitions."""
        partition_paths = [
            f"{_get_batch_path(self.path, batch_id)}/{_PARTITION_PREFIX}{partition}"
            for partition, batch_ids in self._index(spark, before_batch).items()
            if partitions is None or partition in partitions
            for batch_id in batch_ids
        ]
        reader = spark.read.schema(
            f"{self.keys}, {self.values}, batch_id bigint, part bigint"
        )
        if partition_paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*partition_paths).drop("part")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert `updates_df`, which must have one row per key. Must be called for every batch."""
        spark = updates_df.sparkSession
        batch_path = _get_batch_path(self.path, batch_id)
        index = self._index(spark, batch_id)
        output_df = updates_df.select(
            *_get_field_names(self.keys), *_get_field_names(self.values)
        )
        partitions_to_compact = {
            partition
            for partition, batch_ids in index.items()
            if len(batch_ids) >= self.max_versions
        }
        if partitions_to_compact:
            output_df = materialize(output_df)
            partitions_to_compact &= self._parts_of(output_df)
            previous_versions_df = self.versions(spark, batch_id, partitions_to_compact)
            output_df = self._merged(
                output_df.withColumn("batch_id", F.lit(batch_id)).unionByName(
                    previous_versions_df
                )
            )
        partitioned_df = output_df.withColumn("part", self.part).hint(
            "rebalance", "part"
        )
        partitioned_df.write.mode("overwrite").partitionBy("part").parquet(batch_path)
        for name in list_entry_names(spark, batch_path, folders_only=True):
            partition = int(name.removeprefix(_PARTITION_PREFIX))
            index[partition] = (
                [batch_id]
                if partition in partitions_to_compact
                else [*index.get(partition, ()), batch_id]
            )
        write_json_atomic(spark, f"{batch_path}/{_INDEX_FILE}", list(index.items()))

    def _index(self, spark: SparkSession, before_batch: int) -> dict[int, list[int]]:
        if not before_batch:
            return {}
        return dict(
            read_json(
                spark, f"{_get_batch_path(self.path, before_batch - 1)}/{_INDEX_FILE}"
            )
        )

    def _parts_of(self, df: DataFrame) -> set[int]:
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        agg_exprs = (
            (F.sum(name) if self.adds_up else F.max_by(name, "batch_id")).alias(name)
            for name in _get_field_names(self.values)
        )
        return versions_df.groupBy(*_get_field_names(self.keys)).agg(*agg_exprs)


def _get_field_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def _get_batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{_BATCH_PREFIX}{batch_id}"


def _count_committed_batches(spark: SparkSession, path: str, commit_marker: str) -> int:
    """Return the number of committed batches. The latest batch may still be in progress."""
    batch_dirs = [
        name for name in list_entry_names(spark, path) if name.startswith(_BATCH_PREFIX)
    ]
    latest_batch_id = max(
        (int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs), default=0
    )
    return (
        latest_batch_id + 1
        if exists(spark, f"{_get_batch_path(path, latest_batch_id)}/{commit_marker}")
        else latest_batch_id
    )
