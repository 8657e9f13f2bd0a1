"""Incrementally ingest JSON Lines files from a landing directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from whalewatch.sources.file_names import (
    awkward_files,
    copy_to_plain_names,
    literal_path,
)
from whalewatch.sources.json_lines import (
    LINE_OPTIONS,
    SUFFIX,
    as_lines,
    compacted,
    screen_files,
    typed_rows,
)
from whalewatch.sources.schemas import as_ddl
from whalewatch.streaming.upserts import (
    BatchPartitionedTable,
    Trigger,
    start_foreach_batch_query,
)


@dataclass(frozen=True)
class ExportIngest:
    """Appends the rows of each `.json` file exactly once, and records the rejected files."""

    target: str
    types: Mapping[str, str]

    def start(
        self, spark: SparkSession, landing_dir: str, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Start streaming from `landing_dir`. Files must appear atomically, e.g. through a rename.

        Files with names that Spark does not support are copied to a staging directory, which is
        also monitored. The copy runs at startup and after every micro-batch.
        """
        staging_dir = f"{self.target}/renamed"

        def stage_files_with_unsupported_names() -> None:
            copy_to_plain_names(
                spark, awkward_files(spark, landing_dir, SUFFIX), staging_dir
            )

        def process_batch(lines_df: DataFrame, batch_id: int) -> None:
            self.apply(lines_df, batch_id)
            stage_files_with_unsupported_names()

        stage_files_with_unsupported_names()
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = spark.readStream.options(**LINE_OPTIONS, maxFileAge="36500d")
        landing_df, staging_df = (
            reader.text(path)
            for path in (landing_dir, f"{literal_path(staging_dir)}/*/*")
        )
        lines_df = as_lines(landing_df).union(as_lines(staging_df))
        return start_foreach_batch_query(
            lines_df, process_batch, f"{self.target}/checkpoint", trigger
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Validate and write one micro-batch, which must contain only complete files."""
        accepted_df, rejected_df = screen_files(compacted(lines_df))
        self._rejected.write(rejected_df, batch_id)
        self._rows.write(typed_rows(accepted_df, self.types), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows ingested so far."""
        return self._rows.read(spark).drop("batch_id")

    def rejected_files(self, spark: SparkSession) -> DataFrame:
        """Return the `file_path` and `bad_lines` of all files rejected so far."""
        return self._rejected.read(spark).drop("batch_id")

    @property
    def _rows(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            f"{self.target}/rows", as_ddl({"file_path": "string", **self.types})
        )

    @property
    def _rejected(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            f"{self.target}/rejected_files", "file_path string, bad_lines bigint"
        )
