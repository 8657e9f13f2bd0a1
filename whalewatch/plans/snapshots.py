"""Incrementally refresh stored lookback snapshots to handle late-arriving data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.features.calendar import (
    SnapshotWindows,
    aggregate_calendar_cells,
    find_affected_snapshots,
)
from whalewatch.features.cells import (
    build_activity_events,
    label_source_cells,
    with_event_time,
)
from whalewatch.features.measures import ActivitySource
from whalewatch.functions.times import utc_date
from whalewatch.sources.schemas import as_ddl
from whalewatch.sources.tables import repartition_for_write, overwrite_partitions


@dataclass(frozen=True)
class SnapshotTable:
    """Window aggregates for one resolved source, stored at `path` and partitioned by snapshot date.

    The `written_by` column holds the number of the run that last wrote each row's snapshot.
    """

    path: str
    source: ActivitySource
    windows: SnapshotWindows

    def build(self, source_df: DataFrame, run_no: int) -> None:
        """Compute and write all snapshots."""
        self._store(source_df, self.windows, run_no)

    def refresh(
        self, source_df: DataFrame, new_rows_df: DataFrame, run_no: int
    ) -> None:
        """Recompute only the snapshots affected by `new_rows_df`, using the full `source_df`.

        Other partitions are not rewritten, and the refresh is idempotent.
        """
        affected_dates = find_affected_snapshots(
            with_event_time(new_rows_df, self.source), self.windows
        )
        if affected_dates:
            self._store(source_df, self.windows.at(affected_dates), run_no)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with an explicit schema, since it has no files if there was no activity."""
        key_types = {
            "client_id": "bigint",
            "as_of": "timestamp",
            "window_name": "string",
        }
        if self.source.slice_flags:
            key_types["slice_name"] = "string"
        column_types = {
            **key_types,
            **self.source.result_types(),
            "written_by": "int",
            "snapshot_date": "date",
        }
        return spark.read.schema(as_ddl(column_types)).parquet(self.path)

    def _store(
        self, source_df: DataFrame, windows: SnapshotWindows, run_no: int
    ) -> None:
        cells_df = aggregate_calendar_cells(
            build_activity_events({self.source.table: source_df}, [self.source]),
            windows,
        )
        aggregates_df = label_source_cells(
            cells_df, ["client_id", "as_of"], self.source, windows.names
        )
        snapshots_df = aggregates_df.withColumns(
            {"written_by": F.lit(run_no), "snapshot_date": utc_date("as_of")}
        )
        partitioned_df = repartition_for_write(snapshots_df, "snapshot_date")
        overwrite_partitions(partitioned_df, self.path, "snapshot_date")
