"""Maintain lookback features from an activity stream, updating past snapshots for late rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whalewatch.concurrency import run_concurrently
from whalewatch.features.calendar import (
    CELL_KEYS,
    SnapshotWindows,
    aggregate_calendar_panes,
    assign_panes_to_windows,
)
from whalewatch.features.cells import build_activity_events, label_source_cells
from whalewatch.features.measures import ActivitySource, get_partial_columns
from whalewatch.functions.times import micros, period_number
from whalewatch.storage import materialize
from whalewatch.streaming.upserts import (
    LEDGER_RETENTION_PERIOD,
    KeyedTable,
    Trigger,
    start_foreach_batch_query,
)


@dataclass(frozen=True)
class StreamingLookback:
    """Maintains a resolved source's aggregates per client, snapshot and window.

    Each micro-batch adds its partial aggregates per pane to a ledger, which is much smaller than
    the cells those panes fan out to. The affected cells are then recomputed from the ledger.
    Both tables are partitioned by `period`, so a late row only touches nearby partitions.
    """

    target: str
    source: ActivitySource
    windows: SnapshotWindows
    period: timedelta = LEDGER_RETENTION_PERIOD

    def start(
        self, activity_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Start the query on the source's stream; see `start_foreach_batch_query` for `trigger`."""
        events_df = build_activity_events(
            {self.source.table: activity_df}, [self.source]
        )
        return start_foreach_batch_query(
            events_df, self.apply, f"{self.target}/checkpoint", trigger
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of events to the pane ledger and upsert the affected cells."""
        new_panes_df = materialize(aggregate_calendar_panes(events_df, self.windows))
        panes_df = new_panes_df.withColumn("is_new", F.lit(True)).unionByName(
            self._stored_panes_near(new_panes_df, batch_id).withColumn(
                "is_new", F.lit(False)
            )
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in get_partial_columns(new_panes_df)
        )
        updated_cells_df = (
            assign_panes_to_windows(panes_df, self.windows)
            .groupBy(*CELL_KEYS)
            .agg(*sum_exprs, F.max("is_new").alias("is_new"))
            .filter("is_new")
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: self._panes.upsert(new_panes_df, batch_id),
            lambda: self._cells.upsert(updated_cells_df, batch_id),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current aggregates for every non-empty window."""
        cells_df = self._cells.read(spark)
        return label_source_cells(
            cells_df, ["client_id", "as_of"], self.source, self.windows.names
        )

    def _stored_panes_near(self, new_panes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored panes within the longest window of a new pane; no others share its cells."""
        max_window_micros = micros(
            max(end - start for start, end in self.windows.spans.values())
        )
        first_period, last_period = (
            period_number(F.col("pane") + sign * max_window_micros, self.period)
            for sign in (-1, 1)
        )
        period_rows = (
            new_panes_df.select(F.explode(F.sequence(first_period, last_period)))
            .distinct()
            .collect()
        )
        stored_panes_df = self._panes.versions(
            new_panes_df.sparkSession, batch_id, {period for (period,) in period_rows}
        )
        new_pane_keys_df = new_panes_df.selectExpr(
            "client_id AS touched", "pane AS touched_at"
        )
        join_condition = F.expr(
            f"client_id = touched AND abs(pane - touched_at) < {max_window_micros}L"
        )
        return stored_panes_df.join(new_pane_keys_df, join_condition, "left_semi").drop(
            "batch_id"
        )

    @property
    def _partials(self) -> str:
        measure_indices = range(len(self.source.measures))
        return ", ".join(f"total_{i} bigint, count_{i} bigint" for i in measure_indices)

    @property
    def _panes(self) -> KeyedTable:
        segment_schema = ", ".join(
            f"segment_{i} int" for i in range(len(self.source.slice_flags) or 1)
        )
        key_schema = f"client_id bigint, {segment_schema}, pane bigint"
        partition_expr = period_number(F.col("pane"), self.period)
        return KeyedTable(
            f"{self.target}/panes",
            key_schema,
            self._partials,
            partition_expr,
            adds_up=True,
        )

    @property
    def _cells(self) -> KeyedTable:
        key_schema = "client_id bigint, as_of timestamp, segment int, window_no int"
        partition_expr = period_number(F.unix_micros("as_of"), self.period)
        return KeyedTable(
            f"{self.target}/cells", key_schema, self._partials, partition_expr
        )
