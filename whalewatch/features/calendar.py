"""Aggregates over time windows defined relative to calendar snapshots.

The boundaries of all windows at all snapshots split time into *panes*, and events in one pane
belong to the same windows. Events are therefore pre-aggregated per pane before the first shuffle,
and only those partial sums fan out to windows. The standard seven windows at weekly snapshots give
six panes per week, which bounds the rows shuffled for even the most active client. Each table is
scanned once, regardless of the number of snapshots and windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.features.cells import join_cells, explode_segments, get_segment_columns
from whalewatch.features.measures import sum_partials
from whalewatch.functions.literals import literal_rows
from whalewatch.functions.times import in_range, micros, period_number, utc
from whalewatch.sizing import fan_out_partitions

WindowBounds = tuple[timedelta, timedelta]

CELL_KEYS = ("client_id", "as_of", "segment", "window_no")


def lookback_windows(lengths: Mapping[str, timedelta]) -> dict[str, WindowBounds]:
    """Return the bounds of the window `[as_of - length, as_of)` for each named length."""
    return {name: (-length, timedelta()) for name, length in lengths.items()}


def lookahead_windows(lengths: Mapping[str, timedelta]) -> dict[str, WindowBounds]:
    """Return the bounds of the window `[as_of, as_of + length)` for each named length."""
    return {name: (timedelta(), length) for name, length in lengths.items()}


class SnapshotWindows:
    """Named windows `[as_of + start, as_of + end)` evaluated at each of the given snapshot dates."""

    def __init__(
        self, dates: Iterable[str | date | datetime], bounds: Mapping[str, WindowBounds]
    ) -> None:
        self.dates = sorted({utc(as_of) for as_of in dates})
        self.spans = dict(bounds)
        self.names = list(bounds)
        if (
            not self.dates
            or not bounds
            or any(start >= end for start, end in bounds.values())
        ):
            raise ValueError(
                "at least one date and one window of positive length are needed"
            )
        if any(as_of.time() != self.dates[0].time() for as_of in self.dates):
            raise ValueError("snapshots must lie whole days apart")
        self._earliest = self.dates[0] + min(start for start, _ in bounds.values())
        self._latest = self.dates[-1] + max(end for _, end in bounds.values())
        self._offsets = [(micros(start), micros(end)) for start, end in bounds.values()]
        self._instants = [micros(as_of) for as_of in self.dates]
        # Treat irregular dates as a subset of the coarsest regular grid that contains them all.
        offsets_from_first = (instant - self._instants[0] for instant in self._instants)
        self._step = math.gcd(*offsets_from_first) or micros(
            self._latest - self._earliest
        )

    def at(self, dates: Iterable[str | date | datetime]) -> SnapshotWindows:
        """Return a copy with the same windows and the given snapshot dates."""
        return SnapshotWindows(dates, self.spans)

    def only(self, *names: str) -> SnapshotWindows:
        """Return a copy with only the named windows and the same snapshot dates."""
        return SnapshotWindows(self.dates, {name: self.spans[name] for name in names})

    def covers(self, column: str) -> Column:
        """Return a predicate for timestamps between the earliest window start and the latest end."""
        return in_range(column, self._earliest, self._latest)

    def covers_pane(self, period: timedelta) -> Column:
        """Return `covers` for panes partitioned by `period` number, enabling partition pruning."""
        first = F.lit(micros(self._earliest))
        last = F.lit(micros(self._latest) - 1)
        period_bounds = (period_number(bound, period) for bound in (first, last))
        return F.col("period").between(*period_bounds) & F.col("pane").between(
            first, last
        )

    def pane(self, column: str) -> Column:
        """Return a timestamp's pane start in microseconds: the last window boundary at or before it."""
        boundaries = (
            self._instants[0] + offset for bounds in self._offsets for offset in bounds
        )
        phases = {boundary % self._step for boundary in boundaries}
        time_micros = F.unix_micros(column)
        boundary_distances = [
            F.pmod(time_micros - phase, self._step) for phase in sorted(phases)
        ]
        return (time_micros - F.least(*boundary_distances, F.lit(self._step))).alias(
            "pane"
        )

    def fan_out(self, panes: DataFrame) -> DataFrame:
        """Explode each `pane` into one row per `as_of` and `window_no` whose window contains it."""
        first = self._instants[0]
        last = self._instants[-1]
        step = self._step
        window_bounds = literal_rows(
            [(window_no, *bounds) for window_no, bounds in enumerate(self._offsets)],
            window_no="int",
            _start="bigint",
            _end="bigint",
        )
        next_grid_point = (
            f"pane - _end + {step}L - pmod(pane - _end - ({first}L), {step}L)"
        )
        exploded_df = (
            panes.select("*", F.inline(window_bounds))
            .selectExpr(
                "*",
                f"greatest({next_grid_point}, {first}L) AS _from",
                f"least(pane - _start, {last}L) AS _to",
            )
            .filter("_from <= _to")
            .selectExpr("*", f"explode(sequence(_from, _to, {step}L)) AS _instant")
        )
        if len(self._instants) != (last - first) // step + 1:
            exploded_df = exploded_df.filter(
                f"_instant IN ({', '.join(f'{instant}L' for instant in self._instants)})"
            )
        passthrough_columns = [name for name in panes.columns if name != "pane"]
        return exploded_df.select(
            *passthrough_columns,
            F.timestamp_micros("_instant").alias("as_of"),
            "window_no",
        )

    def at_each_date(
        self,
        clients: DataFrame,
        packed_cells: DataFrame,
        date_groups: int = 1,
        client_groups: int = 1,
    ) -> DataFrame:
        """Return each `clients` row at every snapshot, with `as_of` and its `cells` from `packed_cells`.

        Most clients are inactive at most snapshots, so rows are exploded only after the last shuffle,
        from a per-client map with at most one entry per snapshot. For a writer that creates one file per
        task and date, the data can first be split into `date_groups * client_groups` partitions.
        """
        histories = packed_cells.groupBy("client_id").agg(
            F.expr("map_from_entries(collect_list((as_of, cells))) AS cells")
        )
        joined_df = join_cells(clients, histories)
        dates_expr = self._date_array
        if date_groups * client_groups > 1:
            group_size = math.ceil(len(self.dates) / date_groups)
            num_groups = math.ceil(len(self.dates) / group_size)
            dates_expr = (
                f"slice({self._date_array}, _group * {group_size} + 1, {group_size})"
            )
            is_in_group = f"(array_position({self._date_array}, day) - 1) div {group_size} = _group"
            partition_id = f"int(_group * {client_groups} + pmod(xxhash64(client_id), {client_groups}))"
            joined_df = (
                joined_df.selectExpr(
                    "*", f"explode(sequence(0, {num_groups - 1})) AS _group"
                )
                .withColumn(
                    "cells", F.expr(f"map_filter(cells, (day, _) -> {is_in_group})")
                )
                .repartitionById(num_groups * client_groups, F.expr(partition_id))
            )
        profile_columns = clients.drop("client_id").columns
        return joined_df.selectExpr("*", f"explode({dates_expr}) AS as_of").select(
            "client_id", "as_of", *profile_columns, F.expr("cells[as_of] AS cells")
        )

    @property
    def _date_array(self) -> str:
        return f"array({', '.join(f'timestamp_micros({instant}L)' for instant in self._instants)})"


def aggregate_calendar_panes(events: DataFrame, windows: SnapshotWindows) -> DataFrame:
    """Sum the events within the windows' overall time range by client, segment columns and `pane`."""
    events_in_range = events.filter(windows.covers("event_time"))
    return sum_partials(
        events_in_range,
        "client_id",
        *get_segment_columns(events),
        windows.pane("event_time"),
    )


def assign_panes_to_windows(
    panes: DataFrame,
    windows: SnapshotWindows,
    clients: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode `aggregate_calendar_panes` output to one row per pane and cell, optionally for `clients` only.

    Rows are partitioned by client into `num_partitions`, which by default is derived from the input size.
    """
    num_partitions = num_partitions or fan_out_partitions(panes)
    # Partition by client so that no downstream step needs another shuffle.
    panes = panes.repartition(num_partitions, "client_id")
    if clients is not None:
        # Avoid a semi-join: Spark would push it below the repartition and shuffle the panes twice.
        client_ids = (
            clients.select("client_id")
            .repartition(num_partitions, "client_id")
            .distinct()
        )
        panes = panes.join(client_ids.hint("merge"), "client_id")
    # Sort by client so that the cells being aggregated stay in the CPU cache.
    return windows.fan_out(explode_segments(panes.sortWithinPartitions("client_id")))


def aggregate_calendar_cells(events: DataFrame, windows: SnapshotWindows) -> DataFrame:
    """Aggregate `events` into one cell per client, `as_of`, segment and window."""
    return sum_partials(
        assign_panes_to_windows(aggregate_calendar_panes(events, windows), windows),
        *CELL_KEYS,
    )


def aggregate_trailing_cells(
    events: DataFrame, now: datetime, lengths: Mapping[str, timedelta]
) -> DataFrame:
    """Aggregate `events` into per-client cells for open-ended windows that start at `now - length`."""
    max_event_time = utc(now) - timedelta(microseconds=1)
    clamped_events = events.withColumn(
        "event_time", F.least("event_time", F.lit(max_event_time))
    )
    return aggregate_calendar_cells(
        clamped_events, SnapshotWindows([now], lookback_windows(lengths))
    ).drop("as_of")


def find_affected_snapshots(
    events: DataFrame, windows: SnapshotWindows
) -> list[datetime]:
    """Return the snapshot dates with a window that contains any `event_time` in `events`."""
    panes = (
        events.filter(windows.covers("event_time"))
        .select(windows.pane("event_time"))
        .distinct()
    )
    snapshot_rows = (
        windows.fan_out(panes).select(F.unix_micros("as_of")).distinct().collect()
    )
    affected_instants = {instant for (instant,) in snapshot_rows}
    return [as_of for as_of in windows.dates if micros(as_of) in affected_instants]
