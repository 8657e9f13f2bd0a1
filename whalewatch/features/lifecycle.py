"""Aggregates over lookback windows `[cutoff - length, cutoff]` with per-client cutoffs.

Events are joined to anchors once, regardless of the number of horizons and windows. Every window
boundary is a whole number of *ticks* (usually days) from an anchor, so events at the same grid
position form a pane and are pre-aggregated before the fan-out to windows. Position `2n` is exactly
`n` ticks after the anchor and `2n + 1` is the open interval that follows, which keeps both window
bounds inclusive.

Windows with the same cutoff are nested, so each pane is assigned only to the narrowest window that
contains it, and wider windows are computed as cumulative sums. A window with no additional panes
reuses the cell of the next narrower window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.features.cells import lookup_name, explode_segments, get_segment_columns
from whalewatch.features.measures import get_partial_columns, sum_partials
from whalewatch.functions.literals import literal_rows
from whalewatch.functions.numbers import bucket_index, floor_div
from whalewatch.functions.times import micros, snap_to_hour_grid
from whalewatch.operators.anchors import Horizon, get_hourly_anchor_range
from whalewatch.operators.skew import preaggregate_hot_keys, join_lookup
from whalewatch.sizing import fan_out_partitions


class CutoffWindows:
    """Named lookback windows that end at each horizon's cutoff."""

    def __init__(
        self, horizons: Sequence[Horizon], lengths: Mapping[str, timedelta]
    ) -> None:
        if not horizons or not lengths or min(lengths.values()) < timedelta():
            raise ValueError(
                "at least one horizon and one window are needed, and none negative"
            )
        self.horizons = list(horizons)
        self.names = list(lengths)
        self._lengths = list(lengths.values())
        self._anchors = sorted({horizon.anchor for horizon in horizons})
        self.pane_columns = [f"_from_{anchor}" for anchor in self._anchors]
        offsets = [horizon.offset for horizon in horizons]
        self._tick = math.gcd(*map(micros, offsets + self._lengths)) or 1
        self._by_length = sorted(range(len(lengths)), key=self._lengths.__getitem__)
        # For each window: its index, then the indices of wider windows in ascending length order.
        self._outwards = [
            self._by_length[self._by_length.index(i) :] for i in range(len(lengths))
        ]

    def locate(
        self, df: DataFrame, anchors_df: DataFrame, are_events: bool = False
    ) -> DataFrame:
        """Add `pane_columns` and keep the rows whose `event_time` may fall in a window.

        If `are_events` is set and the join requires a shuffle, rows may be pre-aggregated.
        """
        preaggregate = partial(self._hourly_sums, df) if are_events else None
        lookup_df = anchors_df.select("client_id", *self._anchors)
        return (
            join_lookup(df, lookup_df, ["client_id"], condense=preaggregate)
            .withColumns(
                dict(zip(self.pane_columns, map(self._position, self._anchors)))
            )
            .filter(F.coalesce(*self.pane_columns).isNotNull())
        )

    def fan_out(self, panes_df: DataFrame) -> DataFrame:
        """Explode each pane into one row per `horizon_no` and `window_no` that contains it."""
        window_bounds = literal_rows(
            [
                (
                    horizon_no,
                    window_no,
                    self._anchors.index(horizon.anchor),
                    2 * micros(horizon.offset - length) // self._tick,
                    2 * micros(horizon.offset) // self._tick,
                )
                for horizon_no, horizon in enumerate(self.horizons)
                for window_no, length in enumerate(self._lengths)
            ],
            horizon_no="int",
            window_no="int",
            _anchor="int",
            _first="bigint",
            _last="bigint",
        )
        candidates_df = panes_df.select("*", F.inline(window_bounds))
        return candidates_df.filter(f"{self._own_position()} BETWEEN _first AND _last")

    def sum_outwards(self, panes_df: DataFrame) -> DataFrame:
        """Compute cells as cumulative sums of panes, from the narrowest window to the widest.

        The output is run-length encoded: only windows that add panes get a row, and each row
        covers `repeats` windows, namely its `window_no` and the next wider ones.
        """
        keys = ["client_id", "horizon_no", "segment"]
        buckets_df = sum_partials(self._in_rings(panes_df), *keys, "_ring")
        window_spec = Window.partitionBy(*keys).orderBy("_ring")
        cumulative_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_bucket = F.lead("_ring", 1, len(self.names)).over(window_spec)
        return buckets_df.select(
            *keys,
            F.lit(self._by_length)[F.col("_ring")].alias("window_no"),
            (next_bucket - F.col("_ring")).alias("repeats"),
            *(
                F.sum(name).over(cumulative_spec).alias(name)
                for name in get_partial_columns(buckets_df)
            ),
        )

    def repeat_cells(self, distinct_df: DataFrame) -> DataFrame:
        """Expand the output of `aggregate_distinct_cells` to one row per window."""
        window_numbers = F.slice(
            F.lit(self._outwards)[F.col("window_no")], 1, "repeats"
        )
        return distinct_df.withColumn("window_no", F.explode(window_numbers)).drop(
            "repeats"
        )

    def repeat_packed(self, packed_df: DataFrame, segment_count: int) -> DataFrame:
        """Expand a `cells` map of (`repeats`, `payload`) structs to one payload per window."""
        cell_numbers = literal_rows(
            (
                (
                    [
                        segment * len(self.names) + window_no
                        for window_no in window_numbers
                    ],
                )
                for segment in range(segment_count)
                for window_numbers in self._outwards
            ),
            outwards="array<int>",
        )["outwards"]
        keys = F.transform(
            F.map_entries("cells"),
            lambda cell: F.slice(cell_numbers[cell.key], 1, cell.value.repeats),
        )
        values = F.transform(
            F.map_values("cells"),
            lambda cell: F.array_repeat(cell.payload, cell.repeats),
        )
        return packed_df.withColumn(
            "cells", F.map_from_arrays(F.flatten(keys), F.flatten(values))
        )

    def name_horizons(self, df: DataFrame) -> DataFrame:
        """Replace the `horizon_no` index with the `horizon` name."""
        names = lookup_name((horizon.name for horizon in self.horizons), "horizon_no")
        return df.withColumn("horizon_no", names).withColumnRenamed(
            "horizon_no", "horizon"
        )

    def _in_rings(self, panes_df: DataFrame) -> DataFrame:
        """Explode panes by `horizon_no` and bucket them by the narrowest containing window.

        The bucket index `_ring` is the number of windows too short to contain the pane.
        """
        cutoffs = literal_rows(
            [
                (
                    i,
                    self._anchors.index(horizon.anchor),
                    2 * micros(horizon.offset) // self._tick,
                )
                for i, horizon in enumerate(self.horizons)
            ],
            horizon_no="int",
            _anchor="int",
            _last="bigint",
        )
        lookbacks = sorted(2 * micros(length) // self._tick for length in self._lengths)
        return (
            panes_df.select("*", F.inline(cutoffs))
            .withColumn("_before", F.expr(f"_last - {self._own_position()}"))
            .filter(F.col("_before").between(0, lookbacks[-1]))
            .withColumn("_ring", bucket_index("_before", lookbacks))
        )

    def _own_position(self) -> str:
        """Return SQL for a pane's position relative to the anchor indexed by `_anchor`."""
        cases = " ".join(
            f"WHEN {i} THEN {name}" for i, name in enumerate(self.pane_columns)
        )
        return f"CASE _anchor {cases} END"

    def _hourly_sums(
        self, events_df: DataFrame, anchors_df: DataFrame
    ) -> DataFrame | None:
        """Filter events to the time range of all windows and pre-aggregate hot clients by hour.

        This bounds the number of rows per hot client and year. Returns None unless all window
        boundaries are hour-aligned.
        """
        anchor_range = (
            None
            if self._tick % micros(timedelta(hours=1))
            else get_hourly_anchor_range(anchors_df)
        )
        if anchor_range is None:
            return None
        offsets = [horizon.offset for horizon in self.horizons]
        min_offset = micros(min(offsets) - max(self._lengths))
        max_offset = micros(max(offsets))
        bounds = (anchor_range[0] + min_offset, anchor_range[1] + max_offset)
        in_range = F.col("event_time").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )
        hour = snap_to_hour_grid("event_time").alias("event_time")
        keys = ["client_id", *get_segment_columns(events_df), hour]
        return preaggregate_hot_keys(
            events_df.filter(in_range),
            ["client_id"],
            lambda df: sum_partials(df, *keys),
        )

    def _position(self, anchor: str) -> Column:
        """Return an event's grid position relative to `anchor`, or null if out of window range."""
        offsets = [
            horizon.offset for horizon in self.horizons if horizon.anchor == anchor
        ]
        elapsed = F.unix_micros("event_time") - F.unix_micros(anchor)
        in_range = elapsed.between(
            micros(min(offsets) - max(self._lengths)), micros(max(offsets))
        )
        return F.when(
            in_range, floor_div(elapsed, self._tick) - floor_div(-elapsed, self._tick)
        )


def aggregate_lifecycle_cells(
    events_df: DataFrame, anchors_df: DataFrame, windows: CutoffWindows
) -> DataFrame:
    """Aggregate events into cells for each client in `anchors_df` and each `horizon`."""
    return windows.repeat_cells(
        aggregate_distinct_cells(events_df, anchors_df, windows)
    )


def aggregate_distinct_cells(
    events_df: DataFrame, anchors_df: DataFrame, windows: CutoffWindows
) -> DataFrame:
    """Aggregate events into cells, with one row per run of `repeats` windows with the same events."""
    located_df = windows.locate(events_df, anchors_df, are_events=True)
    panes_df = sum_partials(
        located_df, "client_id", *get_segment_columns(events_df), *windows.pane_columns
    )
    partitioned_df = panes_df.repartition(fan_out_partitions(events_df), "client_id")
    cells_df = windows.sum_outwards(
        explode_segments(partitioned_df.sortWithinPartitions("client_id"))
    )
    return windows.name_horizons(cells_df)
