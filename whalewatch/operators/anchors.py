"""Each client's first two finance events, and the prediction cutoffs measured from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.times import micros, add_duration
from whalewatch.operators.ordered import first_n_per_key, nulls_last
from whalewatch.operators.skew import join_lookup

ANCHORS = ("ftd", "std")


@dataclass(frozen=True)
class Horizon:
    """A prediction time, in weeks after the first (`ftd`) or second (`std`) finance event."""

    anchor: str
    weeks: int

    def __post_init__(self) -> None:
        if self.anchor not in ANCHORS:
            raise ValueError(
                f"unknown anchor {self.anchor!r}; choose from {', '.join(ANCHORS)}"
            )

    @classmethod
    def named(cls, name: str) -> Horizon:
        """Parse a horizon name such as `std_4w`."""
        anchor, _, weeks = name.partition("_")
        return cls(anchor, int(weeks.removesuffix("w")))

    @property
    def name(self) -> str:
        return f"{self.anchor}_{self.weeks}w"

    @property
    def offset(self) -> timedelta:
        return timedelta(weeks=self.weeks)

    def cutoff(self) -> Column:
        """Return the anchor column plus the offset, or null where the anchor is null."""
        return add_duration(self.anchor, self.offset)


def compute_client_anchors(finance: DataFrame) -> DataFrame:
    """Return each client's first (`ftd`) and second (`std`) non-null finance timestamps.

    All rows count, so filter `finance` first to anchor on deposits only. Rows are not
    deduplicated, so `std` equals `ftd` when two rows share the earliest timestamp.
    """
    events = finance.select("client_id", "timestamp_hour").filter(
        "client_id IS NOT NULL"
    )
    return (
        first_n_per_key(events, ["client_id"], nulls_last("timestamp_hour"), count=2)
        .groupBy("client_id")
        .agg(
            F.min("timestamp_hour").alias("ftd"),
            F.expr("max(if(row_no = 2, timestamp_hour, NULL))").alias("std"),
        )
    )


def get_hourly_anchor_range(anchors: DataFrame) -> tuple[int, int] | None:
    """Return the min and max anchor in epoch microseconds, or None unless all are hour-aligned."""
    timestamps = F.array(
        *(F.unix_micros(name) for name in ANCHORS if name in anchors.columns)
    )
    is_hour_aligned = F.col("at") % micros(timedelta(hours=1)) == 0
    exploded_df = anchors.select(F.explode(timestamps).alias("at"))
    first, last, is_hourly = exploded_df.agg(
        F.min("at"), F.max("at"), F.bool_and(is_hour_aligned)
    ).first()
    return (first, last) if is_hourly else None


def compute_horizon_cutoffs(
    anchors: DataFrame, horizons: Sequence[Horizon]
) -> DataFrame:
    """Explode `anchors` by horizon, replacing the anchor columns with `horizon` and `cutoff`."""
    cutoffs = [
        F.struct(F.lit(horizon.name).alias("horizon"), horizon.cutoff().alias("cutoff"))
        for horizon in horizons
    ]
    return anchors.select("*", F.inline(F.array(*cutoffs))).drop(*ANCHORS)


def with_anchors(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add each client's `ftd` and `std`, dropping rows whose client is not in `anchors`."""
    return join_lookup(df, anchors.select("client_id", *ANCHORS), ["client_id"])


def filter_to_cutoff_window(
    df: DataFrame, anchors: DataFrame, horizon: Horizon, lookback: timedelta
) -> DataFrame:
    """Keep each client's hourly rows in `[cutoff - lookback, cutoff]` and add the `cutoff`."""
    return (
        with_anchors(df, anchors)
        .select(*df.columns, horizon.cutoff().alias("cutoff"))
        .filter(
            F.col("timestamp_hour").between(
                add_duration("cutoff", -lookback), F.col("cutoff")
            )
        )
    )
