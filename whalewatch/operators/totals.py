"""Client deposit aggregations: lifetime, pre-cutoff and per-period totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.money import cents, cents_to_euros, sum_cents
from whalewatch.functions.times import (
    TIME_SCALES,
    snap_to_hour_grid,
    period_label,
    explode_periods,
    utc_month,
)
from whalewatch.operators.anchors import ANCHORS, Horizon, get_hourly_anchor_range
from whalewatch.operators.skew import preaggregate_hot_keys, join_lookup


def aggregate_client_totals(finance_df: DataFrame) -> DataFrame:
    """Compute lifetime `deposit_cents`, `withdrawal_cents` and `deposit_count` per client.

    `finance_df` may be a streaming DataFrame.
    """
    return (
        finance_df.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            sum_cents("deposit_eur").alias("deposit_cents"),
            sum_cents("withdrawal_eur").alias("withdrawal_cents"),
            F.count("deposit_eur").alias("deposit_count"),
        )
    )


def aggregate_client_deposits(finance_df: DataFrame) -> DataFrame:
    """Compute lifetime `deposit_cents` per client, including rows with a null timestamp."""
    return (
        finance_df.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(sum_cents("deposit_eur").alias("deposit_cents"))
    )


def aggregate_cutoff_deposits(
    finance_df: DataFrame, anchors_df: DataFrame, horizons: Sequence[Horizon]
) -> DataFrame:
    """Compute lifetime `deposit_cents` per client and a `cutoffs` array with one struct per horizon.

    Each struct contains `horizon`, `cutoff` and `before_cents`, the sum of deposits strictly before
    the cutoff (null if no row precedes it). All horizons share one join and one aggregation.
    """
    deposits_df = finance_df.select(
        "client_id",
        "timestamp_hour",
        F.zeroifnull(cents("deposit_eur")).alias("amount"),
    )
    cutoff_structs = [
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            horizon.cutoff().alias("cutoff"),
            F.sum(
                F.when(F.col("timestamp_hour") < horizon.cutoff(), F.col("amount"))
            ).alias("before_cents"),
        )
        for horizon in horizons
    ]

    def sum_by_hour(df: DataFrame) -> DataFrame:
        hour = snap_to_hour_grid("timestamp_hour").alias("timestamp_hour")
        return df.groupBy("client_id", hour).agg(F.sum("amount").alias("amount"))

    def preaggregate_deposits(anchors_df: DataFrame) -> DataFrame | None:
        if get_hourly_anchor_range(anchors_df) is None:
            return None
        return preaggregate_hot_keys(deposits_df, ["client_id"], sum_by_hour)

    return (
        join_lookup(
            deposits_df, anchors_df, ["client_id"], condense=preaggregate_deposits
        )
        .groupBy("client_id", *ANCHORS)
        .agg(
            F.sum("amount").alias("deposit_cents"),
            F.array(*cutoff_structs).alias("cutoffs"),
        )
        .drop(*ANCHORS)
    )


def explode_cutoffs(deposits_df: DataFrame) -> DataFrame:
    """Explode `cutoffs` from `aggregate_cutoff_deposits` into one row per client and horizon."""
    return deposits_df.select("*", F.inline("cutoffs")).drop("cutoffs")


def aggregate_monthly_deposits(finance_df: DataFrame) -> DataFrame:
    """Compute `total_deposit` for each UTC `year_month` with at least one finance row."""
    return (
        finance_df.filter("timestamp_hour IS NOT NULL")
        .groupBy(utc_month("timestamp_hour").alias("month"))
        .agg(cents_to_euros(sum_cents("deposit_eur")).alias("total_deposit"))
        .select(period_label("month", "YearMonth").alias("year_month"), "total_deposit")
    )


def aggregate_period_amounts(
    finance_df: DataFrame,
    time_scales: Sequence[str] = TIME_SCALES,
    nulls_as_zero: bool = False,
) -> DataFrame:
    """Compute `deposit_amount` and `net_amount` per time scale, period and client active in it.

    The net amount is deposit minus withdrawal. Rows where either is null do not contribute to it,
    unless `nulls_as_zero` is set. Rows are aggregated by month once, then rolled up to each period.
    """
    deposit = cents("deposit_eur")
    withdrawal = cents("withdrawal_eur")
    if nulls_as_zero:
        deposit = F.zeroifnull(deposit)
        withdrawal = F.zeroifnull(withdrawal)
    return (
        finance_df.filter("client_id IS NOT NULL")
        .groupBy("client_id", utc_month("timestamp_hour").alias("month"))
        .agg(F.sum(deposit).alias("deposit"), F.sum(deposit - withdrawal).alias("net"))
        .select("*", explode_periods("month", time_scales))
        .filter("period_label IS NOT NULL")
        .groupBy("time_scale", "period_label", "client_id")
        .agg(
            cents_to_euros(F.zeroifnull(F.sum("deposit"))).alias("deposit_amount"),
            cents_to_euros(F.zeroifnull(F.sum("net"))).alias("net_amount"),
        )
    )
