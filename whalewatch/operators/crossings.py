"""Find when a client's cumulative deposits cross a threshold.

Finance rows are first aggregated per client and timestamp, with a map-side combine. With hourly
timestamps that leaves at most 8,784 rows per client per year, regardless of the raw row count.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.money import cents, sum_cents
from whalewatch.functions.times import micros, whole_days_between
from whalewatch.operators.cohorts import filter_to_cohort
from whalewatch.operators.labels import Threshold
from whalewatch.operators.ordered import with_running_aggregates, nulls_last

DAYS_PER_MONTH = 30


def aggregate_hourly_deposits(finance_df: DataFrame) -> DataFrame:
    """Compute `hour_cents` and the `rows` and `positive_deposits` counts per client and hour."""
    return (
        finance_df.filter("client_id IS NOT NULL AND timestamp_hour IS NOT NULL")
        .groupBy("client_id", "timestamp_hour")
        .agg(
            sum_cents("deposit_eur").alias("hour_cents"),
            F.count("*").alias("rows"),
            F.expr("count_if(deposit_eur > 0)").alias("positive_deposits"),
        )
    )


def with_hourly_running_totals(
    hourly_df: DataFrame, source_df: DataFrame, **aggregates: Mapping[str, str]
) -> DataFrame:
    """Apply `with_running_aggregates` per client in timestamp order.

    `hourly_df` has one row per client and timestamp of `source_df`. Only timestamps that are not
    hour-aligned can cause skew here, so only those are sampled for hot keys. They are sampled from
    `source_df`, which avoids the shuffle needed to compute `hourly_df`.
    """
    unaligned_df = source_df.filter(
        F.unix_micros("timestamp_hour") % micros(timedelta(hours=1)) != 0
    )
    return with_running_aggregates(
        hourly_df,
        ["client_id"],
        nulls_last("timestamp_hour"),
        probe=unaligned_df,
        **aggregates,
    )


def find_first_crossings(
    finance_df: DataFrame, threshold: Threshold, inclusive: bool = False
) -> DataFrame:
    """Find the first hour at the end of which each client's running total exceeds the threshold.

    Returns one row per client with a timestamped row. It contains the anchors `ftd` and `std`, and
    three columns that are null if there is no crossing: `crossed_at`, the running total at that
    hour (`crossing_cents`) and the number of positive deposits in earlier hours (`deposits_before`).
    With `inclusive`, a total equal to the threshold also counts. Later decreases are ignored.
    """
    running_sums = {
        "running_cents": "hour_cents",
        "running_rows": "rows",
        "running_deposits": "positive_deposits",
    }
    running_totals_df = with_hourly_running_totals(
        aggregate_hourly_deposits(finance_df), finance_df, sums=running_sums
    )
    meets_threshold = threshold.reached_by if inclusive else threshold.exceeded_by
    qualifying_hour = F.when(meets_threshold("running_cents"), F.col("timestamp_hour"))
    prior_deposit_count = F.col("running_deposits") - F.col("positive_deposits")
    return running_totals_df.groupBy("client_id").agg(
        F.min("timestamp_hour").alias("ftd"),
        F.expr("min(timestamp_hour) FILTER (WHERE running_rows >= 2)").alias("std"),
        F.min(qualifying_hour).alias("crossed_at"),
        F.min_by("running_cents", qualifying_hour).alias("crossing_cents"),
        F.min_by(prior_deposit_count, qualifying_hour).alias("deposits_before"),
    )


def find_first_exceedances(finance_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Find the timestamp of each client's first row whose running total exceeds the threshold.

    Rows are ordered by timestamp, then by deposit with nulls last. `exceeded_at` treats null
    deposits as zero; `exceeded_at_filled` forward-fills them with the last non-null deposit.

    No row-level sort is needed. Deposits ascend within an hour, so the running total peaks at the
    hour's first or last row, and the hour's nulls are all filled with its maximum deposit.
    """
    hourly_df = (
        finance_df.filter("client_id IS NOT NULL")
        .select("client_id", "timestamp_hour", cents("deposit_eur").alias("amount"))
        .groupBy("client_id", "timestamp_hour")
        .agg(
            F.zeroifnull(F.sum("amount")).alias("plain"),
            F.min("amount").alias("smallest"),
            F.max("amount").alias("largest"),
            F.count_if(F.isnull("amount")).alias("gaps"),
        )
    )
    forward_filled_df = (
        with_hourly_running_totals(hourly_df, finance_df, fills={"fill": "largest"})
        .drop("row_no")
        .fillna(0, ["fill"])
        .withColumn("filled", F.expr("plain + gaps * fill"))
    )
    running_totals_df = with_hourly_running_totals(
        forward_filled_df,
        finance_df,
        sums={"plain_end": "plain", "filled_end": "filled"},
    )
    hourly_peaks_df = running_totals_df.selectExpr(
        "client_id",
        "timestamp_hour",
        "greatest(plain_end, plain_end - plain + coalesce(smallest, 0)) AS plain_peak",
        "greatest(filled_end, filled_end - filled + coalesce(smallest, fill)) AS filled_peak",
    )
    hour = F.col("timestamp_hour")
    return hourly_peaks_df.groupBy("client_id").agg(
        F.min(F.when(threshold.exceeded_by("plain_peak"), hour)).alias("exceeded_at"),
        F.min(F.when(threshold.exceeded_by("filled_peak"), hour)).alias(
            "exceeded_at_filled"
        ),
    )


def compute_months_to_threshold(
    finance_df: DataFrame, clients_df: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute the 30-day months from each client's first finance row to reaching the threshold."""
    crossings_df = find_first_crossings(
        filter_to_cohort(finance_df, clients_df), threshold, inclusive=True
    )
    return clients_df.join(crossings_df, "client_id", "left").select(
        "client_id",
        "ftd",
        F.col("crossed_at").alias("reached_at"),
        (whole_days_between("ftd", "crossed_at") / DAYS_PER_MONTH).alias(
            "months_taken"
        ),
    )
