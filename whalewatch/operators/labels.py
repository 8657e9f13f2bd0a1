"""Lifetime deposit thresholds and the high-roller labels derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.money import cents_to_euros
from whalewatch.operators.anchors import Horizon
from whalewatch.operators.quantiles import exact_quantiles
from whalewatch.operators.totals import (
    aggregate_client_deposits,
    aggregate_cutoff_deposits,
    explode_cutoffs,
)
from whalewatch.storage import materialize

HIGH_ROLLER_QUANTILE = 0.95
FIXED_HIGH_ROLLER_EUROS = 1000


@dataclass(frozen=True)
class Threshold:
    """An exact, possibly fractional, threshold in cents.

    Comparisons use integers, so floating-point error cannot make a total that equals the threshold
    exceed it. For an empty population `cents` is None and every comparison is false.
    """

    cents: Fraction | None

    @classmethod
    def of_euros(cls, amount: float) -> Threshold:
        return cls(Fraction(str(amount)) * 100)

    @classmethod
    def at_quantile(
        cls, totals_df: DataFrame, quantile: float = HIGH_ROLLER_QUANTILE
    ) -> Threshold:
        """Create a threshold at a quantile of `deposit_cents`. Scans `totals_df` more than once."""
        return cls(exact_quantiles(totals_df, "deposit_cents", [quantile])[0])

    def exceeded_by(self, column: str) -> Column:
        """Return whether `column`, in cents, is strictly above the threshold."""
        return (
            F.lit(False)
            if self.cents is None
            else F.col(column) > math.floor(self.cents)
        )

    def reached_by(self, column: str) -> Column:
        """Return whether `column`, in cents, is at or above the threshold."""
        return (
            F.lit(False)
            if self.cents is None
            else F.col(column) >= math.ceil(self.cents)
        )

    def in_euros(self) -> Column:
        return F.lit(None if self.cents is None else float(self.cents / 100)).cast(
            "double"
        )


def label_by_percentile(
    finance_df: DataFrame,
    quantile: float = HIGH_ROLLER_QUANTILE,
    drop_zero: bool = False,
) -> tuple[DataFrame, Threshold]:
    """Label clients whose lifetime deposits exceed the given quantile across all clients.

    Returns a DataFrame of `client_id`, `deposit_cents` and `label`, along with the threshold. With
    `drop_zero`, clients whose total is exactly 0 are excluded from both the output and the quantile.
    """
    totals_df = aggregate_client_deposits(finance_df)
    totals_df = materialize(
        totals_df.filter("deposit_cents != 0") if drop_zero else totals_df
    )
    threshold = Threshold.at_quantile(totals_df, quantile)
    return (
        totals_df.withColumn("label", threshold.exceeded_by("deposit_cents")),
        threshold,
    )


def label_by_fixed_threshold(
    totals_df: DataFrame, threshold_eur: float = FIXED_HIGH_ROLLER_EUROS
) -> DataFrame:
    """Convert `aggregate_client_totals` output to euros and flag deposits above `threshold_eur`."""
    return totals_df.select(
        "client_id",
        cents_to_euros("deposit_cents").alias("total_deposit"),
        cents_to_euros("withdrawal_cents").alias("total_withdrawal"),
        "deposit_count",
        Threshold.of_euros(threshold_eur)
        .exceeded_by("deposit_cents")
        .alias("is_high_roller"),
    )


def describe_threshold(
    totals_df: DataFrame, quantile: float = HIGH_ROLLER_QUANTILE
) -> DataFrame:
    """Return one row with the client count, mean total, quantile threshold and count above it."""
    threshold = Threshold.at_quantile(totals_df, quantile)
    return totals_df.agg(
        F.count("*").alias("client_count"),
        cents_to_euros(F.try_divide(F.sum("deposit_cents"), F.count("*"))).alias(
            "mean_total"
        ),
        threshold.in_euros().alias("threshold"),
        F.count_if(threshold.exceeded_by("deposit_cents")).alias("clients_above"),
    )


def label_by_horizon(
    finance_df: DataFrame,
    anchors_df: DataFrame,
    horizons: Sequence[Horizon],
    quantile: float = HIGH_ROLLER_QUANTILE,
) -> DataFrame:
    """Add `label` to the output of `explode_cutoffs`, excluding clients who already qualified.

    High rollers who exceeded the threshold before the cutoff need no prediction and would inflate
    model metrics. Clients with no rows before the cutoff, or with a null cutoff, are kept. The
    threshold is computed over all clients, before filtering.
    """
    deposits_df = materialize(
        aggregate_cutoff_deposits(finance_df, anchors_df, horizons)
    )
    threshold = Threshold.at_quantile(deposits_df, quantile)
    exceeded_before_cutoff = F.coalesce(
        threshold.exceeded_by("before_cents"), F.lit(False)
    )
    return (
        explode_cutoffs(deposits_df)
        .withColumn("label", threshold.exceeded_by("deposit_cents"))
        .filter(~(F.col("label") & exceeded_before_cutoff))
    )


def is_late_riser(
    lifetime_lower_eur: float = 500,
    early_lower_eur: float = 100,
    early_upper_eur: float = 250,
) -> Column:
    """Flag `explode_cutoffs` rows with moderate pre-cutoff deposits but high lifetime deposits.

    All bounds are exclusive. Using lifetime deposits causes target leakage, so this flag must
    never be an input to a model or a metric.
    """
    predicate = (
        Threshold.of_euros(lifetime_lower_eur).exceeded_by("deposit_cents")
        & Threshold.of_euros(early_lower_eur).exceeded_by("before_cents")
        & ~Threshold.of_euros(early_upper_eur).reached_by("before_cents")
    )
    return F.coalesce(predicate, F.lit(False))
