"""Deposit value of true positives, and their lead time before crossing the high-roller threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.money import cents_to_euros
from whalewatch.functions.numbers import half_even_div
from whalewatch.functions.times import whole_days_between
from whalewatch.models.metrics import OperatingPoints, build_operating_points_table
from whalewatch.operators.anchors import Horizon, compute_horizon_cutoffs
from whalewatch.operators.cohorts import filter_to_cohort
from whalewatch.operators.crossings import find_first_crossings
from whalewatch.operators.labels import label_by_percentile
from whalewatch.storage import materialize

# Operating points above this threshold favour precision; all others favour recall.
HIGH_PRECISION_THRESHOLD = 0.2


def get_true_positives(
    scores: DataFrame, labels: DataFrame, points: OperatingPoints
) -> DataFrame:
    """Return one row per operating point and positive client scored above its threshold."""
    return (
        scores.join(
            F.broadcast(build_operating_points_table(scores.sparkSession, points)),
            "horizon",
        )
        .filter("prob > threshold")
        .join(labels.filter("label"), "client_id")
    )


def summarize_true_positive_value(
    scores: DataFrame, labels: DataFrame, points: OperatingPoints
) -> DataFrame:
    """Return the true positive count and mean lifetime deposits (whole euros) per operating point."""
    grouped = get_true_positives(scores, labels, points).groupBy("horizon", "threshold")
    mean_deposit = half_even_div(F.sum("deposit_cents"), F.count("*") * 100)
    summary = grouped.agg(
        F.count("*").alias("tp"), mean_deposit.alias("mean_total_deposit")
    )
    return _join_to_operating_points(summary, points).fillna(0, ["tp"])


def count_lead_times(
    scores: DataFrame, finance: DataFrame, points: OperatingPoints
) -> DataFrame:
    """Count true positive `clients` per operating point and `lead_days`.

    Lead time runs from a client's cutoff to the hour their deposits crossed the high-roller
    threshold. Lead times under one day are excluded. Each operating point has at most one row per
    day of history.
    """
    labels, threshold = label_by_percentile(finance)
    crossings = find_first_crossings(
        filter_to_cohort(finance, labels.filter("label")), threshold
    )
    cutoffs = compute_horizon_cutoffs(
        crossings, [Horizon.named(name) for name in points]
    )
    lead_times = cutoffs.select(
        "client_id",
        "horizon",
        whole_days_between("cutoff", "crossed_at").alias("lead_days"),
    )
    return (
        get_true_positives(scores, labels, points)
        .join(lead_times.filter("lead_days > 0"), ["client_id", "horizon"])
        .groupBy("horizon", "threshold", "lead_days")
        .agg(F.count("*").alias("clients"))
    )


def summarize_lead_times(
    lead_time_counts: DataFrame, points: OperatingPoints
) -> DataFrame:
    """Aggregate `count_lead_times` per operating point: client count, median and mean in weeks."""
    summary = lead_time_counts.groupBy("horizon", "threshold").agg(
        F.sum("clients").alias("client_count"),
        F.expr("percentile(lead_days, 0.5, clients) / 7 AS median_weeks"),
        F.expr("sum(lead_days * clients) / sum(clients) / 7 AS mean_weeks"),
    )
    return _join_to_operating_points(summary, points).fillna(0, ["client_count"])


def compute_client_payoffs(
    scores: DataFrame, finance: DataFrame, points: OperatingPoints
) -> DataFrame:
    """Return one row per operating point and positive client. `scores` must include `is_test`.

    `is_caught` flags test-set clients scored above the threshold. `lead_weeks` runs from the
    cutoff to the crossing. Each row also carries its operating point's aggregates over the flagged
    clients: the median and mean of positive lead times, and mean deposits in whole euros.
    """
    labels, threshold = label_by_percentile(finance)
    high_rollers = labels.filter("label").drop("label")
    crossings = find_first_crossings(filter_to_cohort(finance, high_rollers), threshold)
    with_crossings = high_rollers.join(crossings, "client_id", "left")
    lead_times = compute_horizon_cutoffs(
        with_crossings, [Horizon.named(name) for name in points]
    ).select(
        "client_id",
        "horizon",
        "deposit_cents",
        whole_days_between("cutoff", "crossed_at").alias("lead_days"),
    )
    positives_df = materialize(
        scores.filter("label")
        .join(lead_times, ["client_id", "horizon"])
        .join(
            F.broadcast(build_operating_points_table(scores.sparkSession, points)),
            "horizon",
        )
        .withColumn("is_caught", F.expr("is_test AND prob > threshold"))
    )
    # Lead times are whole days, so the exact median buffers at most one count per day of history.
    positive_lead_days = F.when(F.col("lead_days") > 0, F.col("lead_days"))
    point_stats = (
        positives_df.filter("is_caught")
        .groupBy("horizon", "threshold")
        .agg(
            (F.median(positive_lead_days) / 7).alias("median_weeks"),
            (F.avg(positive_lead_days) / 7).alias("mean_weeks"),
            half_even_div(F.sum("deposit_cents"), F.count("*") * 100).alias(
                "mean_total_deposit"
            ),
        )
    )
    return positives_df.select(
        "horizon",
        "threshold",
        "client_id",
        cents_to_euros("deposit_cents").alias("total_deposit"),
        (F.col("lead_days") / 7).alias("lead_weeks"),
        "is_test",
        "prob",
        "is_caught",
    ).join(F.broadcast(point_stats), ["horizon", "threshold"], "left")


def _join_to_operating_points(
    metrics_df: DataFrame, points: OperatingPoints
) -> DataFrame:
    point_kind = F.when(F.col("threshold") > HIGH_PRECISION_THRESHOLD, "High precision")
    return (
        build_operating_points_table(metrics_df.sparkSession, points)
        .withColumn("point_kind", point_kind.otherwise("High recall"))
        .join(metrics_df, ["horizon", "threshold"], "left")
    )
