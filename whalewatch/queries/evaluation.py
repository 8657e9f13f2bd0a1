"""Queries that evaluate stored high-roller scores and derive predictions from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch import presets
from whalewatch.functions.money import cents_to_euros
from whalewatch.models import metrics, payoff
from whalewatch.operators.anchors import compute_client_anchors
from whalewatch.operators.cohorts import flag_listed_clients
from whalewatch.operators.histograms import equal_width_histogram
from whalewatch.operators.labels import is_late_riser, label_by_percentile
from whalewatch.operators.totals import aggregate_cutoff_deposits, explode_cutoffs
from whalewatch.sources.catalog import read_standard_table
from whalewatch.sources.csv_files import export_predictions
from whalewatch.sources.tables import write_table
from whalewatch.storage import resolve_output_dir

PRECISION_CAP = 0.937
LEAD_TIME_BINS = 104


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics per horizon at thresholds 0.05 and 0.5."""
    return metrics.with_binary_metrics(
        metrics.confusion_counts(_read_labelled_scores(spark, folder), [0.05, 0.5])
    )


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall, F1 per horizon at threshold 0.5."""
    counts = metrics.confusion_counts(_read_labelled_scores(spark, folder), [0.5])
    return metrics.with_weighted_metrics(counts).drop(
        "threshold", "tn", "fp", "fn", "tp"
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics at each threshold from 0.00 to 0.99."""
    counts = metrics.confusion_counts(
        _read_labelled_scores(spark, folder), [pct / 100 for pct in range(100)]
    )
    counts_by_pct = counts.withColumn(
        "threshold", F.rint(F.col("threshold") * 100).cast("int")
    )
    return metrics.with_binary_metrics(
        counts_by_pct.withColumnRenamed("threshold", "threshold_pct")
    )


def operating_point_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    points: metrics.OperatingPoints = presets.OPERATING_POINTS,
) -> DataFrame:
    """Write recall, precision and false positive rate for each (horizon, threshold) pair."""
    report = metrics.report_operating_points(
        _read_labelled_scores(spark, folder), points
    )
    return write_table(report, resolve_output_dir(spark, target, "operating-points"))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall curve per horizon, with one point per distinct score."""
    return metrics.precision_recall_curve(_read_labelled_scores(spark, folder))


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall AUC per horizon, with and without a precision cap."""
    return metrics.precision_recall_auc(
        _read_labelled_scores(spark, folder), precision_cap=PRECISION_CAP
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per horizon: the probability a positive outranks a negative."""
    return metrics.compute_roc_auc(_read_labelled_scores(spark, folder))


def true_positive_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean lifetime deposits of the true positives at each operating point."""
    labels, _ = label_by_percentile(
        read_standard_table(spark, folder, "finance_hourly")
    )
    scores = read_standard_table(spark, folder, "legacy_scores")
    return payoff.summarize_true_positive_value(
        scores, labels, presets.OPERATING_POINTS
    )


def prediction_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize true positives' weeks from cutoff to threshold crossing, per operating point."""
    return payoff.summarize_lead_times(
        _load_lead_time_counts(spark, folder), presets.OPERATING_POINTS
    )


def lead_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count true-positive lead times in equal-width bins from min to max, per operating point."""
    bins = equal_width_histogram(
        _load_lead_time_counts(spark, folder),
        "lead_days",
        "clients",
        LEAD_TIME_BINS,
        by=["horizon", "threshold"],
    )
    return bins.withColumnsRenamed(
        {"low": "min_days", "high": "max_days", "count": "client_count"}
    )


def prediction_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the validation cohort's predictions as CSV, with deposits at prediction time."""
    cohort = read_standard_table(spark, folder, "validation_cohort")
    cohort_predictions = flag_listed_clients(
        _read_delivered_predictions(spark, folder), cohort
    ).filter("is_listed")
    predictions = (
        cohort_predictions.join(_deposits_at_delivery(spark, folder), "client_id")
        .filter("cutoff IS NOT NULL")
        .withColumn("deposit_at_prediction", cents_to_euros("before_cents"))
    )
    return export_predictions(
        predictions, resolve_output_dir(spark, target, "predictions")
    )


def prediction_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return model predictions with final decisions that add listed clients and late risers."""
    reason = (
        F.when(F.col("prediction"), "model")
        .when(F.col("is_listed"), "listed")
        .when(is_late_riser(), "late_riser")
    )
    return (
        flag_listed_clients(
            _read_delivered_predictions(spark, folder),
            read_standard_table(spark, folder, "override_list"),
        )
        .join(_deposits_at_delivery(spark, folder), "client_id", "left")
        .select(
            "client_id",
            "prob",
            "prediction",
            reason.isNotNull().alias("decision"),
            reason.alias("reason"),
        )
    )


def _read_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    labels, _ = label_by_percentile(
        read_standard_table(spark, folder, "finance_hourly")
    )
    return read_standard_table(spark, folder, "legacy_scores").join(labels, "client_id")


def _load_lead_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    return payoff.count_lead_times(
        read_standard_table(spark, folder, "legacy_scores"),
        read_standard_table(spark, folder, "finance_hourly"),
        presets.OPERATING_POINTS,
    )


def _read_delivered_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_standard_table(spark, folder, "legacy_scores")
        .filter(F.col("horizon") == presets.DELIVERY_HORIZON.name)
        .select("client_id", "prob")
        .withColumn("prediction", F.col("prob") > presets.DELIVERY_THRESHOLD)
    )


def _deposits_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    finance = read_standard_table(spark, folder, "finance_hourly")
    anchors = compute_client_anchors(finance)
    return explode_cutoffs(
        aggregate_cutoff_deposits(finance, anchors, [presets.DELIVERY_HORIZON])
    )
