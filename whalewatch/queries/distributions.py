"""Distribution queries for clients, deposits and balances, overall and over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.functions.money import cents_to_euros
from whalewatch.functions.numbers import percentage
from whalewatch.functions.times import TIME_SCALES, in_range, utc
from whalewatch.operators.anchors import compute_client_anchors
from whalewatch.operators.categories import rank_categories, top_category_shares
from whalewatch.operators.cohorts import (
    compute_milestone_curves,
    with_registration_lags,
)
from whalewatch.operators.histograms import (
    approximate_percentiles,
    histogram,
    percentile_bands,
    powers_of_two,
)
from whalewatch.operators.totals import (
    aggregate_client_deposits,
    aggregate_client_totals,
    aggregate_monthly_deposits,
    aggregate_period_amounts,
)
from whalewatch.queries.deposits import months_to_threshold
from whalewatch.sources.catalog import read_standard_table
from whalewatch.storage import materialize

# Bin edges for the standard histograms.
AMOUNT_EDGES = powers_of_two(19)
SESSION_COUNT_EDGES = powers_of_two(15)
AGE_EDGES = range(0, 100, 5)
LAG_DAY_EDGES = {"ftd": range(0, 20), "std": range(0, 40, 2)}
MONTH_EDGES = range(-1, 24)

BALANCE_DAY = "2022-01-01"
PROFILE_CATEGORIES = ("client_gender", "language_code", "status_name", "region_name")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients per gender, language, status and region, ranked by frequency."""
    ranked = rank_categories(
        read_standard_table(spark, folder, "client_details"), PROFILE_CATEGORIES
    )
    return ranked.withColumnRenamed("count", "client_count")


def top_region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five regions by client count, with each one's share of the top-five total."""
    top_regions = top_category_shares(
        read_standard_table(spark, folder, "client_details"), "region_name", 5
    )
    return top_regions.withColumnsRenamed(
        {"category": "region_name", "count": "client_count"}
    )


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients in five-year age bins."""
    bins = histogram(
        read_standard_table(spark, folder, "client_details"), {"age": AGE_EDGES}
    )
    return bins.selectExpr("int(lo) AS lo", "int(hi) AS hi", "count AS client_count")


def sessions_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Count session rows per client, omitting clients with no sessions."""
    sessions = read_standard_table(spark, folder, "client_sessions").filter(
        "client_id IS NOT NULL"
    )
    return sessions.groupBy("client_id").agg(F.count("*").alias("session_count"))


def session_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients in power-of-two bins of session count."""
    bins = histogram(
        sessions_per_client(spark, folder), {"session_count": SESSION_COUNT_EDGES}
    )
    return bins.selectExpr("lo", "hi", "count AS client_count")


def client_total_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients in power-of-two bins of lifetime deposits and of lifetime withdrawals."""
    totals = aggregate_client_totals(
        read_standard_table(spark, folder, "finance_hourly")
    ).select(
        cents_to_euros("deposit_cents").alias("deposits"),
        cents_to_euros("withdrawal_cents").alias("withdrawals"),
    )
    bins = histogram(totals, dict.fromkeys(totals.columns, AMOUNT_EDGES))
    return bins.selectExpr("series", "lo", "hi", "count AS client_count")


def balance_histogram(
    spark: SparkSession, folder: str, day: str = BALANCE_DAY
) -> DataFrame:
    """Count the account balances for one UTC day in power-of-two bins."""
    day_filter = in_range("kpi_date", utc(day), utc(day) + timedelta(days=1))
    balances = read_standard_table(spark, folder, "client_kpi").filter(day_filter)
    bins = histogram(balances, {"balance": AMOUNT_EDGES})
    return bins.selectExpr("lo", "hi", "count AS row_count")


def monthly_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Sum deposits per calendar month."""
    return aggregate_monthly_deposits(
        read_standard_table(spark, folder, "finance_hourly")
    )


def period_client_amounts(
    spark: SparkSession, folder: str, time_scales: Sequence[str] = TIME_SCALES
) -> DataFrame:
    """Return deposits and net amount per client and period, with each period's client count."""
    period_keys = ["time_scale", "period_label"]
    finance = read_standard_table(spark, folder, "finance_hourly")
    amounts = materialize(aggregate_period_amounts(finance, time_scales))
    # Safe to broadcast: one row per period, or 19 rows per year of history.
    client_counts = amounts.groupBy(period_keys).agg(
        F.count("*").alias("period_clients")
    )
    return amounts.join(F.broadcast(client_counts), period_keys)


def net_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deposits minus withdrawals per client and month, treating null amounts as 0."""
    finance = read_standard_table(spark, folder, "finance_hourly")
    amounts = aggregate_period_amounts(finance, ["YearMonth"], nulls_as_zero=True)
    return amounts.selectExpr("client_id", "period_label AS year_month", "net_amount")


def period_distribution(
    spark: SparkSession, folder: str, time_scales: Sequence[str] = TIME_SCALES
) -> DataFrame:
    """Compute per-period client percentages in power-of-two bins of deposits and net amount."""
    period_keys = ["time_scale", "period_label"]
    amounts = aggregate_period_amounts(
        read_standard_table(spark, folder, "finance_hourly"), time_scales
    )
    amounts = amounts.withColumnsRenamed(
        {"deposit_amount": "deposit", "net_amount": "net"}
    )
    return histogram(
        amounts, {"deposit": AMOUNT_EDGES, "net": AMOUNT_EDGES}, by=period_keys
    ).select(
        *period_keys,
        "series",
        "lo",
        "hi",
        F.col("count").alias("client_count"),
        "sample_count",
        percentage("count", "binned").alias("pct"),
    )


def percentile_band_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum lifetime deposits for each five-percentile band of clients."""
    totals = materialize(
        aggregate_client_deposits(read_standard_table(spark, folder, "finance_hourly"))
    )
    return percentile_bands(totals, "deposit_cents")


def approx_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every fifth percentile of lifetime deposits in a single pass."""
    totals = aggregate_client_deposits(
        read_standard_table(spark, folder, "finance_hourly")
    )
    return approximate_percentiles(totals, "deposit_cents", range(5, 100, 5))


def cumulative_cohort_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations and first and second finance events per month, with running totals."""
    anchors = compute_client_anchors(
        read_standard_table(spark, folder, "finance_hourly")
    )
    return compute_milestone_curves(
        anchors, read_standard_table(spark, folder, "client_details")
    )


def registration_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Bin clients by days from registration to their first and second finance events."""
    anchors = compute_client_anchors(
        read_standard_table(spark, folder, "finance_hourly")
    )
    lags = with_registration_lags(
        anchors, read_standard_table(spark, folder, "client_details")
    )
    bins = histogram(
        lags.selectExpr("days_to_ftd AS ftd", "days_to_std AS std"), LAG_DAY_EDGES
    )
    return bins.selectExpr(
        "series AS anchor", "int(lo) AS lo", "int(hi) AS hi", "count AS client_count"
    )


def threshold_attainment_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly and cumulative percentage of high rollers reaching the threshold."""
    return histogram(
        months_to_threshold(spark, folder), {"months_taken": MONTH_EDGES}
    ).select(
        F.col("lo").cast("int"),
        F.col("hi").cast("int"),
        F.col("count").alias("client_count"),
        percentage("count", "binned").alias("pct_in_range"),
        percentage("cumulative", "binned").alias("cumulative_pct"),
        percentage("count", "sample_count").alias("pct_of_all"),
    )
