"""Client-level finance queries: anchors, totals, labels, running sums and threshold crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch import presets
from whalewatch.functions.money import cents, cents_to_euros
from whalewatch.operators.anchors import (
    compute_client_anchors,
    compute_horizon_cutoffs,
    with_anchors,
)
from whalewatch.operators.cohorts import filter_to_cohort, with_registration_lags
from whalewatch.operators.crossings import (
    find_first_crossings,
    find_first_exceedances,
    compute_months_to_threshold,
)
from whalewatch.operators.labels import (
    Threshold,
    describe_threshold,
    label_by_fixed_threshold,
    label_by_horizon,
    is_late_riser,
    label_by_percentile,
)
from whalewatch.operators.ordered import (
    with_running_aggregates,
    first_n_per_key,
    nulls_last,
    with_global_row_number,
)
from whalewatch.operators.totals import (
    aggregate_client_deposits,
    aggregate_client_totals,
    aggregate_cutoff_deposits,
    explode_cutoffs,
)
from whalewatch.sources.catalog import read_standard_table
from whalewatch.sources.tables import union_tables, write_table
from whalewatch.storage import materialize, resolve_output_dir

LIFETIME_FLOOR_EUROS = 567
MOST_DEPOSITS_BINNED = 79


def client_anchor_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each client's first and second finance event times, used by the lifecycle jobs."""
    anchors = compute_client_anchors(_read_finance(spark, folder))
    return write_table(anchors, resolve_output_dir(spark, target, "anchors"))


def finance_with_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return finance rows joined with the client's first and second finance event times."""
    deposits = _read_deposits(spark, folder)
    return with_anchors(deposits, compute_client_anchors(deposits))


def horizon_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction cutoff per client and horizon, or null if the anchor is missing."""
    return compute_horizon_cutoffs(
        compute_client_anchors(_read_finance(spark, folder)), presets.HORIZONS
    )


def client_deposit_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write lifetime totals with the fixed-threshold high-roller label and its positive rate."""
    clients = materialize(
        label_by_fixed_threshold(aggregate_client_totals(_read_finance(spark, folder)))
    )
    high_roller_share = clients.select(
        F.avg(F.col("is_high_roller").cast("double"))
    ).scalar()
    result = clients.withColumn("high_roller_share", high_roller_share)
    return write_table(result, resolve_output_dir(spark, target, "totals"))


def quantile_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact high-roller threshold, with and without clients whose total is zero."""
    totals = materialize(aggregate_client_deposits(_read_finance(spark, folder)))
    populations = {"all": totals, "nonzero": totals.filter("deposit_cents != 0")}
    summaries = {name: describe_threshold(df) for name, df in populations.items()}
    return union_tables(summaries, "population")


def percentile_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label clients as high rollers if their lifetime deposits exceed the 95th percentile."""
    labels, threshold = label_by_percentile(_read_finance(spark, folder))
    return labels.select(
        "client_id",
        cents_to_euros("deposit_cents").alias("total_deposit"),
        threshold.in_euros().alias("threshold"),
        "label",
    )


def pre_cutoff_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cutoff and pre-cutoff deposits for each client and horizon with earlier rows."""
    finance = _read_finance(spark, folder)
    deposits = aggregate_cutoff_deposits(
        finance, compute_client_anchors(finance), presets.HORIZONS
    )
    return (
        explode_cutoffs(deposits)
        .filter("before_cents IS NOT NULL")
        .select(
            "client_id",
            "horizon",
            "cutoff",
            cents_to_euros("before_cents").alias("deposit_before"),
        )
    )


def already_qualified_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible clients per horizon, excluding those already above the threshold."""
    finance = _read_finance(spark, folder)
    labels = label_by_horizon(
        finance, compute_client_anchors(finance), presets.HORIZONS
    )
    return labels.select(
        "client_id",
        "horizon",
        "label",
        cents_to_euros("before_cents").alias("deposit_before"),
    )


def late_riser_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return late risers and clients whose lifetime deposits exceed `LIFETIME_FLOOR_EUROS`.

    Late risers have moderate pre-cutoff deposits but a high lifetime total. Both segments are
    retrospective because they use deposits made after the cutoff.
    """
    finance = _read_finance(spark, folder)
    anchors = compute_client_anchors(finance)
    is_over_floor = Threshold.of_euros(LIFETIME_FLOOR_EUROS).exceeded_by(
        "deposit_cents"
    )
    return (
        explode_cutoffs(
            aggregate_cutoff_deposits(finance, anchors, [presets.DELIVERY_HORIZON])
        )
        .filter("cutoff IS NOT NULL")
        .select(
            "client_id",
            cents_to_euros("deposit_cents").alias("total_deposit"),
            cents_to_euros("before_cents").alias("deposit_before"),
            is_late_riser().alias("is_late_riser"),
            is_over_floor.alias("is_over_floor"),
        )
        .filter("is_late_riser OR is_over_floor")
    )


def high_roller_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all finance rows for clients above the 95th percentile of non-zero totals."""
    finance = _read_deposits(spark, folder)
    labels, _ = label_by_percentile(finance, drop_zero=True)
    return filter_to_cohort(finance, labels.filter("label"))


def first_row_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's first finance row, ordered by timestamp, deposit and withdrawal."""
    order_cols = ["timestamp_hour", "deposit_eur", "withdrawal_eur"]
    finance = (
        _read_finance(spark, folder)
        .select("client_id", *order_cols)
        .filter("client_id IS NOT NULL")
    )
    return first_n_per_key(finance, ["client_id"], nulls_last(*order_cols)).drop(
        "row_no"
    )


def sorted_finance_ledger(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Number finance rows in client and timestamp order, keeping the first `limit` if given."""
    deposits = _read_deposits(spark, folder)
    return with_global_row_number(deposits, nulls_last(*deposits.columns), limit)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return timestamped finance rows with each client's running deposit total."""
    deposits = (
        _read_timestamped_deposits(spark, folder)
        .select(
            "client_id", "timestamp_hour", F.zeroifnull("deposit_eur").alias("deposit")
        )
        .withColumn("amount", cents("deposit"))
    )
    order_cols = nulls_last("timestamp_hour", "deposit")
    return with_running_aggregates(
        deposits, ["client_id"], order_cols, sums={"running": "amount"}
    ).select(
        "client_id",
        "row_no",
        "timestamp_hour",
        "deposit",
        cents_to_euros("running").alias("running_deposit"),
    )


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return timestamped finance rows with null deposits forward-filled per client."""
    deposits = _read_timestamped_deposits(spark, folder)
    order_cols = nulls_last("timestamp_hour", "deposit_eur")
    filled = with_running_aggregates(
        deposits, ["client_id"], order_cols, fills={"filled_deposit": "deposit_eur"}
    )
    return filled.select(
        "client_id", "row_no", "timestamp_hour", "deposit_eur", "filled_deposit"
    )


def first_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each client's running deposit total first exceeded the high-roller threshold.

    The time is computed twice: with null deposits treated as 0, and with them forward-filled.
    """
    finance = _read_finance(spark, folder)
    return find_first_exceedances(finance, label_by_percentile(finance)[1])


def client_milestone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paying client's registration, anchor and crossing times, and days to anchors."""
    finance = _read_finance(spark, folder)
    labels, threshold = label_by_percentile(finance)
    crossings = find_first_crossings(finance, threshold)
    milestones = labels.join(crossings, "client_id", "left")
    client_details = read_standard_table(spark, folder, "client_details")
    return with_registration_lags(milestones, client_details).select(
        "client_id",
        "registered_at",
        "ftd",
        "std",
        "days_to_ftd",
        "days_to_std",
        F.col("crossed_at").alias("exceeded_at"),
    )


def months_to_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the months from each high roller's first finance event to the threshold crossing."""
    finance = _read_finance(spark, folder)
    labels, threshold = label_by_percentile(finance, drop_zero=True)
    return compute_months_to_threshold(finance, labels.filter("label"), threshold)


def deposits_before_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Count each client's deposits before the threshold crossing, and the clients in that bin."""
    finance = _read_finance(spark, folder)
    crossings = find_first_crossings(finance, label_by_percentile(finance)[1])
    deposit_count = F.col("deposits_before")
    bin_lo = F.when(
        deposit_count <= MOST_DEPOSITS_BINNED,
        F.least(deposit_count, F.lit(MOST_DEPOSITS_BINNED - 1)),
    )
    clients = materialize(
        crossings.filter(deposit_count > 0).select(
            "client_id",
            deposit_count.alias("deposit_count"),
            bin_lo.cast("int").alias("bin_lo"),
        )
    )
    # Safe to broadcast: at most one row per bin.
    bin_counts = clients.groupBy("bin_lo").agg(F.count("*").alias("bin_clients"))
    return clients.join(F.broadcast(bin_counts), "bin_lo", "left").select(
        *clients.columns, "bin_clients"
    )


def _read_finance(spark: SparkSession, folder: str) -> DataFrame:
    return read_standard_table(spark, folder, "finance_hourly")


def _read_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return _read_finance(spark, folder).select(
        "client_id", "timestamp_hour", "deposit_eur"
    )


def _read_timestamped_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return _read_deposits(spark, folder).dropna(subset=["client_id", "timestamp_hour"])
