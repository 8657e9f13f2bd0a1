"""Windowed aggregates of client activity and the wide feature tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch import presets
from whalewatch.features.calendar import (
    SnapshotWindows,
    aggregate_calendar_cells,
    lookback_windows,
    aggregate_trailing_cells,
)
from whalewatch.features.cells import (
    build_activity_events,
    label_source_cells,
    with_event_time,
)
from whalewatch.features.habits import Habits
from whalewatch.features.lifecycle import CutoffWindows, aggregate_lifecycle_cells
from whalewatch.features.measures import (
    ActivitySource,
    aggregate_per_client,
    drop_correlated,
    resolve_sources,
)
from whalewatch.features.tables import current_profiles, deposits_around
from whalewatch.functions.times import utc
from whalewatch.operators.anchors import compute_client_anchors, filter_to_cutoff_window
from whalewatch.operators.categories import count_categories, distinct_and_mode_aggs
from whalewatch.operators.cohorts import get_registered_clients
from whalewatch.operators.correlation import correlations, redundant_columns
from whalewatch.plans.feature_store import (
    backfill_calendar_features,
    store_lifecycle_features,
)
from whalewatch.plans.snapshots import SnapshotTable
from whalewatch.sources.catalog import Catalog, read_standard_table
from whalewatch.storage import resolve_output_dir

WEEKLY_LOOKBACK = SnapshotWindows(
    presets.WEEKLY_SNAPSHOTS, lookback_windows(presets.CALENDAR_WINDOWS)
)
UP_TO_CUTOFFS = CutoffWindows(presets.HORIZONS, presets.LIFECYCLE_WINDOWS)
LOGIN_HABITS = Habits(presets.SESSION_CATEGORIES, presets.SESSIONS.counted)
PROFILE_TIME = utc("2023-08-01")
FIRST_RUN_TIME = utc("2022-07-01")
TARGET_DATES = ("2021-01-01", "2021-02-01")

# Columns selected from a stored feature table, after the per-window deposit sums.
_HEADLINE_FEATURES = (
    "finance_deposit_eur_count_1_week",
    "finance_deposit_eur_count_2_month",
    "bets_stake_eur_sum_1_day",
    "bets_stake_eur_sum_1_month",
    "bets_is_live_mean_1_month",
    "selections_selection_count_sum_1_week",
    "selections_is_live_sum_2_month",
    "casino_bet_eur_sum_1_month_is_bonus_true",
    "casino_bet_eur_sum_1_month_is_bonus_false",
    "casino_bet_eur_sum_1_month_is_rake_true",
    "casino_bet_eur_sum_1_month_is_rake_false",
    "sessions_session_token_count_1_day",
    "sessions_session_token_count_2_month",
)

# Aggregates selected from the current profile table, one column per trailing window.
_PROFILE_AGGREGATES = (
    "finance_deposit_eur_sum",
    "finance_withdrawal_eur_sum",
    "bets_stake_eur_sum",
    "bets_is_live_sum",
    "bets_is_live_mean",
    "casino_bet_eur_sum",
    "casino_spin_count_sum",
    "sessions_session_token_count",
)


def calendar_feature_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill all features per registered client and weekly snapshot; return the main ones."""
    tables = Catalog(spark, folder).open(presets.FEATURE_TABLES)
    features_df = backfill_calendar_features(
        tables, resolve_output_dir(spark, target, "calendar")
    )
    deposit_cols = [
        f"finance_deposit_eur_sum_{window}" for window in presets.CALENDAR_WINDOWS
    ]
    return features_df.select(
        "client_id", "as_of", "region_name", *deposit_cols, *_HEADLINE_FEATURES
    )


def lifecycle_feature_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all features for each paying client's seven cutoffs; return the main ones."""
    tables = Catalog(spark, folder).open(presets.FEATURE_TABLES)
    features_df = store_lifecycle_features(
        tables, resolve_output_dir(spark, target, "lifecycle")
    )
    deposit_cols = [
        f"finance_deposit_eur_sum_{window}" for window in presets.LIFECYCLE_WINDOWS
    ]
    return features_df.select(
        "client_id",
        "horizon",
        "cutoff",
        "region_name",
        *deposit_cols,
        *_HEADLINE_FEATURES,
    )


def current_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing payment, bet, casino and login features per registered or active client."""
    table_names = [
        "client_details",
        *(source.table for source in presets.PROFILE_SOURCES),
    ]
    tables = Catalog(spark, folder).open(table_names)
    windows = presets.TRAILING_WINDOWS
    profiles = current_profiles(tables, presets.PROFILE_SOURCES, PROFILE_TIME, windows)
    feature_cols = [
        f"{aggregate}_{window}"
        for aggregate in _PROFILE_AGGREGATES
        for window in windows
    ]
    return profiles.select("client_id", "is_registered", "region_name", *feature_cols)


def trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate finance rows per client over open-ended windows of one week to two years."""
    source, events = _load_events(spark, folder, presets.FINANCE)
    cells = aggregate_trailing_cells(events, PROFILE_TIME, presets.TRAILING_WINDOWS)
    return label_source_cells(cells, ["client_id"], source, presets.TRAILING_WINDOWS)


def lookback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate finance rows per client, weekly snapshot and non-empty lookback window."""
    return _aggregate_at_snapshots(spark, folder, presets.FINANCE)


def segmented_lookback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate casino rows per weekly snapshot, segmented by the bonus and rake flags."""
    return _aggregate_at_snapshots(spark, folder, presets.CASINO)


def anchor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sports bets per client, horizon and window ending at the client's cutoff."""
    return _aggregate_at_cutoffs(spark, folder, presets.BETS)


def segmented_anchor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate casino rows up to each client's cutoffs, segmented by the bonus and rake flags."""
    return _aggregate_at_cutoffs(spark, folder, presets.CASINO)


def anchor_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bet rows in the 60 days up to the cutoff of each delivered prediction."""
    bets = read_standard_table(spark, folder, "bets_hourly")
    return filter_to_cutoff_window(
        bets.select("client_id", "timestamp_hour", "stake_eur", "win_eur"),
        compute_client_anchors(read_standard_table(spark, folder, "finance_hourly")),
        presets.DELIVERY_HORIZON,
        presets.LIFECYCLE_WINDOWS["2_month"],
    )


def snapshot_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finance row once per weekly snapshot whose 60-day lookback contains it."""
    windows = WEEKLY_LOOKBACK.only("2_month")
    finance = read_standard_table(spark, folder, "finance_hourly").filter(
        "client_id IS NOT NULL"
    )
    in_range_df = finance.filter(windows.covers("timestamp_hour")).select(
        "client_id", "timestamp_hour", "deposit_eur", windows.pane("timestamp_hour")
    )
    return windows.fan_out(in_range_df).drop("window_no")


def forward_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prediction targets: deposits per client in the 7 and 14 days from each target date."""
    return deposits_around(
        read_standard_table(spark, folder, "finance_hourly"), TARGET_DATES, [7, 14]
    )


def calendar_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build lookback deposit features and 7- and 30-day targets per client and weekly snapshot."""
    lookback = {
        name: presets.CALENDAR_WINDOWS[name] for name in ("1_day", "1_week", "1_month")
    }
    finance = read_standard_table(spark, folder, "finance_hourly")
    return deposits_around(finance, presets.WEEKLY_SNAPSHOTS, [7, 30], lookback)


def snapshot_rerun(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write 60-day stakes as of a first run, then refresh snapshots with late-arriving bets."""
    bets = read_standard_table(spark, folder, "bets_hourly")
    table = SnapshotTable(
        resolve_output_dir(spark, target, "stakes"),
        presets.BETS.resolved(bets).keeping("stake_eur"),
        WEEKLY_LOOKBACK.only("2_month"),
    )
    reported_at = F.col("report_dts")
    table.build(
        bets.filter(reported_at.isNull() | (reported_at < FIRST_RUN_TIME)), run_no=1
    )
    table.refresh(bets, bets.filter(reported_at >= FIRST_RUN_TIME), run_no=2)
    return table.read(spark).selectExpr(
        "client_id",
        "as_of",
        "stake_eur_sum AS stake_sum",
        "stake_eur_count AS stake_count",
        "written_by",
    )


def typed_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each client's bet selections by column type, dropping correlated measures."""
    catalog = Catalog(spark, folder)
    (source,) = drop_correlated(catalog, resolve_sources(catalog, [presets.SELECTIONS]))
    features_df = aggregate_per_client(catalog[source.table], source)
    value_cols = [F.col(name).cast("double") for name in features_df.columns[1:]]
    return features_df.unpivot("client_id", value_cols, "feature", "feature_value")


def session_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-client session usage with the distinct count and mode of each login category."""
    sessions = read_standard_table(spark, folder, "client_sessions").filter(
        "client_id IS NOT NULL"
    )
    usage = aggregate_per_client(sessions, presets.SESSIONS.resolved(sessions))
    category_stats = (
        count_categories(sessions, presets.SESSION_CATEGORIES, by=["client_id"])
        .groupBy("client_id")
        .agg(*distinct_and_mode_aggs(presets.SESSION_CATEGORIES))
    )
    profile = usage.join(category_stats, "client_id", "left").fillna(
        0, category_stats.columns[1:]
    )
    token_count = F.col("session_token_count").alias("token_count")
    return profile.select(
        "client_id", token_count, *profile.drop("session_token_count").columns[1:]
    )


def session_lookback_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return login counts and each login category's distinct count and mode per lookback window."""
    sessions = with_event_time(
        read_standard_table(spark, folder, "client_sessions"), presets.SESSIONS
    )
    profile = LOGIN_HABITS.at_snapshots(sessions, WEEKLY_LOOKBACK)
    return profile.withColumnRenamed("session_token_count", "token_count")


def session_anchor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `session_lookback_profile` features for windows ending at each client's cutoffs."""
    sessions = with_event_time(
        read_standard_table(spark, folder, "client_sessions"), presets.SESSIONS
    )
    anchors = compute_client_anchors(
        read_standard_table(spark, folder, "finance_hourly")
    )
    profile = LOGIN_HABITS.at_cutoffs(sessions, anchors, UP_TO_CUTOFFS)
    return profile.withColumnRenamed("session_token_count", "token_count")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric measures in each hourly table."""
    tables = Catalog(spark, folder).open(presets.HOURLY_TABLES)
    return correlations(tables, _get_hourly_measures(tables))


def correlated_column_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Flag measures to drop as highly correlated with an earlier one among registered clients."""
    tables = Catalog(spark, folder).open(presets.HOURLY_TABLES)
    clients = get_registered_clients(
        read_standard_table(spark, folder, "client_details")
    )
    return redundant_columns(tables, _get_hourly_measures(tables), clients)


def _get_hourly_measures(tables: dict[str, DataFrame]) -> dict[str, list[str]]:
    sources = resolve_sources(tables, presets.HOURLY_SOURCES)
    return {source.table: source.numeric_columns for source in sources}


def _load_events(
    spark: SparkSession, folder: str, source: ActivitySource
) -> tuple[ActivitySource, DataFrame]:
    source_df = read_standard_table(spark, folder, source.table)
    source = source.resolved(source_df)
    return source, build_activity_events({source.table: source_df}, [source])


def _aggregate_at_snapshots(
    spark: SparkSession, folder: str, source: ActivitySource
) -> DataFrame:
    source, events = _load_events(spark, folder, source)
    cells = aggregate_calendar_cells(events, WEEKLY_LOOKBACK)
    return label_source_cells(
        cells, ["client_id", "as_of"], source, WEEKLY_LOOKBACK.names
    )


def _aggregate_at_cutoffs(
    spark: SparkSession, folder: str, source: ActivitySource
) -> DataFrame:
    source, events = _load_events(spark, folder, source)
    anchors = compute_client_anchors(
        read_standard_table(spark, folder, "finance_hourly")
    )
    cells = aggregate_lifecycle_cells(events, anchors, UP_TO_CUTOFFS)
    return label_source_cells(
        cells, ["client_id", "horizon"], source, UP_TO_CUTOFFS.names
    )
