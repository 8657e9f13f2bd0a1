"""Default configuration for a betting site's exports. Every job accepts overrides."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from whalewatch.features.measures import ActivitySource
from whalewatch.functions.times import date_spine
from whalewatch.operators.anchors import Horizon

FINANCE = ActivitySource("finance", "finance_hourly")
BETS = ActivitySource("bets", "bets_hourly")
SELECTIONS = ActivitySource("selections", "selections_hourly")
UNSLICED_CASINO = ActivitySource(
    "casino",
    "casino_hourly",
    excluded=("is_bonus", "is_rake", "is_calculated", "is_rollbacked", "is_tournament"),
)
CASINO = replace(UNSLICED_CASINO, slice_flags=("is_bonus", "is_rake"))
SESSIONS = ActivitySource(
    "sessions", "client_sessions", time_column="start_time", counted=("session_token",)
)
HOURLY_SOURCES = (FINANCE, BETS, SELECTIONS, CASINO)
ACTIVITY_SOURCES = (*HOURLY_SOURCES, SESSIONS)
PROFILE_SOURCES = (FINANCE, BETS, UNSLICED_CASINO, SESSIONS)

HOURLY_TABLES = tuple(source.table for source in HOURLY_SOURCES)
ACTIVITY_TABLES = tuple(source.table for source in ACTIVITY_SOURCES)
FEATURE_TABLES = ("client_details", *ACTIVITY_TABLES)

# Categorical session columns whose distinct values and mode are used as client features.
SESSION_CATEGORIES = ("device_id", "product_name", "logout_source", "login_type")

WEEKLY_SNAPSHOTS = date_spine("2020-01-01", "2023-06-01", step_days=7)

# The weekly models predict deposits over this many days following a snapshot.
DAYS_AHEAD = (7, 30)

# Lookback windows ending at each weekly snapshot.
CALENDAR_WINDOWS = {
    "3_hours": timedelta(hours=3),
    "12_hours": timedelta(hours=12),
    "1_day": timedelta(days=1),
    "2_days": timedelta(days=2),
    "1_week": timedelta(days=7),
    "1_month": timedelta(days=30),
    "2_month": timedelta(days=60),
}

# Lookback windows ending at each client's cutoff.
LIFECYCLE_WINDOWS = {
    "1_day": timedelta(days=1),
    "2_days": timedelta(days=2),
    "1_week": timedelta(days=7),
    "2_weeks": timedelta(days=14),
    "1_month": timedelta(days=30),
    "6_weeks": timedelta(days=42),
    "2_month": timedelta(days=60),
}

# Trailing windows for the current client profile.
TRAILING_WINDOWS = {
    "last_week": timedelta(days=7),
    "last_3_weeks": timedelta(days=21),
    "last_2_months": timedelta(days=60),
    "last_half_year": timedelta(days=182),
    "last_year": timedelta(days=365),
    "last_2_years": timedelta(days=730),
}

HORIZONS = (
    *(Horizon("ftd", weeks) for weeks in (0, 2, 4, 6, 8)),
    *(Horizon("std", weeks) for weeks in (0, 4)),
)

# Horizon and probability threshold for predictions delivered to the business.
DELIVERY_HORIZON = Horizon("std", 4)
DELIVERY_THRESHOLD = 0.25

# Probability thresholds per horizon: one tuned for precision and one for recall.
OPERATING_POINTS = {
    "ftd_0w": (0.05, 0.04),
    "ftd_2w": (0.35, 0.05),
    "ftd_4w": (0.61, 0.05),
    "ftd_6w": (0.57, 0.05),
    "ftd_8w": (0.4, 0.065),
    "std_0w": (0.45, 0.075),
    "std_4w": (0.65, 0.09),
}
