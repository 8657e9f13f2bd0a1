"""DuckDB reference SQL for the queries in `whalewatch.queries.features`."""

from __future__ import annotations

from itertools import combinations

from whalewatch.queries.shared_sql import (
    WITH_FINANCE,
    to_decimal,
    to_utc_timestamp,
    try_parse_timestamp,
)

# The numeric measures of each hourly table, in column order.
_MEASURES = {
    "finance": (
        "deposit_eur",
        "withdrawal_eur",
        "paid_bonus_eur",
        "cashback_eur",
        "deposit_fee_eur",
    ),
    "bets": ("stake_eur", "bet_count", "win_eur", "cash_stake_eur", "tax_eur"),
    "selections": ("selection_count", "settled_count", "lost_count", "avg_odds"),
    "casino": ("bet_eur", "win_eur", "spin_count"),
}
_CATEGORIES = ("device_id", "product_name", "logout_source", "login_type")
_SLICES = {
    "is_bonus_true": "is_bonus",
    "is_bonus_false": "NOT is_bonus",
    "is_rake_true": "is_rake",
    "is_rake_false": "NOT is_rake",
}

# Window lengths as SQL interval strings.
_CALENDAR_WINDOWS = {
    "3_hours": "3 hours",
    "12_hours": "12 hours",
    "1_day": "1 day",
    "2_days": "2 days",
    "1_week": "7 days",
    "1_month": "30 days",
    "2_month": "60 days",
}
_LIFECYCLE_WINDOWS = {
    "1_day": "1 day",
    "2_days": "2 days",
    "1_week": "7 days",
    "2_weeks": "14 days",
    "1_month": "30 days",
    "6_weeks": "42 days",
    "2_month": "60 days",
}
_TRAILING_WINDOWS = {
    "last_week": "7 days",
    "last_3_weeks": "21 days",
    "last_2_months": "60 days",
    "last_half_year": "182 days",
    "last_year": "365 days",
    "last_2_years": "730 days",
}
_WINDOW_LENGTHS = _CALENDAR_WINDOWS | _LIFECYCLE_WINDOWS | _TRAILING_WINDOWS

_HOURLY_CTES = ", ".join(
    f"{name} AS (SELECT *, {to_utc_timestamp('timestamp_hour')} AS t FROM {name}_hourly"
    " WHERE client_id IS NOT NULL)"
    for name in _MEASURES
)

# Extends `WITH_FINANCE` with CTEs for the five activity tables (event time `t`) and the snapshots.
WITH_ACTIVITY = f"""{WITH_FINANCE}, {_HOURLY_CTES},
sessions AS MATERIALIZED (
    SELECT *, {try_parse_timestamp("start_time")} AS t FROM client_sessions WHERE client_id IS NOT NULL),
snapshots AS (
    SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-05-31', to_days(7)))
        AS as_of)"""


def _aggregate_sql(column: str, aggregate: str, condition: str = "true") -> str:
    """Build an aggregate over rows matching `condition`, which is null if no rows match."""
    filter_clause = f"FILTER (WHERE {condition})"
    if aggregate == "count":
        return f"(sum(({column} IS NOT NULL)::INT) {filter_clause})::BIGINT"
    if aggregate == "mean":
        return f"avg({column}::INT) {filter_clause}"
    if column.endswith(("_eur", "_odds")):
        return f"(sum(coalesce({to_decimal(column)}, 0)) {filter_clause})::DOUBLE"
    return f"(sum(coalesce({column}::BIGINT, 0)) {filter_clause})::BIGINT"


def _all_aggregates_sql(*columns: str) -> str:
    return ", ".join(
        f"{_aggregate_sql(column, aggregate)} AS {column}_{aggregate}"
        for column in columns
        for aggregate in ("sum", "mean" if column.startswith("is_") else "count")
    )


def _window_values_sql(lengths: dict[str, str]) -> str:
    rows = ", ".join(
        f"('{name}', INTERVAL '{length}')" for name, length in lengths.items()
    )
    return f"(VALUES {rows}) windows(window_name, length)"


def _join_snapshot_windows(relation: str) -> str:
    return f"""(SELECT * FROM snapshots, {_window_values_sql(_CALENDAR_WINDOWS)})
        JOIN {relation} ON t >= as_of - length AND t < as_of"""


def _join_cutoff_windows(relation: str) -> str:
    return f"""(SELECT * FROM cutoffs, {_window_values_sql(_LIFECYCLE_WINDOWS)}) JOIN {relation} USING (client_id)
        WHERE t BETWEEN cutoff - length AND cutoff"""


def _wide_table_sql(
    base_query: str,
    join_keys: str,
    join_clause: str,
    window_end: str,
    features: list[tuple[str, ...]],
) -> str:
    """Build a query that left-joins one column per feature onto `base_query`.

    Each feature is a (source, column, aggregate, window) tuple, optionally followed by a slice
    name. `join_clause` joins each source to the relation that provides `window_end`.
    """
    feature_names, aggs_by_source = [], {}
    for feature in features:
        source, column, aggregate, window, *slices = feature
        predicates = [
            f"t >= {window_end} - INTERVAL '{_WINDOW_LENGTHS[window]}'",
            *map(_SLICES.get, slices),
        ]
        feature_names.append("_".join(feature))
        aggs_by_source.setdefault(source, []).append(
            f"{_aggregate_sql(column, aggregate, ' AND '.join(predicates))} AS {feature_names[-1]}"
        )
    joins = " ".join(
        f"LEFT JOIN (SELECT {join_keys}, {', '.join(aggs)} FROM {source} {join_clause} GROUP BY {join_keys})"
        f" USING ({join_keys})"
        for source, aggs in aggs_by_source.items()
    )
    return f"{WITH_ACTIVITY} SELECT base.*, {', '.join(feature_names)} FROM ({base_query}) base {joins}"


def _main_feature_specs(windows: dict[str, str]) -> list[tuple[str, ...]]:
    return [
        *(("finance", "deposit_eur", "sum", window) for window in windows),
        *(
            ("finance", "deposit_eur", "count", window)
            for window in ("1_week", "2_month")
        ),
        *(("bets", "stake_eur", "sum", window) for window in ("1_day", "1_month")),
        ("bets", "is_live", "mean", "1_month"),
        ("selections", "selection_count", "sum", "1_week"),
        ("selections", "is_live", "sum", "2_month"),
        *(("casino", "bet_eur", "sum", "1_month", name) for name in _SLICES),
        *(
            ("sessions", "session_token", "count", window)
            for window in ("1_day", "2_month")
        ),
    ]


def _session_profile_sql(relation: str, keys: str, aggregates: str) -> str:
    """Build a query for `aggregates` and each login category's distinct count and mode per key."""
    joins = " ".join(f"""LEFT JOIN (
            SELECT {keys}, count(*) AS {name}_values,
                first({name} ORDER BY n DESC, {name}) AS {name}_mode
            FROM (SELECT {keys}, {name}, count(*) AS n FROM logins
                  WHERE {name} IS NOT NULL GROUP BY ALL)
            GROUP BY ALL) USING ({keys})""" for name in _CATEGORIES)
    columns = ", ".join(
        f"coalesce({c}_values, 0) AS {c}_distinct, {c}_mode" for c in _CATEGORIES
    )
    return f"""{WITH_ACTIVITY}, logins AS MATERIALIZED (SELECT * FROM {relation})
        SELECT base.*, {columns}
        FROM (SELECT {keys}, {aggregates} FROM logins GROUP BY {keys}) base {joins}"""


def _correlations_sql(condition: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}_hourly' AS table_name, {index} AS place, '{a}' AS column_a,
            '{b}' AS column_b, count(*) AS pair_rows,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM {name}_hourly WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND {condition}"""
        for name, measures in _MEASURES.items()
        for (index, a), (_, b) in combinations(enumerate(measures), 2)
    )


def _forward_deposits_sql(days: int) -> str:
    in_window = f"t >= as_of AND t < as_of + to_days({days})"
    return f"coalesce({_aggregate_sql('deposit_eur', 'sum', in_window)}, 0) AS deposit_next_{days}d"


_SLICED_CASINO = " UNION ALL ".join(
    f"SELECT *, '{name}' AS slice_name FROM casino WHERE {predicate}"
    for name, predicate in _SLICES.items()
)

LOOKBACK_FEATURES = f"""{WITH_ACTIVITY}
SELECT client_id, as_of, window_name, {_all_aggregates_sql(*_MEASURES["finance"])}
FROM {_join_snapshot_windows("finance")} GROUP BY ALL"""

SEGMENTED_LOOKBACK_FEATURES = f"""{WITH_ACTIVITY}
SELECT client_id, as_of, window_name, slice_name, {_all_aggregates_sql(*_MEASURES["casino"])}
FROM {_join_snapshot_windows(f"({_SLICED_CASINO})")} GROUP BY ALL"""

ANCHOR_FEATURES = f"""{WITH_ACTIVITY}
SELECT client_id, horizon, window_name, {_all_aggregates_sql(*_MEASURES["bets"], "is_live")}
FROM {_join_cutoff_windows("bets")} GROUP BY ALL"""

SEGMENTED_ANCHOR_FEATURES = f"""{WITH_ACTIVITY}
SELECT client_id, horizon, window_name, slice_name, {_all_aggregates_sql(*_MEASURES["casino"])}
FROM {_join_cutoff_windows(f"({_SLICED_CASINO})")} GROUP BY ALL"""

ANCHOR_RANGE_JOIN = f"""{WITH_ACTIVITY}
SELECT client_id, t AS timestamp_hour, stake_eur, win_eur, cutoff
FROM bets JOIN cutoffs USING (client_id)
WHERE horizon = 'std_4w' AND t BETWEEN cutoff - to_days(60) AND cutoff"""

SNAPSHOT_RANGE_JOIN = f"""{WITH_ACTIVITY}
SELECT client_id, t AS timestamp_hour, deposit_eur, as_of
FROM finance JOIN snapshots ON t >= as_of - to_days(60) AND t < as_of"""

TRAILING_FEATURES = f"""{WITH_ACTIVITY}
SELECT client_id, window_name, {_all_aggregates_sql(*_MEASURES["finance"])}
FROM finance JOIN {_window_values_sql(_TRAILING_WINDOWS)} ON t >= TIMESTAMP '2023-08-01' - length GROUP BY ALL"""

CALENDAR_FEATURE_TABLE = _wide_table_sql(
    "SELECT id AS client_id, as_of, region_name FROM client_details, snapshots",
    "client_id, as_of",
    "JOIN snapshots ON t >= as_of - to_days(60) AND t < as_of",
    "as_of",
    _main_feature_specs(_CALENDAR_WINDOWS),
)

LIFECYCLE_FEATURE_TABLE = _wide_table_sql(
    "SELECT cutoffs.*, region_name FROM cutoffs JOIN client_details ON id = client_id",
    "client_id, horizon",
    "JOIN cutoffs USING (client_id) WHERE t <= cutoff",
    "cutoff",
    _main_feature_specs(_LIFECYCLE_WINDOWS),
)

_RECENTLY_ACTIVE = " UNION ".join(
    f"SELECT client_id FROM {source} WHERE t >= TIMESTAMP '2023-08-01' - to_days(730)"
    for source in ("finance", "bets", "casino", "sessions")
)

CURRENT_PROFILE_TABLE = _wide_table_sql(
    f"""SELECT coalesce(id, client_id) AS client_id, id IS NOT NULL AS is_registered, region_name
        FROM client_details FULL JOIN ({_RECENTLY_ACTIVE}) ON id = client_id""",
    "client_id",
    "",
    "TIMESTAMP '2023-08-01'",
    [
        (*aggregate, window)
        for aggregate in (
            ("finance", "deposit_eur", "sum"),
            ("finance", "withdrawal_eur", "sum"),
            ("bets", "stake_eur", "sum"),
            ("bets", "is_live", "sum"),
            ("bets", "is_live", "mean"),
            ("casino", "bet_eur", "sum"),
            ("casino", "spin_count", "sum"),
            ("sessions", "session_token", "count"),
        )
        for window in _TRAILING_WINDOWS
    ],
)

FORWARD_TOTALS = f"""{WITH_ACTIVITY}
SELECT client_id, as_of, {_forward_deposits_sql(7)}, {_forward_deposits_sql(14)}
FROM (SELECT *, unnest([TIMESTAMP '2021-01-01', TIMESTAMP '2021-02-01']) AS as_of FROM finance)
GROUP BY ALL"""

_LOOKBACK_DEPOSITS = ", ".join(
    _aggregate_sql(
        "deposit_eur",
        aggregate,
        f"t >= as_of - INTERVAL '{_WINDOW_LENGTHS[window]}' AND t < as_of",
    )
    + f" AS deposit_{aggregate}_{window}"
    for window in ("1_day", "1_week", "1_month")
    for aggregate in ("sum", "count")
)

CALENDAR_TRAINING_SET = f"""{WITH_ACTIVITY}
SELECT base.client_id, as_of, {_LOOKBACK_DEPOSITS}, {_forward_deposits_sql(7)}, {_forward_deposits_sql(30)}
FROM (SELECT client_id, as_of FROM totals, snapshots) base
    LEFT JOIN finance ON finance.client_id = base.client_id
        AND t >= as_of - to_days(30) AND t < as_of + to_days(30)
GROUP BY ALL"""

SNAPSHOT_RERUN = f"""{WITH_ACTIVITY}
SELECT client_id, as_of, {_aggregate_sql("stake_eur", "sum")} AS stake_sum,
    count(stake_eur) AS stake_count,
    max(max(if({to_utc_timestamp("report_dts")} >= '2022-07-01', 2, 1))) OVER (PARTITION BY as_of)
        AS written_by
FROM bets JOIN snapshots ON t >= as_of - to_days(60) AND t < as_of GROUP BY client_id, as_of"""

SESSION_PROFILE = _session_profile_sql(
    "sessions",
    "client_id",
    f"count(session_token) AS token_count, {_all_aggregates_sql('page_views', 'is_mobile')}",
)

SESSION_LOOKBACK_PROFILE = _session_profile_sql(
    _join_snapshot_windows("sessions"),
    "client_id, as_of, window_name",
    "count(session_token) AS token_count",
)

SESSION_ANCHOR_PROFILE = _session_profile_sql(
    _join_cutoff_windows("sessions"),
    "client_id, horizon, window_name",
    "count(session_token) AS token_count",
)

CORRELATION_MATRIX = f"SELECT * EXCLUDE (place) FROM ({_correlations_sql('true')})"

_MEASURE_VALUES = ", ".join(
    f"('{name}_hourly', '{column}')"
    for name, columns in _MEASURES.items()
    for column in columns
)

CORRELATED_COLUMN_PRUNE = f"""
SELECT listed.table_name, column_name, count(r) > 0 AS dropped, min_by(column_a, place) AS caused_by
FROM (VALUES {_MEASURE_VALUES}) listed(table_name, column_name)
    LEFT JOIN ({_correlations_sql("client_id IN (SELECT id FROM client_details)")}) pairs
    ON pairs.table_name = listed.table_name AND column_b = column_name AND abs(r) > 0.8
GROUP BY ALL"""

TYPED_AGGREGATE = f"""{WITH_ACTIVITY},
redundant AS (
    SELECT unnest([column_b || '_sum', column_b || '_count']) AS feature
    FROM ({_correlations_sql("true")}) WHERE table_name = 'selections_hourly' AND abs(r) > 0.8),
per_client AS (
    SELECT client_id, {_all_aggregates_sql(*_MEASURES["selections"], "is_live")}
    FROM selections GROUP BY client_id)
SELECT * FROM per_client
    UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE client_id)))
WHERE feature NOT IN (SELECT feature FROM redundant)"""
