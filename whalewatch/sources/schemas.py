"""Schemas of the tables exported by a betting site."""

from __future__ import annotations

from collections.abc import Mapping

from whalewatch.functions.literals import quoted

_HOURLY_COLUMNS = {
    "client_id": "bigint",
    "timestamp_hour": "timestamp",
    "partner_id": "bigint",
    "currency_id": "string",
}
_CLIENT_LIST_SCHEMA = {"client_id": "bigint", "note": "string"}

SCHEMAS: dict[str, dict[str, str]] = {
    "client_details": {
        "id": "bigint",
        "created": "string",
        "age": "double",
        "birth_date": "string",
        "client_gender": "string",
        "language_code": "string",
        "status_code": "bigint",
        "status_name": "string",
        "region_name": "string",
        "city": "string",
        "is_verified": "boolean",
        "verification_date": "string",
        "sportsbook_profile_id": "bigint",
    },
    "finance_hourly": {
        **_HOURLY_COLUMNS,
        "deposit_eur": "double",
        "withdrawal_eur": "double",
        "paid_bonus_eur": "double",
        "cashback_eur": "double",
        "deposit_fee_eur": "double",
    },
    "bets_hourly": {
        **_HOURLY_COLUMNS,
        "report_dts": "timestamp",
        "source_name": "string",
        "bet_type_name": "string",
        "stake_eur": "double",
        "bet_count": "bigint",
        "win_eur": "double",
        "cash_stake_eur": "double",
        "tax_eur": "double",
        "is_live": "boolean",
    },
    "selections_hourly": {
        **_HOURLY_COLUMNS,
        "source_name": "string",
        "bet_type_name": "string",
        "selection_count": "bigint",
        "settled_count": "bigint",
        "lost_count": "bigint",
        "avg_odds": "double",
        "is_live": "boolean",
    },
    "casino_hourly": {
        **_HOURLY_COLUMNS,
        "casino_player_id": "bigint",
        "game_id": "bigint",
        "provider_id": "bigint",
        "product_id": "bigint",
        "bonus_id": "bigint",
        "tournament_id": "bigint",
        "tournament_partner_id": "bigint",
        "is_bonus": "boolean",
        "is_rake": "boolean",
        "is_calculated": "boolean",
        "is_rollbacked": "boolean",
        "is_tournament": "boolean",
        "bet_eur": "double",
        "win_eur": "double",
        "spin_count": "bigint",
    },
    "client_sessions": {
        "session_id": "bigint",
        "client_id": "bigint",
        "start_time": "string",
        "end_time": "string",
        "session_token": "string",
        "source_name": "string",
        "login_type": "string",
        "logout_source": "string",
        "device_id": "string",
        "product_name": "string",
        "page_views": "bigint",
        "is_mobile": "boolean",
    },
    "client_kpi": {"client_id": "bigint", "kpi_date": "timestamp", "balance": "double"},
    "bonus_usage": {
        "client_id": "bigint",
        "horizon": "string",
        "bonus_count": "bigint",
        "bonus_eur": "double",
        "bonus_kind": "string",
    },
    "legacy_scores": {"client_id": "bigint", "horizon": "string", "prob": "double"},
    "validation_cohort": _CLIENT_LIST_SCHEMA,
    "override_list": _CLIENT_LIST_SCHEMA,
    "export_files": {"file_path": "string", "file_text": "string"},
}


def as_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )
