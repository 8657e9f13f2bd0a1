"""DuckDB reference SQL for the `whalewatch.queries.modelling` queries that need no fitted model."""

from whalewatch.queries.features_sql import WITH_ACTIVITY
from whalewatch.queries.shared_sql import WITH_FINANCE, to_decimal


def _sum_last_60_days(source: str, value_expr: str) -> str:
    return f"""(SELECT sum(coalesce({value_expr}, 0)) FROM {source}
        WHERE {source}.client_id = eligible.client_id
            AND t BETWEEN cutoff - to_days(60) AND cutoff)"""


TRAINING_SET = f"""{WITH_ACTIVITY}
SELECT client_id, horizon, label, age, coalesce(client_gender, 'missing') AS client_gender,
    coalesce(region_name, 'missing') AS region_name,
    {_sum_last_60_days("finance", to_decimal("deposit_eur"))}::DOUBLE AS deposit_eur_sum,
    {_sum_last_60_days("bets", to_decimal("stake_eur"))}::DOUBLE AS stake_eur_sum,
    {_sum_last_60_days("selections", "selection_count")}::BIGINT AS selection_count_sum,
    {_sum_last_60_days("casino", to_decimal("bet_eur"))}::DOUBLE AS bet_eur_sum,
    {_sum_last_60_days("sessions", "(session_token IS NOT NULL)::INT")}::BIGINT AS session_token_count,
    bonus_count, bonus_eur, coalesce(bonus_kind, 'missing') AS bonus_kind
FROM eligible JOIN client_details ON id = client_id
    LEFT JOIN bonus_usage USING (client_id, horizon)"""

HOLDOUT_SPLIT = f"""{WITH_FINANCE}
SELECT *, if(is_listed AND std >= '2023-05-01' AND std < '2023-07-01', 'holdout', 'train') AS side
FROM (
    SELECT client_id, std,
        coalesce(client_id IN (SELECT client_id FROM validation_cohort), false) AS is_listed
    FROM anchors JOIN client_details ON id = client_id)"""
