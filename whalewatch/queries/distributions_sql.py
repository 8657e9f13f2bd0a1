"""DuckDB SQL equivalents of the queries in `whalewatch.queries.distributions`."""

from whalewatch.queries.shared_sql import (
    WITH_FINANCE,
    bins,
    explode_periods,
    to_decimal,
    in_bin,
    to_utc_timestamp,
)

_AMOUNT_BINS = bins("[1::BIGINT << n FOR n IN range(20)]")

VALUE_COUNTS = """
SELECT column_name, category, count(*) AS client_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT
        AS count_rank
FROM (SELECT client_gender, language_code, status_name, region_name FROM client_details)
    UNPIVOT (category FOR column_name IN (client_gender, language_code, status_name, region_name))
GROUP BY column_name, category"""

TOP_REGION_SHARE = f"""
SELECT category AS region_name, count_rank, client_count,
    100 * client_count / sum(client_count) OVER () AS share_pct
FROM ({VALUE_COUNTS}) WHERE column_name = 'region_name' AND count_rank <= 5"""

AGE_HISTOGRAM = f"""
SELECT lo::INT AS lo, hi::INT AS hi, count(age) AS client_count
FROM ({bins("range(0, 100, 5)")}) LEFT JOIN client_details ON {in_bin("age")} GROUP BY ALL"""

SESSIONS_PER_CLIENT = """
SELECT client_id, count(*) AS session_count
FROM client_sessions WHERE client_id IS NOT NULL GROUP BY ALL"""

SESSION_COUNT_HISTOGRAM = f"""
SELECT lo, hi, count(session_count) AS client_count
FROM ({bins("[1::BIGINT << n FOR n IN range(16)]")})
    LEFT JOIN ({SESSIONS_PER_CLIENT}) ON {in_bin("session_count")}
GROUP BY ALL"""

CLIENT_TOTAL_HISTOGRAMS = f"""{WITH_FINANCE},
paid_out AS (SELECT sum({to_decimal("withdrawal_eur")}) AS total FROM payments GROUP BY client_id)
SELECT 'deposits' AS series, lo, hi, count(total) AS client_count
FROM ({_AMOUNT_BINS}) LEFT JOIN totals ON {in_bin("total")} GROUP BY ALL
UNION ALL
SELECT 'withdrawals', lo, hi, count(total)
FROM ({_AMOUNT_BINS}) LEFT JOIN paid_out ON {in_bin("total")} GROUP BY ALL"""

BALANCE_HISTOGRAM = f"""
SELECT lo, hi, count(balance) AS row_count
FROM ({_AMOUNT_BINS})
    LEFT JOIN client_kpi ON {in_bin("balance")} AND {to_utc_timestamp("kpi_date")}::DATE = '2022-01-01'
GROUP BY ALL"""

MONTHLY_DEPOSITS = f"""
SELECT strftime({to_utc_timestamp("timestamp_hour")}, '%Y-%m') AS year_month,
    coalesce(sum({to_decimal("deposit_eur")}), 0)::DOUBLE AS total_deposit
FROM finance_hourly WHERE timestamp_hour IS NOT NULL GROUP BY ALL"""

_PERIOD_AMOUNTS = f"""
SELECT time_scale, period_label, client_id, sum(amount)::DOUBLE AS deposit_amount,
    coalesce(sum({to_decimal("deposit_eur")} - {to_decimal("withdrawal_eur")}), 0)::DOUBLE AS net_amount,
    count(*) OVER (PARTITION BY time_scale, period_label) AS period_clients
FROM ({explode_periods("payments")}) GROUP BY time_scale, period_label, client_id"""

PERIOD_CLIENT_AMOUNTS = WITH_FINANCE + _PERIOD_AMOUNTS

NET_AMOUNT = f"""{WITH_FINANCE}
SELECT client_id, strftime(t, '%Y-%m') AS year_month,
    sum(amount - coalesce({to_decimal("withdrawal_eur")}, 0))::DOUBLE AS net_amount
FROM payments WHERE t IS NOT NULL GROUP BY ALL"""

PERIOD_DISTRIBUTION = f"""{WITH_FINANCE},
amounts AS (
    SELECT time_scale, period_label, period_clients, unnest(['deposit', 'net']) AS series,
        unnest([deposit_amount, net_amount]) AS amount
    FROM ({_PERIOD_AMOUNTS})),
counted AS (
    SELECT time_scale, period_label, series, lo, hi,
        count(*) FILTER (WHERE {in_bin("amount")}) AS client_count, period_clients AS sample_count
    FROM amounts, ({_AMOUNT_BINS}) GROUP BY ALL)
SELECT *, 100 * client_count
    / nullif(sum(client_count) OVER (PARTITION BY time_scale, period_label, series), 0) AS pct
FROM counted"""

PERCENTILE_BAND_TOTALS = f"""{WITH_FINANCE},
positions AS (
    SELECT i, 0.05 * i * (SELECT count(*) - 1 FROM totals) AS position FROM range(21) r(i)),
places AS (SELECT total, row_number() OVER (ORDER BY total) - 1 AS place FROM totals),
edges AS (
    SELECT i, min(total) + (max(total) - min(total)) * (position % 1) AS edge
    FROM positions LEFT JOIN places ON place IN (floor(position), ceil(position))
    GROUP BY i, position)
SELECT b.i::INT AS band, a.edge::DOUBLE AS lo, b.edge::DOUBLE AS hi, count(total) AS client_count,
    coalesce(sum(total), 0)::DOUBLE AS band_total
FROM edges a JOIN edges b ON b.i = a.i + 1 LEFT JOIN totals ON total > a.edge AND total <= b.edge
GROUP BY ALL"""

CUMULATIVE_COHORT_CURVE = f"""{WITH_FINANCE},
reached AS (
    SELECT 'registration' AS milestone, registered_at AS t FROM registrations
    UNION ALL SELECT 'ftd', ftd FROM anchors UNION ALL SELECT 'std', std FROM anchors),
monthly AS (
    SELECT milestone, strftime(t, '%Y-%m') AS year_month, count(*) AS client_count
    FROM reached WHERE t IS NOT NULL GROUP BY ALL)
SELECT *, (sum(client_count) OVER so_far)::BIGINT AS cumulative_count,
    sum(client_count) OVER so_far / sum(client_count) OVER whole AS cumulative_share,
    1 - sum(client_count) OVER so_far / sum(client_count) OVER whole AS remaining_share,
    (count(*) OVER whole - count(*) OVER so_far)::INT AS later_months
FROM monthly
WINDOW whole AS (PARTITION BY milestone), so_far AS (PARTITION BY milestone ORDER BY year_month)"""

REGISTRATION_LAG = f"""{WITH_FINANCE}
SELECT 'ftd' AS anchor, lo::INT AS lo, hi::INT AS hi, count(days_to_ftd) AS client_count
FROM ({bins("range(20)")}) LEFT JOIN lags ON {in_bin("days_to_ftd")} GROUP BY ALL
UNION ALL
SELECT 'std', lo::INT, hi::INT, count(days_to_std)
FROM ({bins("range(0, 40, 2)")}) LEFT JOIN lags ON {in_bin("days_to_std")} GROUP BY ALL"""

THRESHOLD_ATTAINMENT_CURVE = f"""{WITH_FINANCE},
counted AS (
    SELECT lo::INT AS lo, hi::INT AS hi, count(months_taken) AS client_count
    FROM ({bins("range(-1, 24)")}) LEFT JOIN attainment ON {in_bin("months_taken")} GROUP BY ALL)
SELECT *, 100 * client_count / nullif(sum(client_count) OVER (), 0) AS pct_in_range,
    100 * sum(client_count) OVER (ORDER BY lo) / nullif(sum(client_count) OVER (), 0)
        AS cumulative_pct,
    100 * client_count / nullif((SELECT count(*) FROM attainment), 0) AS pct_of_all
FROM counted"""
