"""DuckDB SQL equivalents of the queries in `whalewatch.queries.deposits`."""

from whalewatch.queries.shared_sql import WITH_FINANCE, to_decimal, to_utc_timestamp

CLIENT_ANCHOR_TABLE = f"{WITH_FINANCE} SELECT * FROM anchors"

FINANCE_WITH_ANCHORS = f"""{WITH_FINANCE}
SELECT client_id, t AS timestamp_hour, deposit_eur, ftd, std
FROM payments JOIN anchors USING (client_id)"""

HORIZON_CUTOFF = f"{WITH_FINANCE} SELECT * FROM cutoffs"

CLIENT_DEPOSIT_TABLE = f"""{WITH_FINANCE}
SELECT client_id, sum(amount)::DOUBLE AS total_deposit,
    coalesce(sum({to_decimal("withdrawal_eur")}), 0)::DOUBLE AS total_withdrawal,
    count(deposit_eur) AS deposit_count, sum(amount) > 1000 AS is_high_roller,
    avg((sum(amount) > 1000)::INT) OVER () AS high_roller_share
FROM payments GROUP BY client_id"""

QUANTILE_THRESHOLD = f"""{WITH_FINANCE}
SELECT 'all' AS population, count(*) AS client_count, avg(total) AS mean_total,
    (SELECT threshold FROM bar)::DOUBLE AS threshold,
    count(*) FILTER (WHERE total > (SELECT threshold FROM bar)) AS clients_above
FROM totals
UNION ALL
SELECT 'nonzero', count(*), avg(total), (SELECT threshold FROM nonzero_bar)::DOUBLE,
    count(*) FILTER (WHERE total > (SELECT threshold FROM nonzero_bar))
FROM nonzero"""

PERCENTILE_LABEL = f"""{WITH_FINANCE}
SELECT client_id, total::DOUBLE AS total_deposit,
    (SELECT threshold FROM bar)::DOUBLE AS threshold, label
FROM outcomes"""

PRE_CUTOFF_TOTALS = f"""{WITH_FINANCE}
SELECT client_id, horizon, cutoff, earlier::DOUBLE AS deposit_before
FROM early WHERE earlier IS NOT NULL"""

ALREADY_QUALIFIED_FILTER = f"""{WITH_FINANCE}
SELECT client_id, horizon, label, earlier::DOUBLE AS deposit_before FROM eligible"""

LATE_RISER_SEGMENT = f"""{WITH_FINANCE}
SELECT client_id, total::DOUBLE AS total_deposit, earlier::DOUBLE AS deposit_before,
    total > 500 AND earlier > 100 AND earlier < 250 AS is_late_riser, total > 567 AS is_over_floor
FROM early JOIN totals USING (client_id)
WHERE horizon = 'std_4w' AND cutoff IS NOT NULL AND (is_late_riser OR is_over_floor)"""

HIGH_ROLLER_EVENTS = f"""{WITH_FINANCE}
SELECT client_id, t AS timestamp_hour, deposit_eur
FROM payments JOIN high_rollers USING (client_id)"""

FIRST_ROW_PER_CLIENT = f"""{WITH_FINANCE}
SELECT client_id, t AS timestamp_hour, deposit_eur, withdrawal_eur FROM payments
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY t NULLS LAST, deposit_eur NULLS LAST, withdrawal_eur NULLS LAST) = 1"""

SORTED_FINANCE_LEDGER = f"""
SELECT row_number() OVER (
        ORDER BY client_id NULLS LAST, f.timestamp_hour NULLS LAST, deposit_eur NULLS LAST
    ) AS row_no,
    client_id, {to_utc_timestamp("timestamp_hour")} AS timestamp_hour, deposit_eur
FROM finance_hourly f"""

RUNNING_TOTAL = f"""{WITH_FINANCE}
SELECT client_id, row_number() OVER w AS row_no, t AS timestamp_hour,
    coalesce(deposit_eur, 0) AS deposit, (sum(amount) OVER w)::DOUBLE AS running_deposit
FROM payments WHERE t IS NOT NULL
WINDOW w AS (
    PARTITION BY client_id ORDER BY t, coalesce(deposit_eur, 0) ROWS UNBOUNDED PRECEDING)"""

_FORWARD_FILL_SELECT = """
SELECT client_id, row_number() OVER w AS row_no, t AS timestamp_hour, deposit_eur,
    last_value(deposit_eur IGNORE NULLS) OVER w AS filled_deposit
FROM payments WHERE t IS NOT NULL
WINDOW w AS (PARTITION BY client_id ORDER BY t, deposit_eur NULLS LAST ROWS UNBOUNDED PRECEDING)"""

FORWARD_FILL = WITH_FINANCE + _FORWARD_FILL_SELECT

FIRST_EXCEEDANCE = f"""{WITH_FINANCE},
sums AS (
    SELECT client_id, timestamp_hour, (SELECT threshold FROM bar) AS threshold,
        sum(coalesce({to_decimal("deposit_eur")}, 0)) OVER w AS plain,
        sum(coalesce({to_decimal("filled_deposit")}, 0)) OVER w AS filled
    FROM ({_FORWARD_FILL_SELECT}) WINDOW w AS (PARTITION BY client_id ORDER BY row_no))
SELECT client_id, min(timestamp_hour) FILTER (WHERE plain > threshold) AS exceeded_at,
    min(timestamp_hour) FILTER (WHERE filled > threshold) AS exceeded_at_filled
FROM totals LEFT JOIN sums USING (client_id) GROUP BY client_id"""

CLIENT_MILESTONE_TABLE = f"""{WITH_FINANCE}
SELECT lags.*, crossed_at AS exceeded_at FROM lags LEFT JOIN crossings USING (client_id)"""

MONTHS_TO_THRESHOLD = f"{WITH_FINANCE} SELECT * FROM attainment"

DEPOSITS_BEFORE_EXCEEDANCE = f"""{WITH_FINANCE},
counted AS (
    SELECT client_id, count(*) AS deposit_count,
        CASE WHEN count(*) <= 79 THEN least(count(*), 78)::INT END AS bin_lo
    FROM payments JOIN crossings USING (client_id)
    WHERE deposit_eur > 0 AND t < crossed_at GROUP BY client_id)
SELECT *, nullif(count(bin_lo) OVER (PARTITION BY bin_lo), 0) AS bin_clients FROM counted"""
