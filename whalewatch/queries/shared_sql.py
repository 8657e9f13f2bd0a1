"""DuckDB SQL fragments shared by the `<area>_sql` modules.

The SQL favours clarity over scalability, using plain range joins and unpartitioned windows.
It shares no code or constants with the Spark queries, so each independently validates the other.
"""

from __future__ import annotations


def to_decimal(amount: str) -> str:
    """Return SQL that casts an amount to DECIMAL(18, 2), rounding half away from zero."""
    return f"CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18, 2))"


def to_utc_timestamp(column: str) -> str:
    """Return SQL that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def try_parse_timestamp(column: str) -> str:
    """Return SQL that parses a string as a timezone-naive UTC timestamp, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_pattern = (
        rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(\.\d{{1,6}})?(Z| UTC|[+-]\d\d:\d\d)?)?"
    )
    offset_minutes = rf"""CASE WHEN regexp_matches({trimmed}, '[+-]\d\d:\d\d$')
        THEN if({trimmed}[-6] = '-', -1, 1) * ({trimmed}[-5:-4]::INT * 60 + {trimmed}[-2:]::INT)
        ELSE 0 END"""
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d{{4}} {time_pattern}')
            THEN try_strptime({trimmed}, '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match({trimmed}, '{iso_pattern}') AND NOT starts_with({trimmed}, '0000')
            THEN TRY_CAST(regexp_replace({trimmed}, '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - to_minutes({offset_minutes})
        END"""


def quantile_threshold_sql(relation: str) -> str:
    """Return a single-row query for the exact 95th percentile of `total`, aliased `threshold`."""
    return f"""SELECT min(total) + (max(total) - min(total)) * min(position % 1) AS threshold
        FROM (SELECT total, row_number() OVER (ORDER BY total) - 1 AS place,
                     0.95 * (count(*) OVER () - 1) AS position FROM {relation})
        WHERE place IN (floor(position), ceil(position))"""


def bins(edges: str) -> str:
    """Return a query with one row (`lo`, `hi`, `is_last`) per pair of consecutive bin edges."""
    return f"""SELECT edges[i] AS lo, edges[i + 1] AS hi, i + 1 = len(edges) AS is_last
        FROM (SELECT edges, unnest(range(1, len(edges))) AS i FROM (SELECT {edges} AS edges))"""


def in_bin(value: str) -> str:
    """Return a predicate that checks whether `value` falls in a bin produced by `bins`."""
    return f"({value} >= lo AND ({value} < hi OR is_last AND {value} = hi))"


def explode_periods(relation: str) -> str:
    """Return a query that explodes each row into one row per period containing its time `t`."""
    return f"""SELECT * FROM (
        SELECT *,
            unnest(['AllTime', 'YearMonth', 'YearQuarter', 'HalfYear', 'FullYear']) AS time_scale,
            unnest(['All Time', strftime(t, '%Y-%m'), year(t) || '-Q' || quarter(t),
                    year(t) || '-H' || (month(t) + 5) // 6, strftime(t, '%Y')]) AS period_label
        FROM {relation}) WHERE period_label IS NOT NULL"""


# Starts a WITH clause with the CTEs most queries need; DuckDB skips unreferenced CTEs.
WITH_FINANCE = f"""WITH
payments AS (
    SELECT client_id, {to_utc_timestamp("timestamp_hour")} AS t, deposit_eur, withdrawal_eur,
        coalesce({to_decimal("deposit_eur")}, 0) AS amount
    FROM finance_hourly WHERE client_id IS NOT NULL),
totals AS (SELECT client_id, sum(amount) AS total FROM payments GROUP BY ALL),
nonzero AS (SELECT * FROM totals WHERE total <> 0),
bar AS ({quantile_threshold_sql("totals")}),
nonzero_bar AS ({quantile_threshold_sql("nonzero")}),
outcomes AS (SELECT *, total > (SELECT threshold FROM bar) AS label FROM totals),
high_rollers AS (SELECT * FROM nonzero WHERE total > (SELECT threshold FROM nonzero_bar)),
anchors AS (
    SELECT client_id, min(t) AS ftd, list(t ORDER BY t NULLS LAST)[2] AS std
    FROM payments GROUP BY ALL),
cutoffs AS (
    SELECT client_id,
        unnest(['ftd_0w', 'ftd_2w', 'ftd_4w', 'ftd_6w', 'ftd_8w', 'std_0w', 'std_4w']) AS horizon,
        unnest([ftd, ftd + to_days(14), ftd + to_days(28), ftd + to_days(42), ftd + to_days(56),
                std, std + to_days(28)]) AS cutoff
    FROM anchors),
early AS (
    SELECT client_id, horizon, cutoff, sum(amount) FILTER (WHERE t < cutoff) AS earlier
    FROM cutoffs JOIN payments USING (client_id) GROUP BY ALL),
eligible AS (
    SELECT * FROM early JOIN outcomes USING (client_id)
    WHERE NOT (label AND coalesce(earlier > (SELECT threshold FROM bar), false))),
running AS (
    SELECT client_id, t, sum(amount) OVER (PARTITION BY client_id ORDER BY t) AS so_far
    FROM payments WHERE t IS NOT NULL),
crossings AS (
    SELECT client_id, min(t) AS crossed_at
    FROM running WHERE so_far > (SELECT threshold FROM bar) GROUP BY ALL),
attainment AS (
    SELECT client_id, ftd,
        min(t) FILTER (WHERE so_far >= (SELECT threshold FROM nonzero_bar)) AS reached_at,
        floor((epoch_us(reached_at) - epoch_us(ftd)) / 86400e6) / 30 AS months_taken
    FROM high_rollers JOIN anchors USING (client_id) LEFT JOIN running USING (client_id)
    GROUP BY client_id, ftd),
registrations AS (
    SELECT id AS client_id, {try_parse_timestamp("created")} AS registered_at FROM client_details),
lags AS (
    SELECT client_id, registered_at, ftd, std,
        floor((epoch_us(ftd) - epoch_us(registered_at)) / 86400e6)::BIGINT AS days_to_ftd,
        floor((epoch_us(std) - epoch_us(registered_at)) / 86400e6)::BIGINT AS days_to_std
    FROM anchors LEFT JOIN registrations USING (client_id))"""
