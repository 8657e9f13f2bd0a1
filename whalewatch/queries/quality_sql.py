"""DuckDB reference SQL for the `whalewatch.queries.quality` queries that have exact results."""

from whalewatch.queries.shared_sql import try_parse_timestamp

_ACTIVITY_TABLES = (
    "finance_hourly",
    "bets_hourly",
    "selections_hourly",
    "casino_hourly",
    "client_sessions",
)
_TABLES_WITH_CLIENT_ID = (*_ACTIVITY_TABLES, "client_kpi")

# Defines the `lines` CTE: non-blank lines of the `.json` files, flagged if not a valid JSON object.
WITH_LINES = r"""WITH lines AS (
    SELECT file_path, line_no, line,
        CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END AS is_bad
    FROM (SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT file_path, string_split(file_text, chr(10)) AS parts FROM export_files))
    WHERE ends_with(file_path, '.json') AND regexp_matches(line, '\S'))"""

CORRUPT_FILE_REPORT = f"""{WITH_LINES}
SELECT file_path, if(bool_or(is_bad), 'rejected', 'accepted') AS verdict,
    count(line) AS line_count, count(*) FILTER (WHERE is_bad) AS bad_lines,
    min(line_no) FILTER (WHERE is_bad) AS first_bad_line
FROM export_files LEFT JOIN lines USING (file_path)
WHERE ends_with(file_path, '.json') GROUP BY file_path
UNION ALL
SELECT file_path, 'ignored', NULL, NULL, NULL
FROM export_files WHERE NOT ends_with(file_path, '.json')"""

PARSE_MIXED_TIMESTAMPS = f"""
SELECT session_id, start_time, {try_parse_timestamp("start_time")} AS start_utc,
    {try_parse_timestamp("end_time")} AS end_utc,
    CASE WHEN start_time IS NULL THEN 'missing' WHEN start_utc IS NULL THEN 'unreadable'
        ELSE 'ok' END AS start_state
FROM client_sessions"""

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (cid + 1)::INT AS column_no,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(type) END AS data_type,
        (SELECT count(*) FROM {table}) AS row_count, non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE non_null)
        JOIN pragma_table_info('{table}') ON name = column_name"""
    for table in ("client_details", *_TABLES_WITH_CLIENT_ID)
)

COHORT_RESTRICTED_FACTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(id) AS kept_rows,
        count(DISTINCT id) AS kept_clients, count(*) - count(client_id) AS null_client_rows,
        count(client_id) - count(id) AS unknown_rows,
        count(DISTINCT client_id) - count(DISTINCT id) AS unknown_clients
    FROM {table} LEFT JOIN client_details ON id = client_id"""
    for table in _ACTIVITY_TABLES
)

CLIENT_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS table_a, '{b}' AS table_b, count(DISTINCT client_id) AS clients_a,
        count(DISTINCT client_id) FILTER (WHERE client_id IN (SELECT client_id FROM {b})) AS shared,
        100 * shared / nullif(clients_a, 0) AS shared_pct
    FROM {a}"""
    for a in _TABLES_WITH_CLIENT_ID
    for b in _TABLES_WITH_CLIENT_ID
    if a != b
)
