"""DuckDB SQL equivalents of the ledger queries, excluding run timestamp columns."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    EVENT_COLUMNS,
    latest_events_sql,
    facts,
    published,
    parse_date_sql,
    rounded_events_sql,
    account_day_totals_sql,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

PARSE_BILLING_LINES = rf"""
WITH split AS (
    SELECT *, regexp_full_match(line || ',', '({_FIELD_PATTERN},){{6}}') AS six_fields,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS f
    FROM billing_lines
), checked AS (
    SELECT *, {parse_date_sql("f[2]")} AS used, {parse_date_sql("f[6]")} AS ingested,
        CASE WHEN line = '' THEN 'blank'
             WHEN NOT six_fields THEN 'bad_fields'
             WHEN f = ['event_id', 'usage_date', 'account_id', 'service_name', 'cost_usd', 'ingestion_date']
                 THEN 'header'
             WHEN (f[2] IS NOT NULL AND used IS NULL) OR (f[6] IS NOT NULL AND ingested IS NULL) THEN 'bad_date'
             WHEN NOT regexp_full_match(f[5], '-?\d+(\.\d+)?') THEN 'bad_cost'
             ELSE 'ok' END AS status
    FROM split
)
SELECT file_name, line_no, status,
    if(status = 'ok', f[1], NULL) AS event_id, if(status = 'ok', used, NULL) AS usage_date,
    if(status = 'ok', f[3], NULL) AS account_id, if(status = 'ok', f[4], NULL) AS service_name,
    if(status = 'ok', try_cast(f[5] AS DOUBLE), NULL) AS cost_usd,
    if(status = 'ok', ingested, NULL) AS ingestion_date
FROM checked
"""

_FILE_EVENTS = f"({PARSE_BILLING_LINES})"
_ACCOUNT_DAY_COLUMNS = "account_id, usage_date, cents / 100 AS total_cost_usd"

NORMALIZE_BILLING_FILES = (
    f"SELECT {EVENT_COLUMNS} FROM {latest_events_sql(_FILE_EVENTS)}"
)

NORMALIZE_EVENTS = f"SELECT {EVENT_COLUMNS} FROM {latest_events_sql()}"

AGGREGATE_SERVICE_DAY = f"SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd FROM {facts()}"

WRITE_DAILY_PARTITIONS = f"""
SELECT usage_date, count(*) AS row_count, sum(cents) / 100 AS total_cost_usd FROM {facts()} GROUP BY ALL
"""

PUBLISH_ACCOUNT_DAY = f"SELECT {_ACCOUNT_DAY_COLUMNS}, true AS data_complete FROM {account_day_totals_sql()}"

VALIDATE_PUBLISHED_COSTS = f"""
WITH checked AS {account_day_totals_sql()}, counted(check_name, violations) AS (
    SELECT 'null_account_id', count(*) FROM checked WHERE account_id IS NULL
    UNION ALL SELECT 'null_usage_date', count(*) FROM checked WHERE usage_date IS NULL
    UNION ALL SELECT 'negative_total', count(*) FROM checked WHERE cents < 0
    UNION ALL SELECT 'empty_table', (count(*) = 0)::BIGINT FROM checked
)
SELECT *, (SELECT count(*) FROM checked) AS rows_checked, violations = 0 AS passed FROM counted
"""

RUN_STAGES_FROM_FILES = f"SELECT {_ACCOUNT_DAY_COLUMNS}, true AS data_complete FROM {account_day_totals_sql(_FILE_EVENTS)}"

RUN_DAILY_CLOSE = (
    f"SELECT {_ACCOUNT_DAY_COLUMNS}, true AS data_complete FROM {published()}"
)

RESUME_DAILY_CLOSE = f"""
WITH second AS {published(ALL_EVENTS, "2024-04-02")}
SELECT {_ACCOUNT_DAY_COLUMNS}, DATE '2024-04-02' AS run_date FROM second
UNION ALL
SELECT {_ACCOUNT_DAY_COLUMNS}, DATE '2024-03-31' FROM {published()}
WHERE usage_date NOT IN (SELECT usage_date FROM second)
  AND usage_date IN (SELECT usage_date FROM {latest_events_sql(ALL_EVENTS)})
"""

COUNT_STAGE_ROWS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count, coalesce(sum(cents), 0) / 100 AS total_cost_usd FROM {relation}"
    for stage, relation in {
        "raw": rounded_events_sql(),
        "quarantined": f"{rounded_events_sql()} WHERE event_id IS NULL",
        "normalized": latest_events_sql(),
        "facts": facts(),
        "account_days": account_day_totals_sql(),
        "published": published(),
    }.items()
)

QUERY_CATALOG_DATE_RANGE = f"""
SELECT account_id, service_name, count(*) AS billed_days, sum(cents) / 100 AS total_cost_usd
FROM {facts()} WHERE usage_date BETWEEN DATE '2024-02-23' AND DATE '2024-03-07' GROUP BY ALL
"""

LOAD_WAREHOUSE = f"SELECT {_ACCOUNT_DAY_COLUMNS} FROM {published()}"

REFRESH_WAREHOUSE = f"""
SELECT account_id, usage_date,
    CASE WHEN was.account_id IS NULL THEN 'insert' WHEN now.account_id IS NULL THEN 'delete'
         ELSE 'update' END AS action,
    was.total_cost_usd AS old_cost_usd, now.total_cost_usd AS new_cost_usd
FROM ({LOAD_WAREHOUSE}) AS was FULL JOIN ({RESUME_DAILY_CLOSE}) AS now USING (account_id, usage_date)
WHERE action <> 'update' OR old_cost_usd IS DISTINCT FROM new_cost_usd
"""
