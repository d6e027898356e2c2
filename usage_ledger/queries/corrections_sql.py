"""DuckDB SQL equivalents of the correction queries, each implemented as a full recomputation."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    EVENT_COLUMNS,
    latest_events_sql,
    facts,
    published,
    rounded_events_sql,
)
from usage_ledger.queries.ledger_sql import RESUME_DAILY_CLOSE

_CHANGE_CTES = f"""
before AS {latest_events_sql()}, after AS {latest_events_sql(ALL_EVENTS)},
leaving AS (FROM before EXCEPT FROM after), arriving AS (FROM after EXCEPT FROM before),
touched AS (SELECT usage_date FROM leaving UNION SELECT usage_date FROM arriving)
"""

APPEND_RAW_EVENTS = f"""
SELECT delivery, ingestion_date, count(*) AS row_count, sum(cents) / 100 AS total_cost_usd
FROM (SELECT 'base' AS delivery, * FROM {rounded_events_sql()} UNION ALL SELECT 'late', * FROM {rounded_events_sql("late_events")})
GROUP BY ALL
"""

MERGE_LATE_EVENTS = f"""
WITH {_CHANGE_CTES}
SELECT {EVENT_COLUMNS},
    CASE WHEN event_id IN (SELECT event_id FROM leaving) THEN 'updated'
         WHEN event_id IN (SELECT event_id FROM arriving) THEN 'inserted' ELSE 'unchanged' END AS action
FROM after
"""

FIND_AFFECTED_DAYS = f"""
WITH {_CHANGE_CTES}, moved AS (
    SELECT usage_date, count(*) FILTER (sign < 0) AS events_out, count(*) FILTER (sign > 0) AS events_in,
        coalesce(sum(sign * cents), 0) / 100 AS cost_change_usd
    FROM (SELECT -1 AS sign, * FROM leaving UNION ALL SELECT 1, * FROM arriving) GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM after WHERE after.usage_date IS NOT DISTINCT FROM moved.usage_date) AS emptied
FROM moved
"""

OVERWRITE_AFFECTED_PARTITIONS = f"""
WITH {_CHANGE_CTES}
SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd,
    EXISTS (FROM touched WHERE touched.usage_date IS NOT DISTINCT FROM fact.usage_date) AS rewritten
FROM {facts(ALL_EVENTS)} AS fact
"""

REPROCESS_ROLLING_WINDOW = f"""
WITH both_runs AS (
    SELECT *, coalesce(usage_date BETWEEN DATE '2024-01-03' AND DATE '2024-04-02', false) AS in_window,
        in_window = is_true AS is_stored
    FROM (SELECT false AS is_true, * FROM {facts()} UNION ALL SELECT true, * FROM {facts(ALL_EVENTS)})
)
SELECT usage_date, in_window, count(*) FILTER (is_stored) AS row_count,
    coalesce(sum(cents) FILTER (is_stored), 0) / 100 AS total_cost_usd,
    coalesce(sum(cents * (is_true::INT - is_stored::INT)), 0) / 100 AS unapplied_cost_usd
FROM both_runs WHERE is_true OR is_stored GROUP BY ALL
"""

BACKFILL_LATE_EVENTS = f"""
WITH {_CHANGE_CTES},
recomputed AS (FROM touched WHERE usage_date BETWEEN DATE '2024-03-03' AND DATE '2024-04-01'),
replaced AS (FROM {published(ALL_EVENTS, "2024-04-02")} WHERE usage_date IN (FROM recomputed)),
removed AS (FROM recomputed EXCEPT SELECT usage_date FROM after)
SELECT account_id, usage_date, cents / 100 AS total_cost_usd, true AS rewritten FROM replaced
UNION ALL
SELECT account_id, usage_date, cents / 100, false FROM {published()}
WHERE usage_date NOT IN (SELECT usage_date FROM replaced UNION FROM removed)
"""

RUN_INCREMENTAL_CLOSE = f"SELECT * EXCLUDE (run_date) FROM ({RESUME_DAILY_CLOSE})"
