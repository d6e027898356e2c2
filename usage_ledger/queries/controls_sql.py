"""DuckDB SQL equivalents of the data quality and audit queries, excluding digest columns."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    EVENT_COLUMNS,
    NEWEST_FIRST,
    OLDEST_FIRST,
    latest_events_sql,
    facts,
    rounded_events_sql,
    account_day_totals_sql,
)

REPORT_BLOCKING_EVENTS = f"""
SELECT {EVENT_COLUMNS}, 'no_event_id' AS reason FROM {rounded_events_sql()} WHERE event_id IS NULL
UNION ALL
SELECT {EVENT_COLUMNS},
    CASE WHEN usage_date IS NULL THEN 'no_usage_date' WHEN account_id IS NULL THEN 'no_account_id'
         WHEN cents < 0 AND sum(cents) OVER (PARTITION BY account_id, usage_date) < 0 THEN 'negative_total'
    END AS reason
FROM {latest_events_sql()} QUALIFY reason IS NOT NULL
"""

VALIDATE_EACH_DAY = f"""
WITH checked AS (SELECT *, true AS present FROM {account_day_totals_sql()}), calendar AS (
    SELECT unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS day FROM checked
    UNION SELECT usage_date FROM checked
), counted AS (
    SELECT day, count(present) AS row_count, count(present) FILTER (account_id IS NULL) AS null_accounts,
        count(*) FILTER (cents < 0) AS negative_totals
    FROM calendar LEFT JOIN checked ON day IS NOT DISTINCT FROM usage_date GROUP BY ALL
)
SELECT day AS usage_date, row_count, null_accounts, negative_totals,
    day IS NOT NULL AND row_count > 0 AND null_accounts + negative_totals = 0 AS passed,
    passed AND day < DATE '2024-03-31' AS data_complete
FROM counted
"""

FIND_ACCOUNT_GAPS = f"""
WITH billed AS (FROM {account_day_totals_sql()} WHERE account_id IS NOT NULL AND usage_date IS NOT NULL), gaps AS (
    SELECT account_id, usage_date + 1 AS gap_start,
        lead(usage_date) OVER (PARTITION BY account_id ORDER BY usage_date) - 1 AS gap_end
    FROM billed QUALIFY gap_end >= gap_start
)
SELECT account_id, gap_start, gap_end, count(*)::INT AS missing_days,
    count(*) FILTER (day NOT IN (SELECT usage_date FROM billed))::INT AS outage_days
FROM (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day FROM gaps)
GROUP BY ALL
"""

RECONCILE_GRAINS = f"""
SELECT usage_date, coalesce(sum(cents), 0) / 100 AS raw_cost_usd,
    coalesce(sum(cents) FILTER (event_id IS NULL), 0) / 100 AS keyless_cost_usd,
    coalesce(sum(cents) FILTER (event_id IS NOT NULL AND place > 1), 0) / 100 AS superseded_cost_usd,
    coalesce(sum(cents) FILTER (event_id IS NOT NULL AND place = 1), 0) / 100 AS event_cost_usd,
    event_cost_usd AS fact_cost_usd, event_cost_usd AS published_cost_usd, true AS balanced
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {NEWEST_FIRST}) AS place FROM {rounded_events_sql()})
GROUP BY usage_date
"""

VERIFY_RECOMPUTATION = f"""
WITH sightings AS (
    SELECT * EXCLUDE (run), count(*) FILTER (run = 1) AS in_first, count(*) FILTER (run = 2) AS in_second
    FROM (SELECT 1 AS run, * FROM {facts()} UNION ALL SELECT 2, * FROM {facts(ALL_EVENTS)}) GROUP BY ALL
)
SELECT usage_date, sum(in_first)::BIGINT AS first_rows, sum(in_second)::BIGINT AS second_rows,
    bool_and(in_first = in_second) AS identical
FROM sightings GROUP BY ALL
"""

EVENT_VERSION_HISTORY = f"""
SELECT {EVENT_COLUMNS}, (row_number() OVER history)::INT AS version_no,
    lead(event_id) OVER history IS NULL AS is_current, lead(ingestion_date) OVER history AS superseded_on,
    (coalesce(cents, 0) - coalesce(lag(cents) OVER history, 0)) / 100 AS cost_change_usd
FROM (SELECT DISTINCT * FROM {rounded_events_sql()} WHERE event_id IS NOT NULL)
WINDOW history AS (PARTITION BY event_id ORDER BY {OLDEST_FIRST})
QUALIFY count(*) OVER (PARTITION BY event_id) > 1
"""

COSTS_AS_KNOWN_ON = " UNION ALL ".join(
    f"""SELECT DATE '{cutoff}' AS cutoff_date, account_id, date_trunc('month', usage_date)::DATE AS usage_month,
        count(*) AS event_count, sum(cents) / 100 AS total_cost_usd
    FROM {latest_events_sql(f"(FROM billing_events WHERE ingestion_date <= DATE '{cutoff}')")}
    WHERE usage_date IS NOT NULL GROUP BY ALL"""
    for cutoff in ("2024-01-01", "2024-02-01", "2024-03-01")
)

# A point-in-time snapshot of the full ledger at the end of each day in the ``days`` table.
_EVENT_SNAPSHOTS = f"""(FROM days JOIN {rounded_events_sql()} ON ingestion_date <= day WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, event_id ORDER BY {NEWEST_FIRST}) = 1)"""

REPORT_RESTATEMENTS = f"""
WITH days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT ingestion_date AS day FROM billing_events WHERE day IS NOT NULL)
), known AS {_EVENT_SNAPSHOTS}, compared AS (
    SELECT account_id, usage_date, day, coalesce(sum(was), 0) AS was, coalesce(sum(now), 0) AS now
    FROM (SELECT account_id, usage_date, day, NULL AS was, cents AS now FROM known
          UNION ALL SELECT account_id, usage_date, next_day, cents, NULL FROM known)
    GROUP BY ALL
)
SELECT account_id, usage_date, day AS restated_on, was / 100 AS old_cost_usd, now / 100 AS new_cost_usd,
    (now - was) / 100 AS change_usd
FROM compared WHERE account_id IS NOT NULL AND day >= usage_date + 2 AND now <> was
"""

PROFILE_ARRIVAL_LAG = f"""
WITH lags AS (
    SELECT ingestion_date - usage_date AS final_lag,
        (SELECT min(ingestion_date) FROM billing_events WHERE event_id = kept.event_id) - usage_date AS first_lag
    FROM {latest_events_sql()} AS kept WHERE final_lag IS NOT NULL
)
SELECT days::INT AS lag_days, (SELECT count(*) FROM lags WHERE first_lag = days) AS first_arrivals,
    (SELECT count(*) FROM lags WHERE final_lag = days) AS final_versions,
    (SELECT count(*) FROM lags WHERE final_lag <= days) / (SELECT count(*) FROM lags) AS settled_share
FROM (SELECT first_lag AS days FROM lags UNION SELECT final_lag FROM lags)
"""

MEASURE_NEXT_DAY_COMPLETENESS = f"""
WITH days AS (SELECT DISTINCT usage_date + 1 AS day FROM billing_events WHERE usage_date IS NOT NULL),
known AS (FROM {_EVENT_SNAPSHOTS} WHERE usage_date + 1 = day),
early AS (SELECT day, count(*) AS events, sum(cents) AS cents FROM known GROUP BY ALL),
settled AS (SELECT usage_date + 1 AS day, count(*) AS events, sum(cents) AS cents FROM {latest_events_sql()} GROUP BY ALL)
SELECT day - 1 AS usage_date,
    coalesce(early.events, 0) AS next_day_events, coalesce(early.cents, 0) / 100 AS next_day_cost_usd,
    coalesce(settled.events, 0) AS final_events, coalesce(settled.cents, 0) / 100 AS final_cost_usd,
    CASE WHEN settled.cents > 0 THEN coalesce(early.cents, 0) / settled.cents END AS known_share
FROM days LEFT JOIN early USING (day) LEFT JOIN settled USING (day)
"""
