"""DuckDB reference SQL for the anomaly queries that have exact results."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    anomalies,
    facts,
    account_day_totals_sql,
    drop_nulls_sql,
)

_ACCOUNT_HISTORY_STATS = f"""(SELECT account_id, max(usage_date) AS latest_date, arg_max(cents, usage_date) AS latest,
    sum(cents) AS summed, count(*) AS days FROM {drop_nulls_sql(account_day_totals_sql())} GROUP BY ALL)"""

DAILY_PERCENT_CHANGE = f"""
WITH known AS {drop_nulls_sql(facts())}, paired AS (
    SELECT today.*, before.usage_date AS last_billed_date, before.cents AS last_billed,
        CASE WHEN before.usage_date + 1 = today.usage_date THEN before.cents END AS previous
    FROM known AS today ASOF LEFT JOIN known AS before
      ON before.account_id = today.account_id AND before.service_name = today.service_name
     AND before.usage_date < today.usage_date
)
SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd, previous / 100 AS previous_cost_usd,
    CASE WHEN previous > 0 THEN 100 * (cents - previous) / previous END AS change_pct,
    last_billed_date, last_billed / 100 AS last_billed_cost_usd
FROM paired
"""

DETECT_COST_ANOMALIES = f"""
SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd, previous / 100 AS previous_cost_usd,
    pct AS change_pct, if(pct > 0, 'increase', 'decrease') AS direction
FROM {anomalies(facts())}
"""

ANOMALIES_CHANGED_BY_LATE_EVENTS = f"""
SELECT account_id, service_name, usage_date,
    CASE WHEN was.pct IS NULL THEN 'raised' WHEN now.pct IS NULL THEN 'withdrawn' ELSE 'revised' END AS status,
    was.pct AS old_change_pct, now.pct AS new_change_pct
FROM {anomalies(facts())} AS was
FULL JOIN {anomalies(facts(ALL_EVENTS))} AS now USING (account_id, service_name, usage_date)
WHERE status <> 'revised' OR was.cents * now.previous <> now.cents * was.previous
"""

DRILL_DOWN_ACCOUNT_SPIKES = f"""
WITH daily AS {account_day_totals_sql()}, spikes AS (
    SELECT today.account_id, today.usage_date AS day, today.cents - before.cents AS jump
    FROM daily AS today JOIN daily AS before
      ON before.account_id = today.account_id AND before.usage_date + 1 = today.usage_date
    WHERE before.cents > 0 AND 2 * today.cents >= 3 * before.cents
), parts AS (
    SELECT account_id, day, service_name, jump, coalesce(sum(cents) FILTER (usage_date = day), 0) AS now,
        coalesce(sum(cents) FILTER (usage_date < day), 0) AS was
    FROM spikes JOIN {facts()} USING (account_id) WHERE usage_date IN (day, day - 1) GROUP BY ALL
)
SELECT account_id, day AS usage_date, service_name, now / 100 AS total_cost_usd, was / 100 AS previous_cost_usd,
    (now - was) / 100 AS change_usd, (now - was) / jump AS change_share
FROM parts
"""

FLAG_LATEST_DAY = f"""
SELECT account_id, latest_date, latest / 100 AS latest_cost_usd, summed / (100 * days) AS mean_cost_usd,
    100 * (latest * days - summed) / nullif(summed, 0) + 0 AS increase_pct,
    2 * latest * days > 3 * summed AS anomaly_detected
FROM {_ACCOUNT_HISTORY_STATS}
"""

NARRATE_FLAGGED_ACCOUNTS = rf"""
WITH flagged AS (
    SELECT account_id, latest, (2 * summed + days) // (2 * days) AS mean,
        (2000 * (latest * days - summed) + summed) // (2 * summed) AS tenths
    FROM {_ACCOUNT_HISTORY_STATS} WHERE summed > 0 AND 2 * latest * days > 3 * summed
)
SELECT account_id, concat(
    e'Daily cost anomaly detected.\n\nHistorical average daily cost: $', mean::DECIMAL(30) * 0.01,
    e'\nLatest daily cost: $', latest::DECIMAL(30) * 0.01, e'\nIncrease over baseline: ', tenths::DECIMAL(30) * 0.1,
    e'%\n\nThe dataset represents aggregated cloud service spend.') AS narrative
FROM flagged
"""

DETECT_TRAILING_BASELINE_SPIKES = f"""
WITH daily AS {drop_nulls_sql(account_day_totals_sql())}, paired AS (
    SELECT today.*, sum(before.cents) AS summed, count(*) AS days
    FROM daily AS today JOIN daily AS before
      ON before.account_id = today.account_id AND today.usage_date - before.usage_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT account_id, usage_date, cents / 100 AS total_cost_usd, summed / (100 * days) AS baseline_cost_usd,
    days::INT AS baseline_days, 100 * (cents * days - summed) / summed AS increase_pct
FROM paired WHERE summed > 0 AND 2 * cents * days > 3 * summed
"""

BASELINE_WITHOUT_SPIKES = f"""
WITH RECURSIVE trimming(account_id, days, kept, trims) AS (
    SELECT account_id, count(*), list(cents), 0 FROM {drop_nulls_sql(account_day_totals_sql())} WHERE cents > 0 GROUP BY account_id
    UNION ALL
    SELECT account_id, days, [c FOR c IN kept IF 2 * c * len(kept) <= 3 * list_sum(kept)], trims + 1
    FROM trimming WHERE 2 * list_max(kept) * len(kept) > 3 * list_sum(kept)
)
SELECT account_id, len(kept)::INT AS kept_days, (days - len(kept))::INT AS removed_days, trims AS rounds,
    list_sum(kept) / (100 * len(kept)) AS baseline_cost_usd
FROM trimming QUALIFY trims = max(trims) OVER (PARTITION BY account_id)
"""
