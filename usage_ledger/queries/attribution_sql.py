"""DuckDB reference SQL for the attribution queries."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    latest_events_sql,
    facts,
    published,
    drop_nulls_sql,
)

_DIMENSION_JOINS = """LEFT JOIN dim_account USING (account_id) LEFT JOIN dim_region USING (region_code)
    LEFT JOIN dim_service USING (service_name)"""
_EVENTS_WITH_MONTH = f"""(SELECT *, date_trunc('month', usage_date)::DATE AS usage_month FROM {latest_events_sql()}
    WHERE usage_date IS NOT NULL)"""

MERGE_ACCOUNT_UPDATES = """
WITH latest AS (
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT account_id, latest.org, latest.billing_owner, latest.region_code, changed_at,
    CASE WHEN stored.account_id IS NULL THEN 'inserted'
         WHEN latest.org IS DISTINCT FROM stored.org OR latest.billing_owner IS DISTINCT FROM stored.billing_owner
           OR latest.region_code IS DISTINCT FROM stored.region_code THEN 'updated'
         ELSE 'unchanged' END AS action
FROM latest LEFT JOIN dim_account AS stored USING (account_id)
UNION ALL
SELECT account_id, org, billing_owner, region_code, NULL, 'unchanged'
FROM dim_account ANTI JOIN latest USING (account_id)
"""

CHECK_DIMENSION_KEYS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {key} AS key_value,
        CASE WHEN {key} IS NULL THEN 'null_key' WHEN event_id IS NULL THEN 'unused' ELSE 'missing' END AS problem,
        count(event_id) AS event_count, coalesce(sum(cents), 0) / 100 AS total_cost_usd
    FROM {latest_events_sql()} FULL JOIN dim_{dimension} AS listed USING ({key})
    WHERE event_id IS NULL OR listed.{key} IS NULL GROUP BY ALL"""
    for dimension, key in {"account": "account_id", "service": "service_name"}.items()
)

ENRICH_FACTS = f"""
SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd,
    org, billing_owner, region_code, geography, service_category, pricing_model
FROM {facts()} {_DIMENSION_JOINS}
"""

COST_BY_ORG_MONTH = f"""
WITH monthly AS (
    SELECT org, billing_owner, usage_month, count(DISTINCT account_id) AS account_count, sum(cents) AS cents
    FROM {_EVENTS_WITH_MONTH} LEFT JOIN dim_account USING (account_id) GROUP BY ALL
)
SELECT this.* EXCLUDE (cents), this.cents / 100 AS total_cost_usd, before.cents / 100 AS previous_cost_usd,
    CASE WHEN before.cents > 0 THEN 100 * (this.cents - before.cents) / before.cents END AS change_pct
FROM monthly AS this LEFT JOIN monthly AS before
  ON before.org IS NOT DISTINCT FROM this.org AND before.billing_owner IS NOT DISTINCT FROM this.billing_owner
 AND before.usage_month + INTERVAL 1 MONTH = this.usage_month
"""

COST_BY_REGION_AND_PRICING = f"""
WITH mix AS (
    SELECT usage_month, geography, service_category, pricing_model, sum(cents) AS cents
    FROM {_EVENTS_WITH_MONTH} {_DIMENSION_JOINS} GROUP BY ALL
)
SELECT * EXCLUDE (cents), cents / 100 AS total_cost_usd,
    CASE WHEN sum(cents) OVER area > 0 THEN cents / sum(cents) OVER area END AS cost_share
FROM mix WINDOW area AS (PARTITION BY usage_month, geography)
"""

TOP_ACCOUNTS_PER_SERVICE = f"""
WITH spend AS (SELECT usage_month, service_name, account_id, sum(cents) AS cents FROM {_EVENTS_WITH_MONTH} GROUP BY ALL)
SELECT usage_month, service_name, (row_number() OVER (market ORDER BY cents DESC, account_id))::INT AS spend_rank,
    account_id, cents / 100 AS total_cost_usd,
    CASE WHEN sum(cents) OVER market > 0 THEN cents / sum(cents) OVER market END AS cost_share
FROM {drop_nulls_sql("spend")} WINDOW market AS (PARTITION BY usage_month, service_name)
QUALIFY spend_rank <= 10
"""

EVOLVE_ACCOUNT_DIMENSION = f"""
SELECT account_id, usage_date, cents / 100 AS total_cost_usd, org, billing_owner,
    if(changed_at IS NULL, NULL, region_code) AS region_code
FROM {published()} LEFT JOIN ({MERGE_ACCOUNT_UPDATES}) USING (account_id)
"""

COST_BY_OWNERSHIP_PERIOD = f"""
WITH costs AS (FROM {latest_events_sql(ALL_EVENTS)} WHERE account_id IS NOT NULL AND usage_date IS NOT NULL), states AS (
    SELECT account_id, NULL::DATE AS valid_from, org, billing_owner
    FROM (SELECT account_id FROM costs UNION SELECT account_id FROM account_updates)
    FULL JOIN dim_account USING (account_id)
    UNION ALL
    SELECT account_id, changed_at::DATE AS day, org, billing_owner FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY changed_at DESC, update_id DESC) = 1
), changes AS (
    FROM states WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL OR org IS DISTINCT FROM lag(org) OVER in_time
        OR billing_owner IS DISTINCT FROM lag(billing_owner) OVER in_time
), periods AS (
    SELECT account_id, (row_number() OVER in_time)::INT AS period_no, org, billing_owner, valid_from,
        lead(valid_from) OVER in_time - 1 AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
)
SELECT periods.*, coalesce(sum(cents), 0) / 100 AS total_cost_usd
FROM periods LEFT JOIN costs ON costs.account_id = periods.account_id
    AND usage_date BETWEEN coalesce(valid_from, DATE '-infinity') AND coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
"""
