"""DuckDB SQL for the streaming queries' results after all input is processed, excluding payloads and latencies."""

from usage_ledger.queries.billing_sql import (
    EVENT_COLUMNS,
    cents,
    latest_events_sql,
    facts,
    json_number,
    json_object,
    json_text,
    parse_date_sql,
    account_day_totals_sql,
)
from usage_ledger.queries.explanations_sql import RULE_BASED_ANSWER
from usage_ledger.queries.ledger_sql import PARSE_BILLING_LINES
from usage_ledger.queries.retrieval_sql import hits

_PARSED_MESSAGES = f"(SELECT *, {json_object('payload')} AS body FROM cost_messages)"

_CHARGES = f"""(SELECT DISTINCT partition_no, offset_no, sent_at, received_at, sent_at::DATE AS usage_date,
    {json_text("account_id")} AS account_id, {json_text("service")} AS service_name,
    {cents(json_number("cost"))} AS cents
    FROM {_PARSED_MESSAGES} WHERE topic = 'cost-events' AND body IS NOT NULL)"""

PRODUCE_COST_MESSAGES = f"""
SELECT 'cost-events' AS topic, account_id, service_name AS service, cents / 100 AS cost FROM {latest_events_sql()}
"""

CONSUME_COST_MESSAGES = f"""
SELECT partition_no, offset_no, {json_text("account_id")} AS account_id, {json_text("service")} AS service,
    {json_number("cost")} AS cost, body IS NULL AS malformed
FROM {_PARSED_MESSAGES} WHERE topic = 'cost-events'
"""

STREAM_LAND_RAW_EVENTS = f"""
SELECT DISTINCT partition_no, offset_no, received_at, {json_text("event_id")} AS event_id,
    {parse_date_sql(json_text("usage_date"))} AS usage_date, {json_text("account_id")} AS account_id,
    {json_text("service_name")} AS service_name, {json_number("cost_usd")} AS cost_usd,
    {parse_date_sql(json_text("ingestion_date"))} AS ingestion_date
FROM {_PARSED_MESSAGES} WHERE topic = 'billing-events' AND body IS NOT NULL
"""

STREAM_DROP_REPEATS = f"""
SELECT DISTINCT * EXCLUDE (partition_no, offset_no, received_at) FROM ({STREAM_LAND_RAW_EVENTS})
WHERE event_id IS NOT NULL
"""

STREAM_UPSERT_EVENTS = (
    f"SELECT {EVENT_COLUMNS} FROM {latest_events_sql(f'({STREAM_LAND_RAW_EVENTS})')}"
)

STREAM_INTO_DAILY_FACTS = f"""
SELECT account_id, service_name, usage_date, cents / 100 AS total_cost_usd
FROM {facts(f"(FROM billing_events UNION ALL BY NAME {STREAM_LAND_RAW_EVENTS})")}
"""

STREAM_BILLING_FILES = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted_lines,
    count(*) FILTER (status IN ('blank', 'header')) AS skipped_lines,
    count(*) FILTER (starts_with(status, 'bad')) AS rejected_lines,
    coalesce(sum({cents("cost_usd")}), 0) / 100 AS accepted_cost_usd
FROM ({PARSE_BILLING_LINES}) GROUP BY ALL
"""

STREAM_DAILY_PREVIEW = f"""
SELECT account_id, service_name, usage_date, count(*) AS message_count, sum(cents) / 100 AS total_cost_usd,
    false AS data_complete
FROM {_CHARGES} GROUP BY ALL
"""

STREAM_CLOSED_DAYS = f"""
SELECT account_id, usage_date,
    count(*) FILTER (NOT late) AS message_count, coalesce(sum(cents) FILTER (NOT late), 0) / 100 AS total_cost_usd,
    count(*) FILTER (late) AS late_count, coalesce(sum(cents) FILTER (late), 0) / 100 AS late_cost_usd
FROM (SELECT *, received_at >= usage_date + 2 AS late FROM {_CHARGES})
WHERE usage_date + 2 <= (SELECT max(received_at) FROM cost_messages WHERE topic = 'cost-events')
GROUP BY ALL
"""

STREAM_HOURLY_ORG_SPEND = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, org, service_category, count(*) AS message_count,
    sum(cents) / 100 AS total_cost_usd
FROM {_CHARGES} LEFT JOIN dim_account USING (account_id) LEFT JOIN dim_service USING (service_name) GROUP BY ALL
"""

STREAM_SPEND_ALERTS = f"""
WITH history AS (
    SELECT account_id, sum(cents) AS summed, count(cents) AS days FROM {account_day_totals_sql()}
    WHERE usage_date < DATE '2024-03-25' GROUP BY ALL
), live AS (SELECT account_id, usage_date, sum(cents) AS cents FROM {_CHARGES} GROUP BY ALL)
SELECT account_id, usage_date, cents / 100 AS live_cost_usd, summed / (100 * days) AS mean_cost_usd
FROM live JOIN history USING (account_id) WHERE summed > 0 AND 2 * cents * days > 3 * summed
"""

RECONCILE_PREVIEW = f"""
WITH live AS (SELECT account_id, usage_date, coalesce(sum(cents), 0) AS previewed FROM {_CHARGES} GROUP BY ALL),
batch AS (
    SELECT account_id, usage_date, coalesce(cents, 0) AS booked FROM {account_day_totals_sql()}
    WHERE usage_date BETWEEN (SELECT min(usage_date) FROM live) AND (SELECT max(usage_date) FROM live)
)
SELECT coalesce(live.account_id, batch.account_id) AS account_id,
    coalesce(live.usage_date, batch.usage_date) AS usage_date,
    coalesce(previewed, 0) / 100 AS preview_cost_usd, coalesce(booked, 0) / 100 AS batch_cost_usd,
    (coalesce(previewed, 0) - coalesce(booked, 0)) / 100 AS difference_usd,
    CASE WHEN booked IS NULL THEN 'preview_only' WHEN previewed IS NULL THEN 'batch_only'
         WHEN previewed = booked THEN 'equal' ELSE 'different' END AS status
FROM live FULL JOIN batch
  ON live.account_id IS NOT DISTINCT FROM batch.account_id AND live.usage_date = batch.usage_date
"""

STREAM_ANSWER_QUESTIONS = f"""
WITH found AS (
    SELECT question_id, list(chunk_id ORDER BY hit_rank) AS ids, string_agg(text, ' ') AS text
    FROM {hits(3)} GROUP BY ALL
)
SELECT question_id, {RULE_BASED_ANSWER} AS explanation, coalesce(len(ids), 0)::INT AS retrieved_context_count,
    coalesce(ids, []) AS context_ids
FROM cost_questions LEFT JOIN found USING (question_id)
"""
