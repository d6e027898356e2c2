"""DuckDB SQL equivalents of the answer and log queries that have exact results, excluding measured latencies."""

from usage_ledger.explain.prompts import ANALYST_PROMPT
from usage_ledger.explain.providers import DEFAULT_ANSWER, KEYWORD_ANSWERS
from usage_ledger.queries.billing_sql import json_number, json_object, json_text
from usage_ledger.queries.retrieval_sql import (
    EMBED_CHUNKS,
    embed_text_sql,
    hits,
    anomaly_chunks_sql,
    valid_embeddings_sql,
)

_EMBEDDED_QUESTIONS = embed_text_sql(
    "(SELECT question_id, query FROM cost_questions)", "query"
)
_KEYWORD_CASES = " ".join(
    f"WHEN contains(query, '{keyword}') OR contains(text, '{keyword}') THEN '{answer}'"
    for keyword, answer in KEYWORD_ANSWERS.items()
)
RULE_BASED_ANSWER = f"CASE {_KEYWORD_CASES} ELSE '{DEFAULT_ANSWER}' END"

BUILD_PROMPTS = f"""
SELECT question_id, count(*)::INT AS context_count,
    printf('{ANALYST_PROMPT}', query, string_agg(text, chr(10) ORDER BY hit_rank)) AS prompt
FROM {hits(3)} GROUP BY question_id, query
"""

EXPLAIN_FROM_STORED_CHUNKS = f"""
SELECT question_id, text AS retrieved_context, {RULE_BASED_ANSWER} AS answer FROM {hits(1, ties="text DESC")}
"""

ANSWER_QUESTIONS = f"""
SELECT question_id, query, text AS retrieved_context, similarity_score, {RULE_BASED_ANSWER} AS answer
FROM {hits(1, _EMBEDDED_QUESTIONS, f"({EMBED_CHUNKS})")}
"""

EXPLAIN_FROM_RAW_EVENTS = f"""
SELECT question_id, account_id, service_name, usage_date, text AS retrieved_context, similarity_score,
    {RULE_BASED_ANSWER} AS answer
FROM {hits(1, _EMBEDDED_QUESTIONS, embed_text_sql(anomaly_chunks_sql(), "text"), "usage_date DESC, account_id, service_name")}
"""

_RANKED_PRECEDENTS = f"""(
SELECT account_id, service_name, usage_date, found.text, note.chunk_id AS precedent_id, note.text AS precedent_text,
    round(list_dot_product(found.unit, note.unit), 6) + 0 AS similarity_score,
    row_number() OVER (
        PARTITION BY account_id, service_name, usage_date ORDER BY similarity_score DESC, precedent_id) AS hit_rank
FROM {valid_embeddings_sql(embed_text_sql(anomaly_chunks_sql(), "text"))} AS found
LEFT JOIN {valid_embeddings_sql(embed_text_sql("(SELECT chunk_id, account_id, text FROM anomaly_chunks)", "text"))} AS note
USING (account_id))"""

FIND_ANOMALY_PRECEDENTS = (
    f"SELECT * EXCLUDE (hit_rank) FROM {_RANKED_PRECEDENTS} WHERE hit_rank = 1"
)

EXPLAIN_DETECTED_ANOMALIES = f"""
WITH asked(account_id, service_name, usage_date, query, precedent_ids, text) AS (
    SELECT account_id, service_name, usage_date, text,
        coalesce(list(precedent_id ORDER BY hit_rank) FILTER (precedent_id IS NOT NULL), []),
        coalesce(string_agg(precedent_text, chr(10) ORDER BY hit_rank), '')
    FROM {_RANKED_PRECEDENTS} WHERE hit_rank <= 3 GROUP BY ALL
)
SELECT * EXCLUDE (query, text), printf('{ANALYST_PROMPT}', query, text) AS prompt, {RULE_BASED_ANSWER} AS explanation
FROM asked
"""

TRACK_TOP_K_SIMILARITY = f"""
SELECT asked_at::DATE AS asked_date, hit_rank::INT AS hit_rank, count(*) AS questions, count(similarity_score) AS hits,
    avg(similarity_score) AS mean_similarity, min(similarity_score) AS min_similarity,
    max(similarity_score) AS max_similarity
FROM (SELECT question_id, asked_at, unnest([1, 2, 3]) AS hit_rank FROM cost_questions)
LEFT JOIN {hits(3)} USING (question_id, hit_rank) GROUP BY ALL
"""

PARSE_REQUEST_LOG = rf"""
WITH decoded AS (
    SELECT *, {json_text("timestamp")} AS stamp,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
             THEN try_cast(stamp AS TIMESTAMP) END AS moment,
        moment IS NOT NULL AND {json_text("event_type")} IS NOT NULL AS is_valid
    FROM (SELECT file_name, line_no, {json_object("line")} AS body FROM request_log)
)
SELECT file_name, line_no, is_valid, if(is_valid, moment, NULL) AS logged_at,
    {json_text("event_type")} AS event_type, {json_text("data.query")} AS query,
    {json_number("data.similarity_score")} AS similarity_score,
    {json_number("data.latency_seconds")} AS latency_seconds
FROM (SELECT * REPLACE (if(is_valid, body, NULL) AS body) FROM decoded)
"""

_DISTINCT_RECORDS = f"""(FROM ({PARSE_REQUEST_LOG})
    JOIN (SELECT file_name, min(line_no) AS line_no FROM request_log GROUP BY file_name, line)
    USING (file_name, line_no) WHERE is_valid)"""

MONITOR_REQUESTS_BY_DAY = f"""
SELECT logged_at::DATE AS log_date,
    count(*) FILTER (event_type = 'retrieval') AS retrievals,
    count(*) FILTER (event_type = 'generation') AS generations,
    count(*) FILTER (event_type NOT IN ('retrieval', 'generation')) AS other_events,
    avg(latency_seconds) FILTER (event_type = 'generation') AS mean_latency_seconds,
    max(latency_seconds) FILTER (event_type = 'generation') AS max_latency_seconds,
    avg(similarity_score) FILTER (event_type = 'retrieval' AND abs(similarity_score) <= 1) AS mean_similarity,
    count(*) FILTER (event_type = 'retrieval' AND abs(similarity_score) > 1) AS unscaled_scores
FROM {_DISTINCT_RECORDS} GROUP BY ALL
"""

REPORT_MODEL_FAILURES = f"""
WITH attempts AS (
    SELECT *, logged_at::DATE AS log_date, count(*) OVER (PARTITION BY logged_at::DATE) AS attempted
    FROM {_DISTINCT_RECORDS}
    JOIN (SELECT file_name, line_no, {json_object("line")} AS body FROM request_log) USING (file_name, line_no)
    WHERE event_type IN ('error', 'generation')
)
SELECT log_date, {json_text("data.detail")} AS detail, count(*) AS failures, count(DISTINCT file_name) AS instances,
    min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at, count(*) / max(attempted) AS failure_rate
FROM attempts WHERE event_type = 'error' GROUP BY ALL
"""

# The stack of pending retrievals before each step, per file and query.
_PENDING_RETRIEVALS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY file_name, query ORDER BY line_no) AS step
    FROM {_DISTINCT_RECORDS} WHERE event_type IN ('retrieval', 'generation') AND query IS NOT NULL
), stacks(file_name, query, step, waiting) AS (
    SELECT file_name, query, step, []::BIGINT[] FROM steps WHERE step = 1
    UNION ALL
    SELECT file_name, query, step + 1, if(event_type = 'retrieval', [line_no] || waiting, waiting[2:])
    FROM stacks JOIN steps USING (file_name, query, step)
)"""

FIND_UNANSWERED_REQUESTS = f"""{_PENDING_RETRIEVALS}
SELECT file_name, line_no, logged_at, query, similarity_score
FROM (SELECT file_name, unnest(arg_max(waiting, step)) AS line_no FROM stacks GROUP BY file_name, query)
JOIN steps USING (file_name, line_no)
"""

MEASURE_REQUEST_PHASES = f"""{_PENDING_RETRIEVALS}, replies AS (
    SELECT file_name, waiting[1] AS line_no, logged_at AS answered_at, latency_seconds AS latency
    FROM stacks JOIN steps USING (file_name, query, step) WHERE event_type = 'generation'
), requests AS (
    SELECT logged_at, latency, epoch_us(answered_at) - epoch_us(logged_at) AS micros
    FROM steps LEFT JOIN replies USING (file_name, line_no) WHERE event_type = 'retrieval'
)
SELECT logged_at::DATE AS log_date, count(*) AS requests, count(micros) AS answered,
    avg(latency - micros / 1e6) AS mean_retrieval_seconds,
    sum(micros) / 1e6 / count(micros) AS mean_generation_seconds, max(micros) / 1e6 AS max_generation_seconds
FROM requests GROUP BY ALL
"""
