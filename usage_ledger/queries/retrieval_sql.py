"""DuckDB SQL equivalents of the exact chunking and search queries. Searches use brute-force pairwise scoring."""

from usage_ledger.queries.billing_sql import (
    ALL_EVENTS,
    anomalies,
    facts,
    valid_days_sql,
    parse_date_sql,
    drop_nulls_sql,
)

_NORM = "sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN embedding]))"
_FINITE_COUNT = "len([x FOR x IN embedding IF isfinite(x)])"
_MOST_COMMON_DIMENSION = """(SELECT len(embedding) AS size FROM anomaly_chunks WHERE size > 0
    GROUP BY ALL ORDER BY count(*) DESC, size DESC LIMIT 1)"""


def valid_embeddings_sql(source: str, size: int | str = 64) -> str:
    """Build a subquery that filters to valid embeddings and adds their ``norm`` and ``unit`` vector."""
    return f"""(SELECT *, [x / if(norm = 0, 1, norm) FOR x IN embedding::DOUBLE[]] AS unit
        FROM (SELECT *, {_NORM} AS norm FROM {source} WHERE len(embedding) = {size} AND {_FINITE_COUNT} = {size}))"""


def embed_text_sql(source: str, text_column: str, size: int = 64) -> str:
    """Build a subquery that adds a token-hash ``embedding`` of ``text_column``. ``source`` must not already have one."""
    return f"""(SELECT * EXCLUDE (slots), [len([s FOR s IN slots IF s = i])::FLOAT FOR i IN range({size})] AS embedding
        FROM (SELECT *, [('0x' || md5(lower(token))[:8])::BIGINT % {size}
                         FOR token IN regexp_extract_all({text_column}, '[A-Za-z0-9]+')] AS slots FROM {source}))"""


def hits(
    k: int,
    questions: str = "cost_questions",
    chunks: str = "anomaly_chunks",
    ties: str = "chunk_id",
    question_vector: str = "unit",
    size: int | str = 64,
) -> str:
    """Build a subquery that selects the top ``k`` chunks for each question by similarity score."""
    return f"""(WITH asked AS MATERIALIZED {valid_embeddings_sql(questions, size)}, stored AS MATERIALIZED {valid_embeddings_sql(chunks, size)}
        SELECT question_id, query, asked.norm AS question_norm, best.*
        FROM asked, LATERAL (
            SELECT stored.* EXCLUDE (embedding, unit, norm),
                round(list_dot_product(asked.{question_vector}::DOUBLE[], stored.unit), 6) + 0 AS similarity_score,
                (row_number() OVER (ORDER BY similarity_score DESC, {ties}))::INT AS hit_rank
            FROM stored QUALIFY hit_rank <= {k}) AS best)"""


def anomaly_chunks_sql(
    source: str = "billing_events", run_date: str = "2024-03-31"
) -> str:
    """Build a subquery that generates anomaly chunks for days that pass validation."""
    valid_facts = (
        f"(FROM {facts(source)} WHERE usage_date IN {valid_days_sql(source, run_date)})"
    )
    return f"""(SELECT account_id, service_name, usage_date,
        concat('On ', usage_date, ', account ', account_id, ' spent $', cents::DECIMAL(30) * 0.01,
               ' on ', service_name, ', a ', (200 * abs(cents - previous) + previous) // (2 * previous), '% ',
               if(pct > 0, 'increase', 'decrease'), ' compared to the previous day.') AS text
        FROM {anomalies(valid_facts)})"""


CHUNK_LATEST_FACTS = f"""
SELECT account_id, service_name, usage_date::VARCHAR AS usage_date,
    if(cents % 10 = 0, ((cents // 10)::DECIMAL(30) * 0.1)::VARCHAR, (cents::DECIMAL(30) * 0.01)::VARCHAR)
        AS total_cost_usd,
    concat('On ', usage_date, ', account ', account_id, ' spent $', total_cost_usd, ' on ', service_name, '.')
        AS text
FROM {drop_nulls_sql(facts())} ORDER BY usage_date DESC, account_id, service_name LIMIT 20
"""

CHUNK_ANOMALIES = f"FROM {anomaly_chunks_sql()}"

EXCHANGE_CHUNKS_JSON = rf"""
SELECT chunk_id, account_id, service_name, {parse_date_sql("usage_date")} AS usage_date,
    CASE WHEN regexp_full_match(total_cost_usd, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
         THEN try_cast(total_cost_usd AS DOUBLE) END AS total_cost_usd,
    text
FROM anomaly_chunks
"""

EMBED_CHUNKS = (
    f"FROM {embed_text_sql('(SELECT chunk_id, text FROM anomaly_chunks)', 'text')}"
)

VALIDATE_EMBEDDINGS = f"""
WITH checked AS (
    SELECT *, CASE WHEN coalesce(len(embedding), 0) = 0 THEN 'missing'
                   WHEN len(embedding) <> {_MOST_COMMON_DIMENSION} THEN 'wrong_dimension'
                   WHEN {_FINITE_COUNT} < len(embedding) THEN 'not_finite'
                   WHEN {_NORM} = 0 THEN 'zero' ELSE 'ok' END AS status
    FROM anomaly_chunks
)
SELECT chunk_id, len(embedding)::INT AS dimension, status, if(status IN ('ok', 'zero'), {_NORM}, NULL) AS norm
FROM checked
"""

BUILD_VECTOR_INDEX = f"SELECT chunk_id, text, unit::FLOAT[] AS unit_vector FROM {valid_embeddings_sql('anomaly_chunks')}"

REFRESH_VECTOR_INDEX = f"""
SELECT account_id, service_name, usage_date, now.text, unit::FLOAT[] AS unit_vector,
    CASE WHEN was.text IS NULL THEN 'added' WHEN was.text <> now.text THEN 'changed' ELSE 'kept' END AS status
FROM {valid_embeddings_sql(embed_text_sql(anomaly_chunks_sql(ALL_EVENTS, "2024-04-02"), "text"))} AS now
LEFT JOIN {anomaly_chunks_sql()} AS was USING (account_id, service_name, usage_date)
"""

RETRIEVE_CONTEXT = f"""
SELECT question_id, chunk_id, text AS retrieved_context, similarity_score
FROM cost_questions LEFT JOIN {hits(1)} USING (question_id)
"""

RETRIEVE_TOP_K = (
    f"SELECT question_id, hit_rank, chunk_id, similarity_score, text FROM {hits(3)}"
)

RETRIEVE_BY_INNER_PRODUCT = f"""
SELECT question_id, chunk_id, similarity_score AS inner_product, question_norm
FROM {hits(1, question_vector="embedding")}
"""

FIND_HISTORICAL_ANALOGS = f"""
WITH dated AS (SELECT *, {parse_date_sql("usage_date")} AS day FROM {valid_embeddings_sql("anomaly_chunks")}), scored AS (
    SELECT this.chunk_id, other.chunk_id AS analog_id, (this.day - other.day)::INT AS days_earlier,
        round(list_dot_product(this.unit, other.unit), 6) + 0 AS similarity_score
    FROM dated AS this JOIN dated AS other ON other.account_id = this.account_id AND other.day < this.day
)
SELECT chunk_id, (row_number() OVER best_first)::INT AS hit_rank, analog_id, similarity_score, days_earlier
FROM scored WINDOW best_first AS (PARTITION BY chunk_id ORDER BY similarity_score DESC, analog_id)
QUALIFY hit_rank <= 3
"""

GROUP_RECURRING_ANOMALIES = f"""
WITH RECURSIVE stored AS {valid_embeddings_sql("anomaly_chunks")}, links AS MATERIALIZED (
    SELECT this.chunk_id AS here, other.chunk_id AS there
    FROM stored AS this JOIN stored AS other USING (account_id)
    WHERE round(list_dot_product(this.unit, other.unit), 6) >= 0.98
), reached(chunk_id, member) AS (
    SELECT chunk_id, chunk_id FROM stored UNION SELECT chunk_id, there FROM reached JOIN links ON here = member
)
SELECT chunk_id, min(member) AS incident_id, count(*) AS incident_size FROM reached GROUP BY ALL
"""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_RELEVANCE_PREDICATE = f"service_name <> '' AND contains(translate(query, {_ASCII_LOWER_ARGS}), translate(service_name, {_ASCII_LOWER_ARGS}))"


def _retrieval_metrics_sql(
    embedder_name: str, size: int | str, questions: str, chunks: str
) -> str:
    return f"""
SELECT '{embedder_name}' AS embedder, question_id, {size}::INT AS dimension, coalesce(hit_ids, []) AS hit_ids,
    (SELECT count(*) FROM anomaly_chunks WHERE {_RELEVANCE_PREDICATE}) AS relevant_chunks, good, first_good
FROM cost_questions LEFT JOIN (
    SELECT question_id, list(chunk_id ORDER BY hit_rank) AS hit_ids, count(*) FILTER ({_RELEVANCE_PREDICATE}) AS good,
        min(hit_rank) FILTER ({_RELEVANCE_PREDICATE}) AS first_good
    FROM {hits(3, questions, chunks, size=size)} GROUP BY ALL
) USING (question_id)
"""


_TOKEN_HASH_QUESTIONS = embed_text_sql(
    "(SELECT question_id, query FROM cost_questions)", "query", 256
)
_TOKEN_HASH_CHUNKS = embed_text_sql(
    "(SELECT chunk_id, service_name, text FROM anomaly_chunks)", "text", 256
)

COMPARE_EMBEDDERS = f"""
SELECT * EXCLUDE (good, first_good), if(relevant_chunks > 0, coalesce(good, 0) / 3, NULL) AS precision_at_k,
    if(relevant_chunks > 0, coalesce(1 / first_good, 0), NULL) AS reciprocal_rank
FROM ({_retrieval_metrics_sql("stored", _MOST_COMMON_DIMENSION, "cost_questions", "anomaly_chunks")}
    UNION ALL {_retrieval_metrics_sql("tokens", 256, _TOKEN_HASH_QUESTIONS, _TOKEN_HASH_CHUNKS)})
"""
