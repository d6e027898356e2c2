"""Batch jobs for the explanation service: retrieve context and generate answers for a table of questions."""

import time
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from usage_ledger.explain.embedders import Embedder, PrecomputedEmbedder
from usage_ledger.explain.prompts import (
    ANALYST_PROMPT,
    Corpus,
    best_context,
    with_contexts,
    with_hits,
    with_prompts,
)
from usage_ledger.explain.providers import AnswerProvider
from usage_ledger.operators.request_log import (
    ERROR,
    GENERATION,
    RETRIEVAL,
    format_log_line,
    parse_log,
)
from usage_ledger.plans.indexing import embed_all, open_corpus
from usage_ledger.schemas import TEXT_LINE, conform
from usage_ledger.session import run_concurrently
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import new_run_id
from usage_ledger.vectors.analogs import find_archived_analogs
from usage_ledger.vectors.exact import Ranking, select_valid_vectors
from usage_ledger.vectors.validation import infer_dimension
from usage_ledger.workspace import materialize, tidily

# Among equally similar anomalies, the most recent one is the most useful context.
NEWEST_FIRST = (
    ("usage_date", "descending"),
    ("account_id", "ascending"),
    ("service_name", "ascending"),
)


def _format_retrieval_log_line(
    logged_at: datetime | Column, *extra_cols: str
) -> Column:
    request_id = col("question_id").cast("string")
    top_scores = col("contexts.similarity_score")
    ranking_cols = [request_id.alias("request"), top_scores.alias("top_scores")]
    return format_log_line(
        logged_at,
        RETRIEVAL,
        "query",
        best_context("similarity_score"),
        *ranking_cols,
        *extra_cols
    )


def _answer_and_log(
    lake: Lake,
    questions: DataFrame,
    provider: AnswerProvider,
    template: str,
    start_time: float,
    batch_name: str,
) -> DataFrame:
    """Answer each ``query`` from its ``contexts`` and log it. Rows with an ``embedding_error`` get a null answer."""
    retrieved = materialize(questions, "contexts")
    retrieved_at = datetime.now(UTC)
    retrieval_seconds = round(time.perf_counter() - start_time, 4)

    has_embedding = isnull("embedding_error")
    prompts = with_prompts(retrieved, template).withColumn(
        "prompt", when(has_embedding, col("prompt"))
    )
    responses = provider.answer(prompts).withColumns(
        {
            "answer": when(has_embedding, col("answer")),
            "answer_error": coalesce("embedding_error", "answer_error"),
        }
    )
    responses = materialize(responses.drop("prompt", "embedding_error"), "answers")
    answered_at = datetime.now(UTC)
    latency_seconds = round(time.perf_counter() - start_time, 4)
    answers = responses.withColumns(
        {
            "retrieval_seconds": lit(retrieval_seconds),
            "latency_seconds": lit(latency_seconds),
        }
    )

    log_lines = array(
        _format_retrieval_log_line(retrieved_at, "retrieval_seconds"),
        when(
            isnull("answer_error"),
            format_log_line(answered_at, GENERATION, "query", "latency_seconds"),
        ).otherwise(
            format_log_line(
                answered_at, ERROR, "query", col("answer_error").alias("detail")
            )
        ),
    )
    lake.request_log.append(
        batch_name, answers.select(explode(log_lines).alias("line"))
    )
    return answers


@tidily
def log_rankings(
    lake: Lake, questions: DataFrame, corpus: Corpus, ranking: Ranking
) -> None:
    """Log a retrieval event with all hit scores for each question, using ``asked_at`` as the timestamp."""
    log_lines = with_contexts(questions, corpus, ranking).select(
        _format_retrieval_log_line(col("asked_at")).alias("line")
    )
    lake.request_log.append(new_run_id(), log_lines)


def answer_from_corpus(
    lake: Lake,
    questions: DataFrame,
    corpus: Corpus,
    provider: AnswerProvider,
    ranking: Ranking = Ranking(),
    embedder: Embedder | None = None,
    template: str = ANALYST_PROMPT,
    batch_name: str | None = None,
) -> DataFrame:
    """Retrieve ``contexts`` and generate an ``answer`` for each question, logging both steps.

    Without an ``embedder``, the questions must already have an ``embedding`` column. Questions are processed
    as one batch, so ``latency_seconds`` is the duration of the whole batch. A question whose embedding or
    generation fails is logged as an error, so monitoring reports its retrieval as unanswered.
    """
    start_time = time.perf_counter()
    embedded = (embedder or PrecomputedEmbedder()).embed(questions, "query")
    retrieved = with_contexts(
        embedded.select("question_id", "query", "embedding", "embedding_error"),
        corpus,
        ranking,
    )
    return _answer_and_log(
        lake, retrieved, provider, template, start_time, batch_name or new_run_id()
    )


def answer_from_index(
    lake: Lake,
    questions: DataFrame,
    embedder: Embedder,
    provider: AnswerProvider,
    ranking: Ranking = Ranking(),
    template: str = ANALYST_PROMPT,
    num_probes: int | None = None,
) -> DataFrame:
    """Answer each ``query`` from the lake's index, which must be built with ``embedder``; see ``open_corpus``."""
    corpus = open_corpus(lake, embedder, num_probes)
    return answer_from_corpus(
        lake, questions, corpus, provider, ranking, embedder, template
    )


def store_answers(lake: Lake, answers: DataFrame) -> DataFrame:
    """Write successful and failed answers to separate tables so failures can be retried, and return their union."""
    has_error = col("answer_error").isNotNull()
    successes, failures = run_concurrently(
        lake.spark,
        lambda: lake.answers.replace(answers.filter(~has_error)),
        lambda: lake.failed_answers.replace(answers.filter(has_error)),
    )
    return successes.unionByName(failures)


def _retrieve_precedents(
    chunks: DataFrame, notes: DataFrame, embedder: Embedder, k: int
) -> DataFrame:
    """Retrieve the ``k`` most similar archived ``notes`` from the same account for each anomaly chunk.

    The anomaly's chunk id is returned as ``question_id``.
    """

    def embed_text(df: DataFrame) -> DataFrame:
        return embed_all(df.select("chunk_id", "account_id", "text"), "text", embedder)

    anomalies, archive = run_concurrently(
        chunks.sparkSession, lambda: embed_text(chunks), lambda: embed_text(notes)
    )
    dimension = embedder.dimension or infer_dimension(archive) or 0
    hits = find_archived_analogs(
        select_valid_vectors(anomalies, "chunk_id", "account_id", dimension=dimension),
        select_valid_vectors(
            archive, "chunk_id", "account_id", "text", dimension=dimension
        ),
        k,
    )
    renamed = hits.withColumnsRenamed(
        {"query_id": "question_id", "score": "similarity_score"}
    )
    return renamed.select(
        "question_id", "hit_rank", "chunk_id", "text", "similarity_score"
    )


@tidily
def store_precedents(
    lake: Lake, chunks: DataFrame, notes: DataFrame, embedder: Embedder, k: int = 1
) -> DataFrame:
    """Store and return each anomaly chunk with the ``k`` most similar archived ``notes`` from its account.

    Notes record the root causes of earlier anomalies, so this precomputes a starting point for an
    investigation. An anomaly whose account has no notes gets one row with null precedent columns.
    """
    column_names = [
        "chunk_id",
        "hit_rank",
        "precedent_id",
        "precedent_text",
        "similarity_score",
    ]
    hits = _retrieve_precedents(chunks, notes, embedder, k).toDF(*column_names)
    return lake.precedents.replace(chunks.join(hits, "chunk_id", "left"))


@tidily
def explain_anomalies(
    lake: Lake,
    chunks: DataFrame,
    notes: DataFrame,
    embedder: Embedder,
    provider: AnswerProvider,
    k: int = 3,
) -> DataFrame:
    """Generate an explanation for each anomaly chunk from its top ``k`` precedents, using its text as the query.

    Each step is logged. The results, including prompts and precedents, overwrite the explanations table.
    """
    start_time = time.perf_counter()
    questions = chunks.withColumnsRenamed({"chunk_id": "question_id", "text": "query"})
    retrieved = with_hits(questions, _retrieve_precedents(chunks, notes, embedder, k))
    retrieved = retrieved.withColumn("embedding_error", lit(None).cast("string"))
    answers = with_prompts(
        _answer_and_log(
            lake, retrieved, provider, ANALYST_PROMPT, start_time, new_run_id()
        )
    )
    column_mapping = {
        "question_id": "chunk_id",
        "query": "text",
        "contexts": "precedents",
        "answer": "explanation",
    }
    lake.explanations.replace(answers.withColumnsRenamed(column_mapping))
    return lake.explanations.read()


def load_request_log(lake: Lake, lines: DataFrame, batch_name: str) -> DataFrame:
    """Append valid log lines to the typed log table, quarantine invalid ones, and return all parsed rows."""
    decoded = parse_log(conform(lines, TEXT_LINE))
    parsed = materialize(
        decoded.withColumn("line", when(~col("is_valid"), col("line"))), "parsed-log"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.request_records.append(batch_name, parsed.filter("is_valid")),
        lambda: lake.invalid_log_lines.append(
            batch_name, parsed.filter("NOT is_valid")
        ),
    )
    return parsed.drop("line")
