"""Queries that answer cost questions and monitor the question-answering service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from usage_ledger.explain.embedders import get_configured_embedder
from usage_ledger.explain.prompts import (
    best_context,
    has_context,
    with_contexts,
    with_prompts,
)
from usage_ledger.explain.providers import AnswerProvider, get_configured_provider
from usage_ledger.operators import request_log
from usage_ledger.plans import answering, indexing
from usage_ledger.queries.corpora import generated_chunks, read_stored_vectors
from usage_ledger.queries.period import RUN_DATE
from usage_ledger.schemas import FACT_KEY
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.lake import Lake
from usage_ledger.vectors.exact import Ranking, select_valid_vectors
from usage_ledger.vectors.validation import infer_dimension


def _retrieve_question_contexts(
    spark: SparkSession, folder: str, ranking: Ranking
) -> DataFrame:
    questions_df = read_input(spark, folder, "cost_questions")
    return with_contexts(
        questions_df, read_stored_vectors(spark, folder, "text"), ranking
    ).filter(has_context())


def build_prompts(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Build the analyst prompt for each question, using its top ``k`` chunks as context."""
    prompts_df = with_prompts(_retrieve_question_contexts(spark, folder, Ranking(k)))
    return prompts_df.select(
        "question_id", size("contexts").alias("context_count"), "prompt"
    )


def explain_from_stored_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each question from the archived embeddings without an index, breaking ties by text descending."""
    provider = get_configured_provider(spark)
    contexts_df = _retrieve_question_contexts(
        spark, folder, Ranking(ties=(("text", "descending"),))
    )
    answers_df = provider.answer(with_prompts(contexts_df))
    return answers_df.select(
        "question_id", best_context("text").alias("retrieved_context"), "answer"
    )


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archived chunk texts, then answer and log each question."""
    provider = get_configured_provider(spark)
    embedder = get_configured_embedder(spark)
    lake = Lake.temporary(spark)
    questions_df = read_input(spark, folder, "cost_questions")
    indexing.index_texts(
        lake,
        read_input(spark, folder, "anomaly_chunks").select("chunk_id", "text"),
        embedder,
    )
    answers_df = answering.answer_from_index(lake, questions_df, embedder, provider)
    return answers_df.filter(has_context()).select(
        "question_id",
        "query",
        best_context("text").alias("retrieved_context"),
        best_context("similarity_score"),
        "latency_seconds",
        "answer",
    )


def explain_from_raw_events(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Index the billing anomalies on validated days, then answer and log each question."""
    provider = get_configured_provider(spark)
    embedder = get_configured_embedder(spark)
    lake = Lake.temporary(spark)
    questions_df = read_input(spark, folder, "cost_questions")
    indexing.index_texts(lake, generated_chunks(lake, folder, run_date), embedder)
    answers_df = answering.answer_from_index(
        lake, questions_df, embedder, provider, Ranking(ties=answering.NEWEST_FIRST)
    )
    return answers_df.filter(has_context()).select(
        "question_id",
        *map(best_context, FACT_KEY),
        best_context("text").alias("retrieved_context"),
        best_context("similarity_score"),
        "answer",
    )


def answer_with_language_model(
    spark: SparkSession, folder: str, k: int = 3, provider: AnswerProvider | None = None
) -> DataFrame:
    """Store and return the answer to each question, or the error if generation failed.

    Uses ``provider`` if given, otherwise the language model in the session config, and falls back to the rule-based
    provider if neither is set. The ``provider`` column records which was used. Stored embeddings may have any dimension.
    """
    provider = provider or get_configured_provider(spark)
    chunks_df = read_input(spark, folder, "anomaly_chunks")
    corpus_df = select_valid_vectors(
        chunks_df, "chunk_id", "text", dimension=infer_dimension(chunks_df) or 0
    )
    lake = Lake.temporary(spark)
    questions_df = read_input(spark, folder, "cost_questions")
    answers_df = answering.answer_from_corpus(
        lake, questions_df, corpus_df, provider, Ranking(k)
    )
    return answering.store_answers(lake, answers_df).select(
        "question_id",
        lit(provider.name).alias("provider"),
        col("contexts.chunk_id").alias("context_ids"),
        "answer",
        "answer_error",
    )


def find_anomaly_precedents(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Match each anomaly on a validated day to the most similar archived note for the same account, if any."""
    lake = Lake.temporary(spark)
    embedder = get_configured_embedder(spark)
    notes_df = read_input(spark, folder, "anomaly_chunks")
    precedents_df = answering.store_precedents(
        lake, generated_chunks(lake, folder, run_date), notes_df, embedder
    )
    return precedents_df.drop("chunk_id", "hit_rank")


def explain_detected_anomalies(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    k: int = 3,
    provider: AnswerProvider | None = None,
) -> DataFrame:
    """Explain each anomaly on a validated day using its ``k`` most similar archived notes, and store the results."""
    provider = provider or get_configured_provider(spark)
    embedder = get_configured_embedder(spark)
    lake = Lake.temporary(spark)
    notes_df = read_input(spark, folder, "anomaly_chunks")
    chunks_df = generated_chunks(lake, folder, run_date)
    explanations_df = answering.explain_anomalies(
        lake, chunks_df, notes_df, embedder, provider, k
    )
    return explanations_df.select(
        *FACT_KEY,
        col("precedents.chunk_id").alias("precedent_ids"),
        "prompt",
        "explanation",
    )


def track_top_k_similarity(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Log the top ``k`` chunks for each question and summarize the logged similarity scores by day and rank."""
    lake = Lake.temporary(spark)
    questions_df = read_input(spark, folder, "cost_questions")
    answering.log_rankings(
        lake, questions_df, read_stored_vectors(spark, folder), Ranking(k)
    )
    return request_log.summarize_similarity_by_rank(lake.request_log.read(), k)


def report_model_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each logged error by day: count, first and last occurrence, and number of affected instances."""
    return request_log.summarize_daily_failures(
        read_input(spark, folder, "request_log")
    )


def parse_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the request log and return every line, storing valid lines and quarantining invalid ones."""
    return answering.load_request_log(
        Lake.temporary(spark), read_input(spark, folder, "request_log"), "archive"
    )


def monitor_requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts, latency and retrieval similarity per day."""
    return request_log.compute_daily_request_metrics(
        read_input(spark, folder, "request_log")
    )


def estimate_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per day."""
    return request_log.compute_latency_quantiles(
        read_input(spark, folder, "request_log")
    )


def find_unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return logged retrievals that have no matching generation event."""
    return request_log.find_unanswered_retrievals(
        read_input(spark, folder, "request_log")
    )


def measure_request_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily request latency into retrieval and generation time."""
    return request_log.compute_phase_latencies(read_input(spark, folder, "request_log"))
