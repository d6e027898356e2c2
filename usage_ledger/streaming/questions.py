"""Streaming job that answers incoming questions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from usage_ledger.explain.embedders import Embedder
from usage_ledger.explain.prompts import Corpus
from usage_ledger.explain.providers import AnswerProvider
from usage_ledger.plans.answering import answer_from_corpus
from usage_ledger.sources.lake import Lake
from usage_ledger.streaming.runner import StreamJob
from usage_ledger.vectors.exact import Ranking


def answer_questions(
    lake: Lake,
    questions: DataFrame,
    load_corpus: Callable[[], Corpus],
    provider: AnswerProvider,
    k: int = 3,
    embedder: Embedder | None = None,
) -> StreamJob:
    """Append one reply per question, generated from its top ``k`` retrieved chunks.

    The corpus is reloaded for each micro-batch, so a refreshed index takes effect without a restart.
    """

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        if lake.replies.holds(batch_name):
            return
        answers = answer_from_corpus(
            lake,
            batch,
            load_corpus(),
            provider,
            Ranking(k),
            embedder,
            batch_name=batch_name,
        )
        replies = answers.select(
            "question_id",
            col("answer").alias("explanation"),
            size("contexts").alias("retrieved_context_count"),
            col("contexts.chunk_id").cast("array<string>").alias("context_ids"),
            F.round(col("latency_seconds") * 1000).cast("long").alias("latency_ms"),
            "answer_error",
        )
        lake.replies.append(batch_name, replies)

    return StreamJob(lake, "replies", questions, write_batch)
