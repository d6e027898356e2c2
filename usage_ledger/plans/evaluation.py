"""Compare embedders on retrieval quality."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from usage_ledger.errors import ConfigurationError
from usage_ledger.explain.embedders import Embedder
from usage_ledger.explain.prompts import get_corpus_dimension, retrieve_question_hits
from usage_ledger.functions.embeddings import is_valid_embedding
from usage_ledger.operators.relevance import named_services, compute_retrieval_metrics
from usage_ledger.plans import indexing
from usage_ledger.session import run_concurrently
from usage_ledger.sources.lake import Lake
from usage_ledger.vectors.exact import Ranking
from usage_ledger.vectors.validation import build_embedding_report
from usage_ledger.workspace import materialize


def compare_embedders(
    lake: Lake,
    questions: DataFrame,
    chunks: DataFrame,
    embedders: Sequence[Embedder],
    k: int = 3,
) -> DataFrame:
    """Return the retrieval metrics and observed vector ``dimension`` for each ``embedder``.

    Each embedder has a separate index under ``lake.for_embedder``, where chunks and questions with invalid
    embeddings are also quarantined. If an embedding call fails, that embedder's existing index is left unchanged.
    """
    if not embedders or len({embedder.name for embedder in embedders}) < len(embedders):
        raise ConfigurationError(
            "name at least one embedder, and give each a name of its own"
        )
    ranking = Ranking(k)
    mentioned_services = materialize(
        named_services(questions, chunks), "named-services"
    )

    def evaluate(embedder: Embedder) -> DataFrame:
        embedder_lake = lake.for_embedder(embedder.name)
        embedded_questions = indexing.embed_all(questions, "query", embedder)
        corpus = indexing.as_corpus(
            indexing.index_texts(embedder_lake, chunks, embedder)
        )
        dimension = get_corpus_dimension(corpus)
        invalid_questions = embedded_questions.filter(
            ~is_valid_embedding(col("embedding"), dimension)
        )
        embedder_lake.unusable_questions.replace(
            build_embedding_report(invalid_questions, dimension, "question_id").drop(
                "norm"
            )
        )
        hits = retrieve_question_hits(
            embedded_questions,
            corpus.select("chunk_id", "service_name", "vector"),
            ranking,
        )
        return compute_retrieval_metrics(
            questions, mentioned_services, hits, k
        ).withColumns(
            {
                "embedder": lit(embedder.name),
                "dimension": lit(dimension or None).cast("int"),
            }
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            lake.spark, *(partial(evaluate, embedder) for embedder in embedders)
        ),
    )
