"""Queries for chunking, embedding and vector search."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from usage_ledger.explain.embedders import (
    Embedder,
    PrecomputedEmbedder,
    TokenHashEmbedder,
    get_configured_embedder,
)
from usage_ledger.explain.prompts import retrieve_question_hits
from usage_ledger.functions.embeddings import DIMENSION, is_zero_vector, norm
from usage_ledger.operators.chunks import parse_chunk_fields
from usage_ledger.plans import evaluation, indexing
from usage_ledger.queries import billing
from usage_ledger.queries.corpora import generated_chunks, read_stored_vectors
from usage_ledger.queries.period import LATE_RUN_DATE, RUN_DATE
from usage_ledger.schemas import EMBEDDING, FACT_KEY, ARCHIVED_CHUNK
from usage_ledger.session import run_concurrently
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.json_files import read_json_arrays, write_json_arrays
from usage_ledger.sources.lake import Lake
from usage_ledger.vectors.analogs import find_earlier_analogs
from usage_ledger.vectors.approximate import CellIndex, find_approximate_neighbors
from usage_ledger.vectors.clustering import cluster_vectors
from usage_ledger.vectors.exact import (
    Ranking,
    find_nearest_neighbors,
    select_valid_vectors,
)
from usage_ledger.vectors.incidents import group_incidents
from usage_ledger.vectors.validation import build_embedding_report, infer_dimension
from usage_ledger.workspace import new_scratch_path


def _build_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    chunks = read_input(spark, folder, "anomaly_chunks").select(
        "chunk_id", "text", "embedding"
    )
    return indexing.build_index(Lake.temporary(spark), chunks, dimension=DIMENSION)


def chunk_latest_facts(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Generate and store a one-sentence chunk for each of the latest ``limit`` fact rows."""
    return indexing.store_latest_chunks(
        Lake.temporary(spark), billing.facts(spark, folder), limit
    )


def chunk_anomalies(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Generate and store a one-sentence chunk for each anomaly on days that pass validation."""
    return generated_chunks(Lake.temporary(spark), folder, run_date)


def exchange_chunks_json(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the archived chunks through JSON array files and parse their fields into typed columns."""
    path = new_scratch_path(spark, "chunk-arrays")
    write_json_arrays(
        read_input(spark, folder, "anomaly_chunks").select(ARCHIVED_CHUNK.names),
        path,
        key="chunk_id",
    )
    return parse_chunk_fields(read_json_arrays(spark, path, ARCHIVED_CHUNK))


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store the text embedding of each archived chunk."""
    chunks = read_input(spark, folder, "anomaly_chunks")
    embedded = indexing.embed_chunks(
        Lake.temporary(spark), chunks, get_configured_embedder(spark)
    )
    return embedded.select("chunk_id", "text", "embedding")


def embed_with_hosted_model(
    spark: SparkSession, folder: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed every chunk and question, storing either the embedding or the error for each.

    Uses ``embedder`` if provided, otherwise the hosted model in the session config. Falls back to the built-in
    embedder if neither is set. The ``model`` column records which one was used.
    """
    lake, embedder = Lake.temporary(spark), embedder or get_configured_embedder(spark)
    chunks = indexing.embed_chunks(
        lake, read_input(spark, folder, "anomaly_chunks"), embedder
    )
    questions = lake.question_embeddings.replace(
        embedder.embed(read_input(spark, folder, "cost_questions"), "query")
    )

    def tag_with_source(embedded, source):
        return embedded.select(
            lit(source).alias("source"),
            col(f"{source}_id").alias("item_id"),
            lit(embedder.name).alias("model"),
            "embedding",
            "embedding_error",
        )

    return tag_with_source(chunks, "chunk").unionByName(
        tag_with_source(questions, "question")
    )


def validate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archived embedding is valid for an index of the most common dimension."""
    chunks = read_input(spark, folder, "anomaly_chunks")
    return build_embedding_report(chunks, infer_dimension(chunks))


def build_vector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store an index of the archived chunks' unit vectors and text."""
    return _build_archive_index(spark, folder).withColumn(
        "unit_vector", col("unit_vector").cast(EMBEDDING)
    )


def refresh_vector_index(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = LATE_RUN_DATE,
) -> DataFrame:
    """Refresh the anomaly index with late-arriving events, marking each chunk 'added', 'changed' or 'kept'."""
    lake = Lake.temporary(spark)
    embedder = get_configured_embedder(spark)
    _, regenerated_chunks = run_concurrently(
        spark,
        lambda: indexing.index_texts(
            lake, generated_chunks(lake, folder, first_run_date), embedder
        ),
        lambda: generated_chunks(
            Lake.temporary(spark), folder, run_date, with_late=True
        ),
    )
    index = indexing.refresh_index(lake, regenerated_chunks, embedder)
    return index.select(*FACT_KEY, "text", col("unit_vector").cast(EMBEDDING), "status")


def retrieve_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most similar indexed chunk for each question, or nulls if the question has no valid embedding."""
    questions = read_input(spark, folder, "cost_questions")
    hits = retrieve_question_hits(
        questions, indexing.as_corpus(_build_archive_index(spark, folder)), Ranking()
    )
    top_hits = hits.select(
        "question_id",
        "chunk_id",
        col("text").alias("retrieved_context"),
        "similarity_score",
    )
    return questions.select("question_id").join(top_hits, "question_id", "left")


def retrieve_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` chunks for each question using exact nearest-neighbor search."""
    hits = retrieve_question_hits(
        read_input(spark, folder, "cost_questions"),
        read_stored_vectors(spark, folder, "text"),
        Ranking(k),
    )
    return hits.select(
        "question_id", "hit_rank", "chunk_id", "similarity_score", "text"
    )


def retrieve_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top chunk for each unnormalized question vector, along with the norm that scales its score."""
    questions = read_input(spark, folder, "cost_questions")
    question_norm = norm(col("embedding")).alias("question_norm")
    queries = select_valid_vectors(
        questions, col("question_id").alias("query_id"), question_norm
    )
    return find_nearest_neighbors(
        queries, read_stored_vectors(spark, folder), Ranking(scale_queries=False)
    ).select(
        col("query_id").alias("question_id"),
        "chunk_id",
        col("score").alias("inner_product"),
        "question_norm",
    )


def retrieve_top_k_approximate(
    spark: SparkSession, folder: str, k: int = 10
) -> DataFrame:
    """Return the approximate top ``k`` chunks per question, probing only the nearest cells of a stored index."""
    index = CellIndex.build(
        read_stored_vectors(spark, folder), new_scratch_path(spark, "cell-index")
    )
    queries = select_valid_vectors(
        read_input(spark, folder, "cost_questions"),
        col("question_id").alias("query_id"),
    )
    return index.search(queries, Ranking(k)).select(
        col("query_id").alias("question_id"),
        "hit_rank",
        "chunk_id",
        col("score").alias("similarity_score"),
    )


def compare_embedders(
    spark: SparkSession,
    folder: str,
    embedders: Sequence[Embedder] = (
        PrecomputedEmbedder(),
        TokenHashEmbedder(256, "tokens"),
    ),
    k: int = 3,
) -> DataFrame:
    """Compute retrieval metrics at ``k`` per embedder and question. A hit is relevant if the question names its service."""
    chunks = read_input(spark, folder, "anomaly_chunks").select(
        "chunk_id", "service_name", "text", "embedding"
    )
    questions = read_input(spark, folder, "cost_questions")
    return evaluation.compare_embedders(
        Lake.temporary(spark), questions, chunks, embedders, k
    ).select(
        "embedder",
        "question_id",
        "dimension",
        "hit_ids",
        "relevant_chunks",
        "precision_at_k",
        "reciprocal_rank",
    )


def find_historical_analogs(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each archived anomaly, find the ``k`` most similar earlier anomalies in the same account."""
    chunks = parse_chunk_fields(read_input(spark, folder, "anomaly_chunks"))
    return find_earlier_analogs(
        select_valid_vectors(chunks, "chunk_id", "account_id", "usage_date"), k
    )


def find_analogs_approximate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each archived anomaly, find ``k`` approximate nearest neighbors across all accounts."""
    return find_approximate_neighbors(
        read_stored_vectors(spark, folder), k, new_scratch_path(spark, "cell-index")
    ).select(
        col("query_id").alias("chunk_id"),
        "hit_rank",
        col("chunk_id").alias("analog_id"),
        col("score").alias("similarity_score"),
    )


def group_recurring_anomalies(
    spark: SparkSession, folder: str, min_score: float = 0.98
) -> DataFrame:
    """Group archived anomalies into incidents so that each incident is investigated only once."""
    return group_incidents(read_stored_vectors(spark, folder, "account_id"), min_score)


def cluster_anomaly_chunks(
    spark: SparkSession, folder: str, num_clusters: int = 16
) -> DataFrame:
    """Cluster the archived anomalies by embedding, store the centroids and return the cluster assignments."""
    clustering = cluster_vectors(
        read_stored_vectors(spark, folder).filter(~is_zero_vector(col("vector"))),
        num_clusters,
    )
    Lake.temporary(spark).cluster_centers.replace(clustering.centers)
    return clustering.members.select("chunk_id", "cluster_id", "distance")
