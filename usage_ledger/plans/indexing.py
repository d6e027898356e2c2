"""Build text chunks from validated facts and index them for vector search."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, md5, struct, to_json, when
from pyspark.sql.types import StructField

from usage_ledger.errors import ConfigurationError, ModelUnavailableError
from usage_ledger.explain.embedders import Embedder
from usage_ledger.explain.prompts import Corpus, get_corpus_dimension
from usage_ledger.functions.embeddings import divide_by_norm, is_valid_embedding, norm
from usage_ledger.operators import chunks as chunking
from usage_ledger.operators.anomalies import THRESHOLD_PCT, detect_percent_anomalies
from usage_ledger.operators.quality import filter_complete_days
from usage_ledger.schemas import CHUNK_DOCUMENT
from usage_ledger.session import run_concurrently
from usage_ledger.sources.json_files import (
    read_json_arrays,
    write_json_arrays,
    write_json_lines,
)
from usage_ledger.sources.lake import Lake
from usage_ledger.vectors.approximate import CellIndex
from usage_ledger.vectors.validation import build_embedding_report, infer_dimension
from usage_ledger.workspace import materialize_with_metrics, tidily

# Embedder name recorded for an index built from chunks that already have embeddings.
PRECOMPUTED = "precomputed"


def store_latest_chunks(lake: Lake, facts: DataFrame, count: int = 20) -> DataFrame:
    """Write a text chunk for each of the latest ``count`` facts as JSON and return the stored chunks."""
    view_name = f"facts_{uuid.uuid4().hex}"
    facts.createTempView(view_name)
    try:
        latest_facts = chunking.get_latest_facts(lake.spark, view_name, count)
        return write_json_lines(
            chunking.build_spend_chunks(latest_facts),
            lake.path("retrieval/latest_chunks"),
        )
    finally:
        lake.spark.catalog.dropTempView(view_name)


def store_anomaly_chunks(
    lake: Lake, facts: DataFrame, run_date: date, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Write a text chunk for each anomaly as gzipped JSON and return the stored chunks.

    The stored ``facts`` are validated first. Withheld days produce no chunks and aren't used as prior-day baselines.
    """
    anomalies = detect_percent_anomalies(
        filter_complete_days(facts, run_date), threshold_pct
    )
    return write_json_lines(
        chunking.build_change_chunks(anomalies),
        lake.path("retrieval/anomaly_chunks"),
        "gzip",
    )


def import_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate chunks from JSON array files. All fields except ``text`` are optional.

    The files may lack IDs or contain several chunks per fact, so ``chunk_id`` is a hash of the content.
    """
    chunks = (
        read_json_arrays(spark, path, CHUNK_DOCUMENT).dropna(subset="text").distinct()
    )
    return chunks.withColumn("chunk_id", md5(to_json(struct(CHUNK_DOCUMENT.names))))


def export_chunks(lake: Lake, path: str) -> None:
    """Write the indexed chunks as JSON array files, with every field cast to string."""
    documents = lake.index.read().select(
        [col(name).cast("string") for name in ["chunk_id", *CHUNK_DOCUMENT.names]]
    )
    write_json_arrays(documents, path, key="chunk_id")


@tidily
def embed_chunks(lake: Lake, chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Store each chunk with its text embedding, so the index can be rebuilt without re-embedding."""
    return lake.chunk_embeddings.replace(embedder.embed(chunks, "text"))


def _embedding_failure_metrics() -> list[Column]:
    return [
        F.count("embedding_error").alias("failures"),
        F.min("embedding_error").alias("example"),
    ]


def _require_no_failures(metrics: dict) -> None:
    if metrics["failures"]:
        raise ModelUnavailableError(
            f"{metrics['failures']} texts got no embedding, for instance: {metrics['example']}"
        )


def embed_all(df: DataFrame, text_column: str, embedder: Embedder) -> DataFrame:
    """Embed ``text_column`` and materialize the result. Raises ``ModelUnavailableError`` if any call fails."""
    embedded, metrics = materialize_with_metrics(
        embedder.embed(df, text_column), "embeddings", *_embedding_failure_metrics()
    )
    _require_no_failures(metrics)
    return embedded


def _build_index_entries(embedded: DataFrame, dimension: int) -> DataFrame:
    # Unit vectors are stored as doubles: single precision would change scores in the sixth decimal place.
    embedding = col("embedding")
    return (
        embedded.filter(is_valid_embedding(embedding, dimension))
        .withColumn("_length", norm(embedding))
        .withColumn("unit_vector", divide_by_norm(embedding, col("_length")))
        .drop("_length", "embedding", "embedding_error")
    )


def _store_index(
    lake: Lake,
    entries: DataFrame,
    embedded: DataFrame,
    embedder_name: str,
    dimension: int,
) -> DataFrame:
    """Overwrite the index with ``entries`` and quarantine the ``embedded`` chunks that have invalid embeddings."""
    # Store the embedder name as column metadata so it is written with the vectors and can't go stale.
    entries_with_metadata = entries.withMetadata(
        "unit_vector", {"embedder": embedder_name, "dimension": dimension}
    )
    quarantine_report = build_embedding_report(
        embedded.filter(~is_valid_embedding(col("embedding"), dimension)), dimension
    )
    run_concurrently(
        lake.spark,
        lambda: lake.index.replace(entries_with_metadata),
        lambda: lake.unindexed_chunks.replace(quarantine_report.drop("norm")),
    )
    return lake.index.read()


def build_index(
    lake: Lake,
    embedded: DataFrame,
    embedder_name: str = PRECOMPUTED,
    dimension: int | None = None,
) -> DataFrame:
    """Rebuild and return the index from the chunks whose ``embedding`` has ``dimension`` finite values.

    ``dimension`` defaults to the most common embedding length. All other chunks are quarantined.
    """
    dimension = dimension or infer_dimension(embedded) or 0
    return _store_index(
        lake,
        _build_index_entries(embedded, dimension),
        embedded,
        embedder_name,
        dimension,
    )


@tidily
def index_texts(lake: Lake, chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed all chunks and build the index. If any embedding call fails, raise and leave the index unchanged."""
    observation = Observation()
    embedded = lake.chunk_embeddings.replace(
        embedder.embed(chunks, "text").observe(
            observation, *_embedding_failure_metrics()
        )
    )
    _require_no_failures(observation.get)
    return build_index(lake, embedded, embedder.name, embedder.dimension)


def _require_embedder(vector_field: StructField, embedder: Embedder) -> None:
    """Raise if the column metadata doesn't match ``embedder``, as vectors from different models aren't comparable."""
    expected_metadata = {
        "embedder": embedder.name,
        "dimension": embedder.dimension or vector_field.metadata.get("dimension"),
    }
    if vector_field.metadata != expected_metadata:
        raise ConfigurationError(
            f"the index was built with {vector_field.metadata}, not {expected_metadata}"
        )


def _read_index_for_embedder(lake: Lake, embedder: Embedder) -> DataFrame:
    index = lake.index.read()
    _require_embedder(index.schema["unit_vector"], embedder)
    return index


@tidily
def refresh_index(lake: Lake, chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Sync the index to contain exactly ``chunks``, embedding only those whose ``status`` is 'added' or 'changed'.

    If an embedding call fails or the vector dimension has changed, the job fails and the index is left unchanged.
    """
    index = _read_index_for_embedder(lake, embedder)
    existing_entries = index.select(
        "chunk_id", col("text").alias("indexed_text"), "unit_vector"
    )
    status = (
        when(isnull("indexed_text"), "added")
        .when(col("indexed_text") != col("text"), "changed")
        .otherwise("kept")
    )
    # This join is evaluated twice, first with the vectors pruned. That is cheaper than materializing them.
    chunks_with_status = (
        chunks.join(existing_entries, "chunk_id", "left")
        .withColumn("status", status)
        .drop("indexed_text")
    )
    is_unchanged = col("status") == "kept"
    embedded = embed_all(
        chunks_with_status.filter(~is_unchanged).drop("unit_vector"), "text", embedder
    )
    existing_dimension = get_corpus_dimension(as_corpus(index))
    dimension = embedder.dimension or infer_dimension(embedded) or existing_dimension
    if existing_dimension not in (0, dimension):
        raise ModelUnavailableError(
            f"the index holds vectors of {existing_dimension} numbers, but the model now gives {dimension}"
        )
    entries = chunks_with_status.filter(is_unchanged).unionByName(
        _build_index_entries(embedded, dimension)
    )
    return _store_index(lake, entries, embedded, embedder.name, dimension)


def as_corpus(index: DataFrame) -> DataFrame:
    """Convert the index to the schema expected by the search functions."""
    return index.drop("status").withColumnRenamed("unit_vector", "vector")


def build_cell_index(lake: Lake, embedder: Embedder) -> CellIndex:
    """Write a copy of the index partitioned into cells, for when a full scan per batch is too expensive."""
    corpus = as_corpus(_read_index_for_embedder(lake, embedder))
    return CellIndex.build(corpus, lake.cell_index_path, get_corpus_dimension(corpus))


def open_corpus(lake: Lake, embedder: Embedder, probes: int | None = None) -> Corpus:
    """Open the lake's index for search, checking that it was built with ``embedder``.

    If ``probes`` is set, use the latest index from ``build_cell_index``, initially probing that many cells per query.
    """
    if probes is None:
        return as_corpus(_read_index_for_embedder(lake, embedder))
    index = CellIndex.open(lake.spark, lake.cell_index_path)
    _require_embedder(index.entries.schema["vector"], embedder)
    return replace(index, probes=probes)
