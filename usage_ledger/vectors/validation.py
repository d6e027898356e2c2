"""Validate embeddings before indexing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, max_by, struct, when

from usage_ledger.functions.embeddings import all_finite, is_zero_vector, norm


def infer_dimension(chunks_df: DataFrame) -> int | None:
    """Return the most frequent non-zero ``embedding`` length, preferring the larger one on ties."""
    dimension_counts_df = (
        chunks_df.groupBy(array_size("embedding").alias("dimension"))
        .count()
        .filter("dimension > 0")
    )
    return dimension_counts_df.agg(
        max_by("dimension", struct("count", "dimension"))
    ).first()[0]


def build_embedding_report(
    chunks_df: DataFrame, dimension: int | None, key_column: str = "chunk_id"
) -> DataFrame:
    """Report each embedding's actual ``dimension``, its validation ``status`` and, if it is valid, its ``norm``."""
    embedding = col("embedding")
    length = array_size("embedding")
    status = (
        when(length.isNull() | (length == 0), "missing")
        .when(length != lit(dimension), "wrong_dimension")
        .when(~all_finite(embedding), "not_finite")
        .when(is_zero_vector(embedding), "zero")
        .otherwise("ok")
    )
    return chunks_df.withColumn("status", status).select(
        key_column,
        length.alias("dimension"),
        "status",
        when(col("status").isin("ok", "zero"), norm(embedding)).alias("norm"),
    )
