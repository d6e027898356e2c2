"""Pluggable embedders that convert a text column to vectors."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from usage_ledger.errors import ConfigurationError, ModelUnavailableError
from usage_ledger.explain.remote import CallPolicy, Endpoint, with_model_output
from usage_ledger.functions.embeddings import DIMENSION
from usage_ledger.schemas import EMBEDDING, STRING, record
from usage_ledger.vectors.matrices import to_list_array

EMBEDDER_CONF_KEY = "spark.usage_ledger.embedder"


class Embedder(Protocol):
    """Interface for text embedders. Vectors are comparable only if their embedders share a ``name``.

    If ``dimension`` is None, an index infers it from the input vectors.
    """

    name: str
    dimension: int | None

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add an ``embedding`` column, and an ``embedding_error`` column explaining any null embedding."""


def _hash_bucket(token: str, dimension: int) -> int:
    return (
        int(hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()[:8], 16)
        % dimension
    )


def _count_hashed_tokens(texts: pa.Array, dimension: int) -> pa.Array:
    # Byte-level tokenization in Arrow is over 10x faster than Spark's regexp_replace.
    cleaned = pc.replace_substring_regex(
        texts.cast(pa.binary()), "[^A-Za-z0-9 ]+", " "
    ).cast(pa.string())
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(cleaned))
    # Hash each distinct token once per batch. Empty tokens go to an extra bucket that is dropped.
    tokens = pc.list_flatten(token_lists).dictionary_encode()
    bucket_lookup = [
        _hash_bucket(token, dimension) if token else dimension
        for token in tokens.dictionary.to_pylist()
    ]
    buckets = np.array(bucket_lookup, np.int64)[tokens.indices.to_numpy()]
    flat_indices = (
        pc.list_parent_indices(token_lists).to_numpy() * (dimension + 1) + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * (dimension + 1)).reshape(
        len(texts), -1
    )
    return to_list_array(
        counts[:, :dimension].astype(np.float32).ravel(), np.full(len(texts), dimension)
    )


@dataclass(frozen=True)
class TokenHashEmbedder:
    """Offline feature-hashing embedder that counts ASCII alphanumeric tokens in MD5 hash buckets."""

    dimension: int = DIMENSION
    name: str = "token-hash"

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        dimension = self.dimension
        # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
        embed_udf = arrow_udf(
            lambda texts: _count_hashed_tokens(texts, dimension), EMBEDDING
        ).asNondeterministic()
        return df.withColumns(
            {
                "embedding": embed_udf(text_column),
                "embedding_error": lit(None).cast("string"),
            }
        )


@dataclass(frozen=True)
class PrecomputedEmbedder:
    """Pass-through embedder for rows that already have an ``embedding`` from an external model."""

    name: str = "stored"
    dimension: int | None = None

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        return df.withColumn("embedding_error", lit(None).cast("string"))


def _embed_and_validate(
    embed_texts: Callable, dimension: int | None, texts: list[str]
) -> list[np.ndarray]:
    vectors = np.asarray(embed_texts(texts), np.float32)
    if vectors.ndim != 2 or vectors.shape != (
        len(texts),
        dimension or vectors.shape[1],
    ):
        raise ModelUnavailableError(
            f"expected {len(texts)} vectors of {dimension or 'any'} numbers, got {vectors.shape}"
        )
    return list(vectors)


@dataclass(frozen=True)
class ClientEmbedder:
    """Embedder backed by a callable that maps a batch of texts to vectors, such as ``Endpoint.embed``."""

    name: str
    dimension: int | None
    embed_texts: Callable[[list[str]], list[list[float]]]
    texts_per_call: int = 64
    policy: CallPolicy = CallPolicy()

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        model_fn = partial(_embed_and_validate, self.embed_texts, self.dimension)
        output_schema = record(embedding=EMBEDDING, embedding_error=STRING)
        return with_model_output(
            df, text_column, model_fn, output_schema, self.policy, self.texts_per_call
        )


def get_configured_embedder(spark: SparkSession) -> Embedder:
    """Return the embedder configured by ``spark.usage_ledger.embedder``: 'token-hash' (default) or 'hosted'."""
    embedder_type = spark.conf.get(EMBEDDER_CONF_KEY, "token-hash")
    dimension = int(spark.conf.get(f"{EMBEDDER_CONF_KEY}.dimension", "0")) or None
    if embedder_type == "token-hash":
        return TokenHashEmbedder(dimension or DIMENSION)
    if embedder_type == "hosted":
        endpoint = Endpoint.from_settings(spark, EMBEDDER_CONF_KEY)
        policy = CallPolicy.from_settings(spark, EMBEDDER_CONF_KEY)
        return ClientEmbedder(endpoint.model, dimension, endpoint.embed, policy=policy)
    raise ConfigurationError(
        f"unknown embedder {embedder_type!r}; choose 'token-hash' or 'hosted'"
    )
