"""Exact top-k search.

Queries require a ``query_id`` and corpus rows a ``chunk_id``; both require a valid ``vector``. All other
columns are passed through to the hits, so their names must not collide.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from usage_ledger.errors import ConfigurationError
from usage_ledger.functions.embeddings import DIMENSION, is_valid_embedding
from usage_ledger.schemas import DOUBLE, INT, record
from usage_ledger.vectors.matrices import (
    SCORE_SCALE,
    as_matrix,
    iter_score_slices,
    unit_matrix,
)
from usage_ledger.vectors.tiles import BLOCK_ROWS, map_tiles

# Queries are broadcast only if their vectors contain at most this many elements in total.
MAX_BROADCAST_ELEMENTS = 1 << 18


def select_valid_vectors(
    df: DataFrame, *columns, dimension: int = DIMENSION
) -> DataFrame:
    """Filter to valid embeddings and select ``columns`` plus ``vector``, with the dimension in its metadata."""
    embedding = col("embedding")
    metadata = {"dimension": dimension}
    return df.filter(is_valid_embedding(embedding, dimension)).select(
        *columns, embedding.alias("vector", metadata=metadata)
    )


def first_copies(corpus: DataFrame, max_copies: int, *key_columns: str) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest ids for each combination of ``vector`` and ``key_columns``.

    Duplicates have equal scores and the smaller id wins ties, so the rest can't be in the top ``max_copies`` hits.
    """
    dedup_window = Window.partitionBy(
        xxhash64("vector"), *key_columns, "vector"
    ).orderBy("chunk_id")
    return (
        corpus.withColumn("_copy", row_number().over(dedup_window))
        .filter(col("_copy") <= max_copies)
        .drop("_copy")
    )


@dataclass(frozen=True)
class Ranking:
    """Rules for selecting the top ``k`` corpus rows per query.

    ``ties`` lists the corpus columns used as tie-breakers. The score is the cosine similarity or, if ``scale_queries``
    is false, the inner product of the raw query and the normalized corpus vector. ``admits`` returns a
    boolean mask of the corpus rows that each query is allowed to match.
    """

    k: int = 1
    ties: tuple[tuple[str, str], ...] = (("chunk_id", "ascending"),)
    scale_queries: bool = True
    admits: Callable[[pa.Table, pa.Table], np.ndarray] | None = None

    def __post_init__(self):
        if self.k < 1:
            raise ConfigurationError("k must be at least 1")

    def hits(self, queries: pa.Table, corpus: pa.Table) -> pa.Table:
        """Return each query's top-k hits within one tile, with their ``score`` and tile-local ``hit_rank``."""
        corpus = corpus.sort_by(list(self.ties))
        corpus_indices, scores = self._best(queries, corpus)
        is_hit = scores > -np.inf
        query_indices, ranks = np.nonzero(is_hit)
        left = queries.drop_columns("vector").take(query_indices)
        right = corpus.drop_columns("vector").take(corpus_indices[is_hit])
        return pa.table(
            [
                *left.columns,
                *right.columns,
                scores[is_hit] / SCORE_SCALE + 0.0,
                ranks.astype(np.int32) + 1,
            ],
            [*left.column_names, *right.column_names, "score", "hit_rank"],
        )

    def _best(
        self, queries: pa.Table, corpus: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return corpus indices and scores by query and rank. The score is ``-inf`` if no candidate remains."""
        shape = (len(queries), min(self.k, len(corpus)))
        corpus_indices = np.zeros(shape, np.int64)
        scores = np.zeros(shape)
        if not corpus_indices.size:
            return corpus_indices, scores
        query_matrix = (unit_matrix if self.scale_queries else as_matrix)(
            queries["vector"]
        )
        for row_slice, slice_scores in iter_score_slices(
            query_matrix, unit_matrix(corpus["vector"])
        ):
            if self.admits:
                slice_scores = np.where(
                    self.admits(queries[row_slice], corpus), slice_scores, -np.inf
                )
            row_indices = np.arange(len(slice_scores))
            for rank in range(shape[1]):
                # argmax returns the first maximum, and the corpus is already sorted by the tie-breakers.
                best_indices = corpus_indices[row_slice, rank] = slice_scores.argmax(
                    axis=1
                )
                scores[row_slice, rank] = slice_scores[row_indices, best_indices]
                slice_scores[row_indices, best_indices] = -np.inf
        return corpus_indices, scores

    def thin(self, hits: pa.Table) -> pa.Table:
        """Reduce the hits from several tiles to the top ``k`` per query within a task."""
        hits = hits.sort_by(
            [("query_id", "ascending"), ("score", "descending"), *self.ties]
        )
        query_ids = hits["query_id"].to_numpy()
        is_top_k = np.ones(len(query_ids), bool)
        is_top_k[self.k :] = query_ids[self.k :] != query_ids[: -self.k]
        return hits.filter(is_top_k)

    def merge(self, hits_df: DataFrame) -> DataFrame:
        """Merge the hits from all tiles into the global top ``k`` per query, numbered by ``hit_rank``."""
        tie_breakers = [
            asc(name) if order == "ascending" else desc(name)
            for name, order in self.ties
        ]
        rank_window = Window.partitionBy("query_id").orderBy(
            desc("score"), *tie_breakers
        )
        return hits_df.withColumn("hit_rank", row_number().over(rank_window)).filter(
            col("hit_rank") <= self.k
        )


def build_hit_schema(query_schema: StructType, corpus_schema: StructType) -> StructType:
    """Build the output schema of ``Ranking.hits``."""
    passthrough_fields = {
        field.name: field.dataType
        for field in [*query_schema, *corpus_schema]
        if field.name not in ("vector", "group")
    }
    return record(**passthrough_fields, score=DOUBLE, hit_rank=INT)


def search_groups(
    queries: DataFrame,
    corpus: DataFrame,
    ranking: Ranking,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top-k hits among the corpus rows in the same ``group``."""
    schema = build_hit_schema(queries.schema, corpus.schema)
    return ranking.merge(map_tiles(queries, corpus, ranking.hits, schema, block_rows))


def scan(
    queries: pa.Table, query_schema: StructType, corpus: DataFrame, ranking: Ranking
) -> DataFrame:
    """Run a small set of queries without shuffling the corpus. Each task emits at most ``k`` hits per query."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = None
        for batch in batches:
            hits = ranking.hits(queries, pa.table(batch))
            top_hits = (
                hits
                if top_hits is None
                else ranking.thin(pa.concat_tables([top_hits, hits]))
            )
        if top_hits is not None:
            yield from top_hits.to_batches()

    return ranking.merge(
        corpus.mapInArrow(
            search_partition, build_hit_schema(query_schema, corpus.schema)
        )
    )


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    ranking: Ranking,
    dimension: int = DIMENSION,
    broadcast_numbers: int = MAX_BROADCAST_ELEMENTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top-k corpus rows, with ``score`` and ``hit_rank``.

    A small query set is broadcast, so the corpus is scanned once without a shuffle. If the query vectors exceed
    ``broadcast_numbers`` elements, both sides are partitioned into tiles. Tiles include only the corpus columns
    needed for ranking; the remaining columns are joined back to the hits on the unique ``chunk_id``.
    """
    max_broadcast_rows = broadcast_numbers // max(dimension, 1)
    collected_queries = queries.limit(max_broadcast_rows + 1).toArrow()
    if len(collected_queries) <= max_broadcast_rows:
        return scan(collected_queries, queries.schema, corpus, ranking)
    constant_group = {"group": lit(0)}
    ranking_columns = (
        corpus.columns
        if ranking.admits
        else ["chunk_id", "vector", *dict(ranking.ties)]
    )
    payload_columns = [name for name in corpus.columns if name not in ranking_columns]
    pruned_df = corpus.drop(*payload_columns).withColumns(constant_group)
    hits_df = search_groups(
        queries.withColumns(constant_group), pruned_df, ranking, block_rows
    )
    if payload_columns:
        hits_df = hits_df.join(corpus.select("chunk_id", *payload_columns), "chunk_id")
    return hits_df.select(build_hit_schema(queries.schema, corpus.schema).names)
