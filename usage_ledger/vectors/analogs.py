"""Exact nearest-neighbor search for the most similar earlier anomalies within the same account."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt, unix_date

from usage_ledger.functions.embeddings import DIMENSION
from usage_ledger.vectors.accounts import (
    get_account_bucket,
    same_account_mask,
    partition_into_cells,
    split_accounts_by_size,
    visits,
)
from usage_ledger.vectors.exact import (
    Ranking,
    first_copies,
    build_hit_schema,
    search_groups,
)
from usage_ledger.vectors.matrices import SCORE_SCALE
from usage_ledger.vectors.tiles import BLOCK_ROWS
from usage_ledger.workspace import materialize

_QUERY_COLUMN_MAPPING = {
    "chunk_id": "query_id",
    "account_id": "query_account",
    "day_no": "query_day_no",
}


def _is_same_account(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    return same_account_mask(queries["query_account"], corpus["account_id"])


def _is_precedent(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    is_earlier = (
        queries["query_day_no"].to_numpy()[:, None] > corpus["day_no"].to_numpy()
    )
    return is_earlier & _is_same_account(queries, corpus)


def _search_large_accounts(
    chunks: DataFrame, ranking: Ranking, dimension: int, block_rows: int
) -> DataFrame:
    """Search each chunk's own cell first, then use its k-th score to prune cells that can't contain a better hit."""
    cells, grouped = partition_into_cells(
        materialize(chunks, "crowded-chunks"), dimension
    )
    corpus = materialize(
        first_copies(grouped, ranking.k, "account_id", "day_no"), "first-copies"
    )
    queries = grouped.withColumnsRenamed(_QUERY_COLUMN_MAPPING)
    same_cell_hits = search_groups(queries, corpus, ranking, block_rows)
    kth_scores = same_cell_hits.filter(col("hit_rank") == ranking.k).select(
        "query_id", "score"
    )
    min_cosine = coalesce("score", lit(-1.0)) - 1 / SCORE_SCALE
    routed_queries, routed_corpus = visits(
        queries.join(kth_scores, "query_id", "left"),
        corpus,
        cells,
        sqrt(2 - 2 * min_cosine),
    )
    return search_groups(
        routed_queries.drop("score"), routed_corpus, ranking, block_rows
    )


def find_earlier_analogs(
    chunks: DataFrame,
    k: int = 3,
    dimension: int = DIMENSION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` most similar earlier chunks in the same account for each chunk.

    Rows with a null ``chunk_id``, ``account_id``, ``usage_date`` or ``vector`` are ignored.
    Each small account is searched in a single task. An account with more than ``block_rows`` chunks is
    partitioned into cells, which distributes it across the cluster and prunes most pairwise comparisons.
    """
    ranking = Ranking(k, admits=_is_precedent)
    valid_chunks = chunks.select(
        "chunk_id", "account_id", unix_date("usage_date").alias("day_no"), "vector"
    ).dropna()
    split = split_accounts_by_size(valid_chunks, block_rows)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket_chunks = bucket.drop_columns("pack")
        return ranking.hits(
            bucket_chunks.rename_columns(_QUERY_COLUMN_MAPPING), bucket_chunks
        )

    schema = build_hit_schema(
        valid_chunks.withColumnsRenamed(_QUERY_COLUMN_MAPPING).schema,
        valid_chunks.schema,
    )
    hits = split.packs.applyInArrow(search_bucket, schema)
    if split.crowded is not None:
        hits = hits.unionByName(
            _search_large_accounts(split.crowded, ranking, dimension, block_rows)
        )
    return hits.select(
        col("query_id").alias("chunk_id"),
        "hit_rank",
        col("chunk_id").alias("analog_id"),
        col("score").alias("similarity_score"),
        (col("query_day_no") - col("day_no")).alias("days_earlier"),
    )


def find_archived_analogs(
    anomalies: DataFrame, archive: DataFrame, k: int = 1, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` hits for each new anomaly among the ``archive`` rows of the same account.

    Both inputs need ``chunk_id``, ``account_id`` and ``vector`` columns. An account has at most one anomaly per
    service and day, so even if it dominates the archive, its search cost grows only linearly with its archived rows.
    """
    archive = archive.dropna(subset="account_id")
    group_column = {"group": get_account_bucket("account_id", archive.count())}
    queries = anomalies.withColumns(group_column).withColumnsRenamed(
        _QUERY_COLUMN_MAPPING
    )
    return search_groups(
        queries,
        archive.withColumns(group_column),
        Ranking(k, admits=_is_same_account),
        block_rows,
    )
