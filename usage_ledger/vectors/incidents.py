"""Group each account's anomalies into incidents: connected components of near-duplicate vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from usage_ledger.errors import ConfigurationError
from usage_ledger.functions.embeddings import DIMENSION, is_zero_vector
from usage_ledger.operators.components import connected_components
from usage_ledger.schemas import LONG, record
from usage_ledger.vectors.accounts import (
    same_account_mask,
    partition_into_cells,
    split_accounts_by_size,
    visits,
)
from usage_ledger.vectors.matrices import SCORE_SCALE, iter_score_slices, unit_matrix
from usage_ledger.vectors.tiles import BLOCK_ROWS, map_tiles
from usage_ledger.workspace import materialize

INCIDENT_SCHEMA = record(chunk_id=LONG, incident_id=LONG, incident_size=LONG)

_QUERY_COLUMN_MAPPING = {"chunk_id": "query_id", "account_id": "query_account"}
_SEED_ROWS = 8
_SEEDING_PAIR_THRESHOLD = 200_000


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the ``left``-``right`` edges, mapping each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_tile_components(
    queries: pa.Table, corpus: pa.Table, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in a tile and, for each, the smallest id in its tile-local connected component.

    Near-duplicates form cliques, so finding every edge would be wasted work. Large tiles therefore link a few
    seed rows from each side first, then skip scoring pairs within the largest resulting component.
    """
    ids = np.union1d(queries["query_id"].to_numpy(), corpus["chunk_id"].to_numpy())
    roots = np.arange(len(ids))

    def get_node_indices(table: pa.Table, id_column: str) -> np.ndarray:
        return np.searchsorted(ids, table[id_column].to_numpy())

    def union_similar_pairs(query_subset: pa.Table, corpus_subset: pa.Table) -> None:
        nonlocal roots
        if not len(query_subset) or not len(corpus_subset):
            return
        left, right = get_node_indices(query_subset, "query_id"), get_node_indices(
            corpus_subset, "chunk_id"
        )
        for row_slice, scores in iter_score_slices(
            unit_matrix(query_subset["vector"]), unit_matrix(corpus_subset["vector"])
        ):
            edge_mask = (scores >= round(min_score * SCORE_SCALE)) & (
                roots[left[row_slice], None] != roots[right]
            )
            edge_mask &= same_account_mask(
                query_subset["query_account"][row_slice], corpus_subset["account_id"]
            )
            query_indices, corpus_indices = np.nonzero(edge_mask)
            roots = _union_sets(
                roots, left[row_slice][query_indices], right[corpus_indices]
            )

    if len(queries) * len(corpus) <= _SEEDING_PAIR_THRESHOLD:
        union_similar_pairs(queries, corpus)
    else:
        union_similar_pairs(queries, corpus[:: len(corpus) // _SEED_ROWS + 1])
        union_similar_pairs(queries[:: len(queries) // _SEED_ROWS + 1], corpus)
        in_largest = roots == np.bincount(roots).argmax()
        query_in_largest = in_largest[get_node_indices(queries, "query_id")]
        union_similar_pairs(
            queries.filter(query_in_largest),
            corpus.filter(~in_largest[get_node_indices(corpus, "chunk_id")]),
        )
        union_similar_pairs(queries.filter(~query_in_largest), corpus)
    return ids, ids[roots]


def _group_large_account_incidents(
    chunks_df: DataFrame, min_score: float, dimension: int, block_rows: int
) -> DataFrame:
    """Group incidents for accounts too large for one task. Each tile emits a spanning forest instead of all edges."""
    deduplicated_df = materialize(
        chunks_df.groupBy("account_id", "vector").agg(
            F.min("chunk_id").alias("chunk_id"), count("*").alias("copies")
        ),
        "distinct-vectors",
    )
    cells, assigned_df = partition_into_cells(deduplicated_df.drop("copies"), dimension)
    # If two linked vectors are in different cells, one is within half their distance of the cell boundary.
    radius = math.sqrt(2 - 2 * (min_score - 1 / SCORE_SCALE)) / 2
    probes_df, corpus_df = visits(
        assigned_df.withColumnsRenamed(_QUERY_COLUMN_MAPPING),
        assigned_df,
        cells,
        lit(radius),
    )

    def build_spanning_forest(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        ids, roots = _find_tile_components(queries, corpus, min_score)
        return pa.table({"high": ids, "low": roots}).filter(ids != roots)

    edges_df = map_tiles(
        probes_df,
        corpus_df,
        build_spanning_forest,
        record(high=LONG, low=LONG),
        block_rows,
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "chunk_id")
    labeled_df = deduplicated_df.join(components_df, "chunk_id", "left").withColumn(
        "incident_id", coalesce("root", "chunk_id")
    )
    sizes_df = labeled_df.groupBy("incident_id").agg(
        F.sum("copies").alias("incident_size")
    )
    incidents_df = labeled_df.drop("chunk_id").join(sizes_df, "incident_id")
    return chunks_df.join(incidents_df, ["account_id", "vector"]).select(
        INCIDENT_SCHEMA.names
    )


def group_incidents(
    chunks_df: DataFrame,
    min_score: float = 0.98,
    dimension: int = DIMENSION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Label each row (``chunk_id``, ``account_id``, ``vector``) with its incident's smallest chunk id and size.

    Two chunks in the same account are linked if their cosine similarity is at least ``min_score``. Accounts with
    up to ``block_rows`` chunks are processed in a single task; larger ones are distributed across the cluster.
    """
    if not 0 < min_score <= 1:
        raise ConfigurationError("min_score must be above 0 and at most 1")
    chunks_df = chunks_df.select("chunk_id", "account_id", "vector")
    is_singleton = col("account_id").isNull() | is_zero_vector(col("vector"))
    account_split = split_accounts_by_size(chunks_df.filter(~is_singleton), block_rows)

    def group_batch_incidents(batch: pa.Table) -> pa.Table:
        ids, roots = _find_tile_components(
            batch.rename_columns(_QUERY_COLUMN_MAPPING), batch, min_score
        )
        _, incident_indices, sizes = np.unique(
            roots, return_inverse=True, return_counts=True
        )
        return pa.table([ids, roots, sizes[incident_indices]], INCIDENT_SCHEMA.names)

    singletons_df = (
        chunks_df.filter(is_singleton)
        .select("chunk_id", "chunk_id", lit(1).cast("long"))
        .toDF(*INCIDENT_SCHEMA.names)
    )
    incidents_df = account_split.packs.applyInArrow(
        group_batch_incidents, INCIDENT_SCHEMA
    ).unionByName(singletons_df)
    if account_split.crowded is not None:
        incidents_df = incidents_df.unionByName(
            _group_large_account_incidents(
                account_split.crowded, min_score, dimension, block_rows
            )
        )
    return incidents_df
