"""Partitioning of chunks for pairwise comparison within each account."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from usage_ledger.vectors.cells import Cells, fit_cells
from usage_ledger.workspace import materialize, materialize_with_metrics

# Small accounts are hashed into buckets of about this many chunks, with one kernel call per bucket.
_ROWS_PER_BUCKET = 256
# Below this many chunks per cell, routing a query to a cell costs more than scoring it there.
_ROWS_PER_CELL = 128
_MIN_CELLS = 4
# Sentinel cell ID that represents all cells of an account.
_WHOLE_ACCOUNT_CELL = -1


@dataclass(frozen=True)
class AccountSplit:
    """Chunks split by account size: bucketed small accounts (``packs``) and large accounts, if any (``crowded``)."""

    packs: GroupedData
    crowded: DataFrame | None


def get_account_bucket(account_column: str, chunk_count: int) -> Column:
    """Return the account's hash bucket, deriving the number of buckets from the total ``chunk_count``."""
    return pmod(xxhash64(account_column), lit(chunk_count // _ROWS_PER_BUCKET + 1))


def split_accounts_by_size(chunks: DataFrame, size_threshold: int) -> AccountSplit:
    """Separate the accounts that have too many chunks to compare pairwise in a single task."""
    account_sizes = chunks.groupBy("account_id").count()
    row_count, max_account_size = account_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    small_account_chunks = chunks
    large_account_chunks = None
    if row_count and max_account_size > size_threshold:
        large_accounts = materialize(
            account_sizes.filter(col("count") > size_threshold).select("account_id"),
            "crowded-accounts",
        )
        small_account_chunks, large_account_chunks = (
            chunks.join(large_accounts, "account_id", how).select(chunks.columns)
            for how in ("anti", "semi")
        )
    return AccountSplit(
        small_account_chunks.withColumn(
            "pack", get_account_bucket("account_id", row_count or 0)
        ).groupBy("pack"),
        large_account_chunks,
    )


def partition_into_cells(chunks: DataFrame, dimension: int) -> tuple[Cells, DataFrame]:
    """Fit cells sized for the largest account.

    Return the cells and the materialized chunks, with a ``group`` key hashed from account and cell.
    """
    max_account_size = (
        chunks.groupBy("account_id").count().agg(F.max("count")).first()[0]
    )
    cell_count = max(
        _MIN_CELLS,
        min(max_account_size // _ROWS_PER_CELL, 2 * math.isqrt(max_account_size)),
    )
    cells = fit_cells(chunks, cell_count, dimension)
    grouped = chunks.withColumn(
        "group", xxhash64("account_id", cells.home(col("vector")))
    )
    return cells, materialize(grouped, "account-cells")


def visits(
    queries: DataFrame, corpus: DataFrame, cells: Cells, radius: Column
) -> tuple[DataFrame, DataFrame]:
    """Route queries to the cells they must probe, and return the queries and corpus keyed by ``group``.

    Each query shares one ``group`` with every corpus row of its ``query_account`` within ``radius``.
    A query is replicated to every cell in range. With near-duplicates that is almost every cell, so a query that
    probes more than a quarter of them scans the whole account instead, using far fewer and larger tiles.
    """
    needs_full_scan = size("cells") > max(_MIN_CELLS, len(cells) // 4)
    routed, metrics = materialize_with_metrics(
        queries.withColumn("cells", cells.within(col("vector"), radius)).withColumn(
            "cells",
            when(needs_full_scan, lit([_WHOLE_ACCOUNT_CELL])).otherwise(col("cells")),
        ),
        "visits",
        count_if(array_contains("cells", _WHOLE_ACCOUNT_CELL)).alias("roaming"),
    )
    if metrics["roaming"]:
        corpus = corpus.unionByName(
            corpus.withColumn("group", xxhash64("account_id", lit(_WHOLE_ACCOUNT_CELL)))
        )
    exploded = routed.withColumn("cell", explode("cells"))
    return (
        exploded.withColumn("group", xxhash64("query_account", "cell")).drop(
            "cells", "cell"
        ),
        corpus,
    )


def same_account_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix that is true where ``left[i]`` and ``right[j]`` are the same account."""
    account_ids = pc.unique(right)
    return (
        pc.index_in(left, account_ids).fill_null(-1).to_numpy()[:, None]
        == pc.index_in(right, account_ids).to_numpy()
    )
