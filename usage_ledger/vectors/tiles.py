"""Tiled pairwise comparison of two sets of vectors, with bounded task sizes."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from usage_ledger.workspace import materialize

BLOCK_ROWS = 8192

_TILE_KEY_COLUMNS = ["group", "query_block", "corpus_block"]


def _replicate_to_tiles(
    df: DataFrame,
    block_counts_df: DataFrame,
    id_column: str,
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash each row into one block on its own side and replicate it for every block on the other side."""
    block_count, other_block_count = (
        coalesce(f"{name}_blocks", lit(1)) for name in (side, other_side)
    )
    return df.join(block_counts_df, "group", "left").select(
        # Re-alias the columns to avoid ambiguous references when both sides of the cogroup share a source.
        *[col(name).alias(name) for name in df.columns],
        pmod(xxhash64(id_column), block_count).alias(f"{side}_block"),
        explode(sequence(lit(0), other_block_count - 1)).alias(f"{other_side}_block"),
    )


def map_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``kernel`` to each tile, covering every query-corpus pair within a ``group`` exactly once.

    If either side of a group exceeds ``block_rows`` rows, it is hashed into blocks by ``query_id`` or ``chunk_id``.
    Each pair of blocks (a tile) is a separate call, which distributes skewed groups across the cluster.
    Row pairs exist only as numeric values inside the kernel, which should return few rows per query.
    """
    tagged_df = queries.select("group", lit(True).alias("is_query")).unionByName(
        corpus.select("group", lit(False).alias("is_query"))
    )
    query_blocks, corpus_blocks = (
        greatest(ceil(count_if(side_condition) / block_rows), lit(1))
        for side_condition in (col("is_query"), ~col("is_query"))
    )
    block_counts_df = materialize(
        tagged_df.groupBy("group")
        .agg(query_blocks.alias("query_blocks"), corpus_blocks.alias("corpus_blocks"))
        .filter(col("query_blocks") * col("corpus_blocks") > 1),
        "split-groups",
    )
    return (
        _replicate_to_tiles(queries, block_counts_df, "query_id", "query", "corpus")
        .groupBy(_TILE_KEY_COLUMNS)
        .cogroup(
            _replicate_to_tiles(
                corpus, block_counts_df, "chunk_id", "corpus", "query"
            ).groupBy(_TILE_KEY_COLUMNS)
        )
        .applyInArrow(
            lambda left, right: kernel(
                left.drop_columns(_TILE_KEY_COLUMNS),
                right.drop_columns(_TILE_KEY_COLUMNS),
            ),
            schema,
        )
    )
