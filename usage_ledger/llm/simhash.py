"""Near-duplicate detection with SimHash.

Detection reads each text once and never shuffles it. Fingerprints are deduplicated by a partial aggregate,
``pigeonring`` links similar ones, and the resulting graph is grouped into connected components.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.batches import make_row_udf
from usage_ledger.llm.documents import NULL_ID_SENTINEL, document_key, temp_column_name
from usage_ledger.llm.pigeonring import FINGERPRINT_BITS, PigeonringConfig, near_links
from usage_ledger.operators.components import connected_components
from usage_ledger.workspace import materialize, scratch_scope

SEED = 42
SHINGLES_PER_BATCH = 50_000
NUM_SALTS = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table that is unique on ``join_key``, salting by document key to avoid skew.

    Each lookup row is replicated only for the salts that actually occur with its join key.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64("key"), lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def _find_group_representatives(
    fingerprints_df: DataFrame, ring: PigeonringConfig, block_rows: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum document key (``leader``)."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("key"), count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    # A tile's spanning edges depend on how rows are batched, so materialize them before any shuffle reads them.
    edges_df = materialize(near_links(distinct_df, ring, block_rows), "near-links")
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("key").alias("leader"), F.sum("rows").alias("rows")
    )
    groups_df = materialize(groups_df.filter(col("rows") > 1).drop("rows"), "groups")
    return materialize(
        _salted_left_join(members_df, groups_df, "root")
        .select("fingerprint", "leader")
        .dropna(),
        "leaders",
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, ring: PigeonringConfig, block_rows: int
) -> DataFrame:
    """Return each row's ``doc_id``, document ``key``, ``fingerprint`` and its group's minimum key (``leader``)."""
    if shingle_words < 1 or block_rows < 1:
        raise ConfigurationError(
            "a shingle needs at least one word, and a block at least one row"
        )
    fingerprint_udf = make_row_udf(
        lambda text: fingerprint(text, shingle_words), pa.int64()
    )
    fingerprints_df = documents.select(
        "doc_id",
        document_key().alias("key"),
        fingerprint_udf(col("text").cast("binary")).alias("fingerprint"),
    )
    with scratch_scope(documents.sparkSession) as scope:
        fingerprints_df = materialize(fingerprints_df, "fingerprints")
        joined_df = _salted_left_join(
            fingerprints_df,
            _find_group_representatives(fingerprints_df, ring, block_rows),
            "fingerprint",
        )
        grouped_df = materialize(
            joined_df.withColumn("leader", coalesce("leader", "key")), "near-duplicates"
        )
        scope.keep_latest()
    return grouped_df


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    ring: PigeonringConfig = PigeonringConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` per row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. A null text or one without words has fingerprint 0 and is linked like any other. Fingerprints
    are linked if their Hamming distance is at most ``ring.max_distance``. ``component_id`` is the minimum ID in the
    connected component, or null if all its IDs are null. Duplicate rows get identical results. ``block_rows`` limits
    the work per task and does not affect the result.
    """
    component_id = nullif(col("leader.id"), lit(NULL_ID_SENTINEL)).alias("component_id")
    return _with_group_representatives(
        documents, shingle_words, ring, block_rows
    ).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    ring: PigeonringConfig = PigeonringConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the minimum ID, with all its columns.

    Ties are broken by a hash of the text and then by the remaining columns.
    """
    representatives_df = _with_group_representatives(
        documents, shingle_words, ring, block_rows
    ).filter(col("key") == col("leader"))
    key_col = temp_column_name()
    order_col = temp_column_name()
    rank_col = temp_column_name()
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    # The join can reuse the window's shuffle only if the key type exactly matches that of the materialized keys.
    doc_key = document_key().cast(representatives_df.schema["key"].dataType)
    return (
        documents.select(
            "*",
            doc_key.alias(key_col),
            to_json(struct("*").dropFields("text")).alias(order_col),
        )
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .join(representatives_df.select(col("key").alias(key_col)).distinct(), key_col)
        .drop(key_col, order_col, rank_col)
    )
