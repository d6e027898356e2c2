"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a start segment
from which every chain of l consecutive segments differs in at most l * d / m bits. The full chain contains at least
m - d matching segments, and these thresholds leave few possible positions for them. Each combination of start and
positions is a probe: fingerprints that match on its segments become candidate pairs. Candidates are filtered on
successive chain prefixes, and only the remaining pairs get the full Hamming distance check.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.workspace import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for finding near-duplicate fingerprints, which differ in at most ``max_distance`` bits.

    More ``segments`` produce more probes with longer keys. At distance 4, seven segments give 35 probes of 27 bits,
    suitable for about ten billion fingerprints, and nine give 126 probes of 35 bits.
    """

    max_distance: int = 4
    segments: int = 7

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ConfigurationError(
                f"a ring needs more segments than its distance, and at most {FINGERPRINT_BITS}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: tuple[int, ...] | range) -> np.uint64:
        """Return the bitmask of the segments at the given ring ``offsets`` from ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return np.uint64(
            sum(
                1 << bit
                for bit in range(FINGERPRINT_BITS)
                if bit * self.segments // FINGERPRINT_BITS in segment_ids
            )
        )

    def probes(self) -> Iterator[tuple[int, np.uint64]]:
        """Yield ``(start, mask)`` for each chain start and each feasible combination of its first matching segments."""
        for offsets in itertools.combinations(
            range(1, self.segments), self.segments - self.max_distance - 1
        ):
            # Each skipped segment differs in at least one bit, which counts against the distance budget.
            if all(
                offset - num_matching <= self.budget(offset)
                for num_matching, offset in enumerate(offsets, 1)
            ):
                yield from (
                    (start, self.mask(start, (0, *offsets)))
                    for start in range(self.segments)
                )

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks by start, budget)`` for the longest chain at each budget below ``max_distance``."""
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in range(self.segments)]
                ),
                self.budget(length),
            )
            for length in range(2, self.segments)
            if self.budget(length) < self.budget(length + 1)
        ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``/``right`` node pair (union-find) and return the root of every node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_links(
    batch: pa.RecordBatch, checks: list[tuple[np.ndarray, int]], max_distance: int
) -> pa.RecordBatch:
    """Compare the fingerprints within each tile and link each to the minimum of its connected component."""
    tiles, starts, fingerprints = (column.to_numpy() for column in batch.columns)
    bits = fingerprints.view(np.uint64)
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, "right") - 1 - np.arange(len(tiles))
    )
    active_rows = np.arange(len(tiles))
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        candidates = active_rows = active_rows[remaining_in_tile[active_rows] >= offset]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        for masks, budget in checks:
            within_budget = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return pa.record_batch(
        {
            "high": unique_fingerprints[non_roots],
            "low": unique_fingerprints[roots[non_roots]],
        }
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition skewed buckets into blocks, with one tile per pair of blocks. Other buckets get one tile each."""
    skewed_buckets = (
        entries.groupBy("bucket").count().filter(col("count") > 2 * block_rows)
    )
    skewed_buckets = materialize(
        skewed_buckets.select(
            "bucket", ceil(col("count") / block_rows).alias("blocks")
        ),
        "crowded",
    )
    block = pmod(xxhash64("fingerprint", "bucket"), col("blocks"))
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), block)
    pair_tiles = transform(
        other_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    tiles = when(col("blocks").isNull(), array("bucket")).otherwise(pair_tiles)
    return entries.join(skewed_buckets, "bucket", "left").select(
        explode(tiles).alias("tile"), "start", "fingerprint"
    )


def near_links(
    fingerprints: DataFrame, config: PigeonringConfig, block_rows: int
) -> DataFrame:
    """Return ``(high, low)`` edges that preserve the connected components of the near-duplicate graph.

    Expects distinct ``fingerprint`` values. A task compares at most about two blocks of ``block_rows`` rows with each
    other, and emits fewer edges than it receives fingerprints. Candidate pairs are never materialized as rows.
    """
    probes = [
        struct(
            lit(start).cast("byte").alias("start"),
            lit(int(mask.astype(np.int64))).cast("long").alias("mask"),
        )
        for start, mask in config.probes()
    ]
    bucket = xxhash64("start", "mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = fingerprints.select("fingerprint", inline(array(*probes))).withColumn(
        "bucket", bucket
    )
    checks = config.chain_checks()

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(batch, checks, config.max_distance)
            for batch in _align_batches_to_tiles(batches)
        )

    tiles = (
        _assign_tiles(entries, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(link_partition, "high long, low long")
