"""A Bloom filter over word windows (n-grams). It rejects most non-matching texts, with no false negatives."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    shiftrightunsigned,
)

from usage_ledger.workspace import materialize

NUM_HASHES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS, _LOW_HALF = 32, 0xFFFFFFFF
_CELL_BITS = 64


def window_hashes(words: Sequence[bytes], sizes: Collection[int]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each sliding window of words whose length is in ``sizes``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(len(words) + 1, np.uint64)
    selected_hashes = [word_hashes[:0]]
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        hashes = (hashes[:-1] + word_hashes[size - 1 :]) * _HASH_MULTIPLIER
        if size in sizes:
            selected_hashes.append(hashes)
    return np.concatenate(selected_hashes)


class WindowBloomFilter(NamedTuple):
    """The filter's bit array and its window sizes, in words.

    Double hashing sets ``NUM_HASHES`` bits per hash: the low half gives the first position, the high half the stride.
    """

    cells: np.ndarray
    sizes: frozenset[int]

    def admits(self, words: Sequence[bytes]) -> bool:
        """Return whether ``words`` might contain a window in the filter."""
        hashes = window_hashes(words, self.sizes)
        for i in range(NUM_HASHES):
            bit_indices = ((hashes & _LOW_HALF) + i * (hashes >> _HALF_BITS)) % (
                len(self.cells) * _CELL_BITS
            )
            hashes = hashes[
                (self.cells[bit_indices // _CELL_BITS] >> bit_indices % _CELL_BITS) & 1
                == 1
            ]
            if not len(hashes):
                return False
        return True


def build_bloom_filter(windows: DataFrame, max_bytes: int) -> WindowBloomFilter:
    """Build a Bloom filter from rows containing a window ``size`` and the signed ``hashes`` of windows of that size.

    Uses 64 bits per window, for a false positive rate of 1 in 30 million. The rate rises if capped at ``max_bytes``.
    """
    windows = materialize(windows, "window-hashes")
    num_windows, sizes = windows.agg(
        F.sum(F.size("hashes")), collect_set("size")
    ).first()
    cells = np.zeros(max(1, min(num_windows or 0, max_bytes // 8)), np.int64)
    start = col("hash").bitwiseAND(_LOW_HALF)
    stride = shiftrightunsigned("hash", _HALF_BITS)
    bit_indices = array(
        *((start + i * stride) % (len(cells) * _CELL_BITS) for i in range(NUM_HASHES))
    )
    nonzero_cells = (
        windows.select(explode("hashes").alias("hash"))
        .select(explode(bit_indices).alias("bit"))
        .groupBy(expr(f"bit div {_CELL_BITS}"))
        .agg(expr(f"bit_or(shiftleft(1L, int(bit % {_CELL_BITS})))"))
        .toArrow()
    )
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return WindowBloomFilter(cells.view(np.uint64), frozenset(sizes))
