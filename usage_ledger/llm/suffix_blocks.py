"""Minimizer-based suffix sampling that preserves every repeated window.

Each window is anchored at its minimizer: the position, among its first ``reach``, whose 8-byte n-gram has the
smallest hash. This depends only on the window's content, so identical windows have their anchors at the same
offset, and the suffixes there share a prefix of at least ``core`` bytes. Adjacent windows usually share an anchor
and form a block, so about two in every ``reach`` suffixes are enough to represent all windows.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from usage_ledger.llm.spans import Span, merge_spans

NGRAM_BYTES = 8
INITIAL_CORE_BYTES = 32
REACH_DIVISOR = 12

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_SINGLE_BYTES = [bytes([value]) for value in range(256)]


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampling density for windows of ``window`` bytes. A ``reach`` of 1 samples every suffix."""

    window: int
    reach: int

    @property
    def core(self) -> int:
        """The number of bytes, starting at the anchor, that every window of a block contains."""
        return self.window - self.reach + 1

    def blocks(self, data: bytes) -> tuple[list[bytes], np.ndarray]:
        """Return the sort key and start offset of each block. ``data`` must be at least one window long.

        A key consists of the block's bytes from the anchor onward, then its bytes before the anchor, then one byte
        holding the anchor's offset within the block.
        """
        num_ngrams = len(data) - self.core + 1
        ngrams = np.ndarray(num_ngrams, "<u8", data, strides=1)
        minimizers = (ngrams * _HASH_MULTIPLIER & ~_POSITION_MASK) | np.arange(
            num_ngrams, dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        bounds = np.concatenate(
            (
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            )
        )
        starts = bounds[:-1]
        ends = bounds[1:] + (self.window - 1)
        offsets = zip(
            starts.tolist(),
            (minimizers[starts] & _POSITION_MASK).tolist(),
            ends.tolist(),
        )
        keys = [
            data[anchor:end] + data[start:anchor] + _SINGLE_BYTES[anchor - start]
            for start, anchor, end in offsets
        ]
        return keys, starts

    def shared_windows(self, keys: Sequence[bytes]) -> Iterator[list[Span]]:
        """Yield, for each block, the spans covered by windows that occur more than once across the given blocks."""
        size = self.window
        windows = [
            [text[pos : pos + size] for pos in range(len(text) - size + 1)]
            for text in map(block_text, keys)
        ]
        counts = Counter()
        for block_windows in windows:
            counts.update(block_windows)
        for block_windows in windows:
            yield merge_spans(
                (pos, pos + size)
                for pos, window in enumerate(block_windows)
                if counts[window] > 1
            )


def block_text(key: bytes) -> bytes:
    """Reconstruct a block's original bytes from its sort key."""
    suffix_length = len(key) - 1 - key[-1]
    return key[suffix_length:-1] + key[:suffix_length]


def iter_sampling_levels(window: int) -> Iterator[SuffixSampling]:
    """Yield increasingly dense sampling levels, ending with one that samples every suffix."""
    reach = min(window - INITIAL_CORE_BYTES + 1, len(_SINGLE_BYTES))
    while reach > 1:
        yield SuffixSampling(window, reach)
        reach //= REACH_DIVISOR
    yield SuffixSampling(window, 1)
