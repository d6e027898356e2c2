"""Front coding and longest common prefix (LCP) aware merging for sorted runs of byte strings.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020), and Ng and Kakehi,
"Merging String Sequences by Longest Common Prefixes" (2008).
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (key, LCP length with the previous key, row index)
Entry = tuple[bytes, int, int]

_EXHAUSTED: Entry = (b"", -1, -1)
_STRIDE = 16


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes are equal."""
    try:
        while left[known] == right[known]:
            known += 1
            while (
                not known % _STRIDE
                and left[known : known + _STRIDE]
                == right[known : known + _STRIDE]
                != b""
            ):
                known += _STRIDE
    except IndexError:
        return min(len(left), len(right))
    return known


def front_code(keys: Sequence[bytes], values: np.ndarray) -> tuple[bytes, bytes]:
    """Compress sorted keys and their integer rows, omitting the prefix each key shares with the previous one."""
    lcps = [0, *map(common_prefix, keys, keys[1:])]
    tails = [key[lcp:] for key, lcp in zip(keys, lcps)]
    table = np.column_stack([lcps, list(map(len, tails)), values]).astype("<i8")
    # Transpose into byte planes so that the zero high bytes of small integers compress well.
    return zstandard.compress(table.view(np.uint8).T.tobytes(), 1), zstandard.compress(
        b"".join(tails), 1
    )


def read_run(
    numbers: bytes, tails: bytes, width: int, first: int
) -> tuple[Iterator[Entry], np.ndarray]:
    """Decode a front-coded run into its entries, indexed from ``first``, and their rows of ``width`` integers."""
    byte_planes = np.frombuffer(zstandard.decompress(numbers), np.uint8).reshape(
        8 * (width + 2), -1
    )
    table = byte_planes.T.copy().view("<i8")

    def iter_entries() -> Iterator[Entry]:
        tail_bytes = zstandard.decompress(tails)
        key = b""
        offset = 0
        for row_index, lcp, tail_length in zip(
            itertools.count(first), table[:, 0].tolist(), table[:, 1].tolist()
        ):
            key = key[:lcp] + tail_bytes[offset : offset + tail_length]
            offset += tail_length
            yield key, lcp, row_index

    return iter_entries(), table[:, 2:]


def decode_run(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, yielding each entry with its LCP relative to the previous output key.

    Each node stores a loser and its LCP with the key that beat it. Along the path of the last emitted key, all LCPs
    are relative to that key, so the longer LCP identifies the smaller key. Keys are compared only when their LCPs
    are equal, and the comparison skips that prefix.
    """
    num_runs = len(runs)
    keys = [b""] * num_runs
    row_indices = [0] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    pending_runs = list(range(num_runs))
    winner = None
    while num_runs:
        if pending_runs:
            winner = pending_runs.pop()
        keys[winner], lcp, row_indices[winner] = next(runs[winner], _EXHAUSTED)
        node = winner + num_runs
        while node := node >> 1:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node], loser_lcps[node] = winner, lcp
                break
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node] = winner, lcp
                winner, lcp = opponent, opponent_lcp
            elif opponent_lcp == lcp >= 0:
                winner_key = keys[winner]
                opponent_key = keys[opponent]
                loser_lcps[node] = mismatch_pos = common_prefix(
                    winner_key, opponent_key, lcp
                )
                if (
                    opponent_key[mismatch_pos : mismatch_pos + 1]
                    < winner_key[mismatch_pos : mismatch_pos + 1]
                ):
                    losers[node], winner = winner, opponent
        else:
            if lcp < 0:
                return
            yield keys[winner], lcp, row_indices[winner]
