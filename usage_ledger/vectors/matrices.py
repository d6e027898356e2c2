"""Task-local helpers for converting vectors between Arrow and NumPy and scoring them in slices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores use fixed-point values with six decimal places, so ties are consistent across machines.
SCORE_SCALE = 1e6
# A score matrix of this size fits in the CPU cache.
_MAX_SCORES_PER_SLICE = 1 << 19
# rint rounds half to even; this factor scales exact halves just enough to round them away from zero.
_ROUND_HALF_AWAY_FACTOR = 1 + 2.0**-48


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    flat_values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat_values.astype(np.float64).reshape(len(vectors), -1)


def unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``as_matrix``, but L2-normalize each row. Zero vectors are left unchanged."""
    matrix = as_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat ``values`` into an Arrow array of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def iter_row_slices(row_count: int, column_count: int) -> Iterator[slice]:
    """Split ``row_count`` rows into slices small enough to score against ``column_count`` vectors at once."""
    step = max(32, _MAX_SCORES_PER_SLICE // column_count)
    return (
        slice(start, min(start + step, row_count))
        for start in range(0, row_count, step)
    )


def iter_score_slices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each row slice of ``left`` and its inner products with the rows of ``right``, in whole millionths."""
    scaled = left * (SCORE_SCALE * _ROUND_HALF_AWAY_FACTOR)
    for row_slice in iter_row_slices(len(left), len(right)):
        scores = scaled[row_slice] @ right.T
        yield row_slice, np.rint(scores, out=scores)
