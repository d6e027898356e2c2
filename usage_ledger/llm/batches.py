"""Helpers for processing Arrow text batches in slices, so task memory usage doesn't scale with batch size."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``SLICE_BYTES`` unless it is already configured.

    Spark keeps several off-heap copies of each batch, which at the default size take up much of a small
    executor's memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices totaling roughly ``target_size`` each. Rows are never split; null sizes count as zero."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_size)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(sizes)])
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a view of ``data`` as a binary array. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_sliced_udf(
    func: Callable, return_type: pa.DataType, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch one slice at a time.

    ``func`` receives an array of texts, with nulls replaced by empty strings, and one array per additional column.
    """

    def apply_in_slices(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(
                    texts[row_slice].fill_null(""),
                    *(column[row_slice] for column in other_columns)
                )
                for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes)
            ]
        )

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))


def make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create a UDF like ``make_sliced_udf``, but call ``func`` once per row with Python values."""
    return make_sliced_udf(
        lambda *columns: pa.array(
            map(func, *(c.to_pylist() for c in columns)), return_type
        ),
        return_type,
    )
