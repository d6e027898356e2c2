"""Voronoi cells that partition the unit sphere around a bounded set of centroids."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.vectors.matrices import to_list_array, iter_row_slices, unit_matrix

# Centroids are sent to every task, so their total element count is capped (32 MB).
MAX_CENTROID_ELEMENTS = 1 << 22

# Inner products of unit vectors quantized at this scale are exact in double precision. Cell assignment is
# therefore independent of the linear algebra library's summation order.
_QUANTIZATION_SCALE = 2.0**25
# Upper bound on the distance that quantization can add between two vectors.
_QUANTIZATION_TOLERANCE = 1e-5
# Means are computed from fixed-point sums at this scale, so they don't depend on the partitioning.
_SUM_SCALE = 2.0**36


def _quantize(matrix: np.ndarray) -> np.ndarray:
    return np.rint(matrix * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _validate_centroid_size(cell_count: int, dimension: int) -> None:
    if cell_count * dimension > MAX_CENTROID_ELEMENTS:
        raise ConfigurationError(
            f"{cell_count} centers of {dimension} numbers are too many to send to every task"
        )


def sample_vectors(
    df: DataFrame, sample_size: int, weight: Column | float = 1.0, seed: int = 0
) -> np.ndarray:
    """Return a weighted sample of ``sample_size`` unit vectors. Hashed ids make the sample deterministic."""
    uniform_hash = (
        shiftrightunsigned(xxhash64("chunk_id", lit(seed)), 11) + 1
    ) / 2.0**53
    keyed_df = df.select(
        "chunk_id", "vector", try_divide(-log(uniform_hash), lit(weight)).alias("wait")
    )
    return unit_matrix(
        keyed_df.orderBy(asc_nulls_last("wait"), "chunk_id")
        .limit(sample_size)
        .toArrow()["vector"]
    )


@dataclass(frozen=True)
class CellStats:
    """Per-cell ``sizes`` and ``means``, and the number of vectors reassigned to another cell (``moved``)."""

    sizes: np.ndarray
    means: np.ndarray
    moved: int


class Cells:
    """A set of centroids. Vectors are L2-normalized before they are compared with the centroids."""

    def __init__(self, centroids: np.ndarray):
        _validate_centroid_size(*centroids.shape)
        self.centers = _quantize(centroids)
        self._half_squares = (self.centers**2).sum(axis=1) / 2

    def __len__(self) -> int:
        return len(self.centers)

    def affinities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the affinity matrix, with a row per vector and a column per centroid. Higher means closer."""
        return _quantize(unit_vectors) @ self.centers.T - self._half_squares

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector."""
        assignments = [
            self.affinities(unit_vectors[row_slice]).argmax(axis=1)
            for row_slice in iter_row_slices(len(unit_vectors), len(self))
        ]
        return np.concatenate(assignments).astype(np.int32)

    def home(self, vector: Column) -> Column:
        """Return a column with the index of the vector's nearest centroid."""
        return arrow_udf(
            lambda vectors: pa.array(self.homes(unit_matrix(vectors))), "int"
        )(vector)

    def _chosen(
        self,
        mask_fn: Callable[..., np.ndarray],
        labels: np.ndarray,
        *input_columns: Column,
    ) -> Column:
        def select_cells(vectors, *columns):
            unit_vectors = unit_matrix(vectors)
            cell_ids = []
            counts = []
            for row_slice in iter_row_slices(len(unit_vectors), len(self)):
                mask = mask_fn(
                    self.affinities(unit_vectors[row_slice]),
                    *[column[row_slice].to_numpy() for column in columns],
                )
                cell_ids.append(labels[np.nonzero(mask)[1]].astype(np.int32))
                counts.append(mask.sum(axis=1))
            return to_list_array(np.concatenate(cell_ids), np.concatenate(counts))

        return arrow_udf(select_cells, "array<int>")(*input_columns)

    def closest(self, vector: Column, cell_count: int, labels: np.ndarray) -> Column:
        """Return the ``labels`` of the ``cell_count`` cells whose centroids are nearest to the vector."""
        cell_count = min(cell_count, len(self))

        def build_nearest_mask(affinities):
            mask = np.zeros(affinities.shape, bool)
            np.put_along_axis(
                mask,
                np.argpartition(-affinities, cell_count - 1, axis=1)[:, :cell_count],
                True,
                axis=1,
            )
            return mask

        return self._chosen(build_nearest_mask, labels, vector)

    def within(
        self, vector: Column, radius: Column, labels: np.ndarray | None = None
    ) -> Column:
        """Return the index or label of every cell that could contain a point within ``radius`` of the vector.

        Any point in another cell lies beyond the hyperplane bisecting the two centroids, so a cell whose
        hyperplane is outside the radius can safely be pruned.
        """

        def build_radius_mask(affinities, radii):
            assignments = affinities.argmax(axis=1)
            half_squared_distances = self._half_squares[
                assignments, None
            ] - self.affinities(self.centers[assignments])
            margins = affinities.max(axis=1, keepdims=True) - affinities
            return margins <= (radii[:, None] + _QUANTIZATION_TOLERANCE) * np.sqrt(
                2 * half_squared_distances
            )

        return self._chosen(
            build_radius_mask,
            np.arange(len(self)) if labels is None else labels,
            vector,
            radius,
        )

    def census(self, df: DataFrame, previous: "Cells | None" = None) -> CellStats:
        """Compute cell statistics in one pass over ``vector``. Each task emits only per-cell partial sums."""
        cell_count, dimension = self.centers.shape

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # One row per cell: vector sum, row count, then the number of rows reassigned from another cell.
            sums = np.zeros((cell_count, dimension + 2), np.int64)
            for batch in batches:
                unit_vectors = unit_matrix(batch["vector"])
                assignments = self.homes(unit_vectors)
                is_reassigned = assignments != (
                    assignments if previous is None else previous.homes(unit_vectors)
                )
                increments = np.column_stack(
                    [
                        np.rint(unit_vectors * _SUM_SCALE),
                        np.ones(len(unit_vectors)),
                        is_reassigned,
                    ]
                )
                np.add.at(sums, assignments, increments.astype(np.int64))
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"slot": nonzero_indices, "amount": sums.ravel()[nonzero_indices]}
            )

        totals = (
            df.select("vector")
            .mapInArrow(aggregate_partition, "slot long, amount long")
            .groupBy("slot")
            .agg(
                F.sum(col("amount").cast("decimal(28, 0)"))
                .cast("double")
                .alias("amount")
            )
            .toArrow()
        )
        sums = np.zeros((cell_count, dimension + 2))
        sums.ravel()[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
        sizes = sums[:, [dimension]]
        means = np.divide(
            sums[:, :dimension] / _SUM_SCALE,
            sizes,
            out=self.centers.copy(),
            where=sizes > 0,
        )
        return CellStats(sizes.ravel().astype(np.int64), means, int(sums[:, -1].sum()))


def fit_cells(
    df: DataFrame, cell_count: int, dimension: int, tolerance: float = 0.15
) -> Cells:
    """Fit roughly balanced cells to a non-empty DataFrame with ``chunk_id`` and ``vector`` columns.

    Centroids are initialized from sampled vectors and refined with Lloyd's algorithm over all rows, until the fraction
    of reassigned rows is at most ``tolerance``. A centroid set too large to send to every task is rejected.
    """
    _validate_centroid_size(cell_count, dimension)
    previous = None
    cells = Cells(np.unique(sample_vectors(df, cell_count), axis=0))
    while True:
        stats = cells.census(df, previous)
        if previous is not None and stats.moved <= tolerance * stats.sizes.sum():
            return Cells(stats.means[stats.sizes > 0])
        previous, cells = cells, Cells(stats.means)
