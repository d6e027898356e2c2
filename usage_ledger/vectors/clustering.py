"""Deterministic k-means over unit vectors, independent of the input partitioning.

``pyspark.ml`` isn't used because clusters must be reproducible and never empty, and its initialization
and floating-point sums both depend on the partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit

from usage_ledger.errors import ConvergenceError
from usage_ledger.schemas import INT, LONG, VECTOR, record
from usage_ledger.sources.tables import create_local_dataframe
from usage_ledger.vectors.cells import Cells, sample_vectors
from usage_ledger.vectors.matrices import unit_matrix

CENTROID_SCHEMA = record(cluster_id=INT, size=LONG, center=VECTOR)

_SEEDING_PASSES = 2
_CANDIDATES_PER_CLUSTER = 8
_SEEDING_STEPS = 10
# Unit vectors closer than this differ only by rounding error in the single-precision input.
_SAME_DIRECTION_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ClusteringResult:
    """The cluster ``centers``, and the ``members`` with their ``cluster_id`` and ``distance`` to the centroid."""

    centers: DataFrame
    members: DataFrame


def _init_centroids(df: DataFrame, cluster_count: int) -> Cells:
    """Initialize centroids with scalable k-means++ (Bahmani et al., 2012).

    Each pass samples candidates from all rows, favoring those far from the existing candidates. All rows are then
    aggregated by nearest candidate, and the resulting means are clustered, weighted by row count.
    """
    candidates = sample_vectors(df, _CANDIDATES_PER_CLUSTER * cluster_count)
    for iteration in range(1, _SEEDING_PASSES + 1):
        assigned_df = _assign_clusters(df, Cells(candidates), candidates)
        new_candidates = sample_vectors(
            assigned_df,
            _CANDIDATES_PER_CLUSTER * cluster_count,
            col("distance") ** 2,
            iteration,
        )
        candidates = np.unique(np.vstack([candidates, new_candidates]), axis=0)
    stats = Cells(candidates).census(df)
    return _cluster_points(
        stats.means[stats.sizes > 0], stats.sizes[stats.sizes > 0], cluster_count
    )


def _cluster_points(
    points: np.ndarray, weights: np.ndarray, cluster_count: int
) -> Cells:
    rng = np.random.default_rng(0)
    seeds = [points[weights.argmax()]]
    distances = np.linalg.norm(points - seeds[0], axis=1)
    while len(seeds) < cluster_count and distances.max() > _SAME_DIRECTION_TOLERANCE:
        seeds.append(
            rng.choice(points, p=weights * distances**2 / (weights @ distances**2))
        )
        distances = np.minimum(distances, np.linalg.norm(points - seeds[-1], axis=1))
    cells = Cells(np.array(seeds))
    for _ in range(_SEEDING_STEPS):
        assignments = cells.homes(points)
        cells = Cells(
            np.array(
                [
                    np.average(points, 0, weights * (assignments == cell))
                    for cell in np.unique(assignments)
                ]
            )
        )
    return cells


def _assign_clusters(df: DataFrame, cells: Cells, means: np.ndarray) -> DataFrame:
    def assign_batch(vectors):
        unit_vectors = unit_matrix(vectors)
        cluster_ids = cells.homes(unit_vectors)
        distances = np.linalg.norm(unit_vectors - means[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster_id", "distance"]
        )

    assignment = arrow_udf(assign_batch, "cluster_id int, distance double")("vector")
    return df.withColumn("_located", assignment).select(*df.columns, "_located.*")


def cluster_vectors(
    df: DataFrame,
    cluster_count: int = 16,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> ClusteringResult:
    """Cluster rows with a ``chunk_id`` and a non-zero ``vector``. Too few distinct vectors yield fewer clusters.

    Each pass scans all rows once. Training converges when a centroid update reassigns at most a ``tolerance``
    fraction of the rows. Raises ``ConvergenceError`` if it has not converged after ``max_passes``.
    """
    spark, row_count = df.sparkSession, df.count()
    if not row_count:
        members_df = df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
        return ClusteringResult(
            create_local_dataframe(spark, [], CENTROID_SCHEMA), members_df
        )

    cells = _init_centroids(df, cluster_count)
    stats = cells.census(df)
    for _ in range(max_passes):
        nonempty_means = stats.means[stats.sizes > 0]
        if len(nonempty_means) < cluster_count:
            # Seed a new cluster with the vector farthest from its assigned centroid.
            outlier = (
                _assign_clusters(df, cells, stats.means)
                .orderBy(desc("distance"), "chunk_id")
                .limit(1)
                .toArrow()
            )
            if outlier["distance"][0].as_py() <= _SAME_DIRECTION_TOLERANCE:
                break
            cells = Cells(np.vstack([nonempty_means, unit_matrix(outlier["vector"])]))
            stats = cells.census(df)
            continue
        updated_cells = Cells(nonempty_means)
        updated_stats = updated_cells.census(df, previous=cells)
        if updated_stats.moved <= tolerance * row_count:
            break
        cells, stats = updated_cells, updated_stats
    else:
        raise ConvergenceError(
            f"the clusters were still moving after {max_passes} passes"
        )

    centroids = [
        {
            "cluster_id": int(cell),
            "size": int(stats.sizes[cell]),
            "center": stats.means[cell],
        }
        for cell in np.flatnonzero(stats.sizes)
    ]
    return ClusteringResult(
        create_local_dataframe(spark, centroids, CENTROID_SCHEMA),
        _assign_clusters(df, cells, stats.means),
    )
