"""Approximate nearest neighbor search over an inverted file (IVF) index, probing only the most promising cells."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, explode, least, lit, sqrt

from usage_ledger.functions.embeddings import DIMENSION, is_zero_vector
from usage_ledger.schemas import INT, LONG, VECTOR, record
from usage_ledger.sources.tables import Table, create_local_dataframe
from usage_ledger.vectors.cells import Cells, fit_cells
from usage_ledger.vectors.exact import Ranking, first_copies, search_groups
from usage_ledger.vectors.matrices import as_matrix
from usage_ledger.workspace import materialize, scratch_scope

_CENTROID_SCHEMA = record(cell=INT, size=LONG, center=VECTOR)


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of corpus rows keyed by ``cell``. ``cell_ids`` and ``sizes`` describe the non-empty ``cells``.

    A query first searches its ``probes`` nearest cells. Any better hit lies within the distance to its current k-th
    hit, and in d dimensions a displacement of that length typically covers only 1/sqrt(d) of it towards a given cell
    boundary. A second pass therefore searches the cells whose boundary is within ``caution`` times that projected
    distance. A ``caution`` of sqrt(d) gives full recall. Results never depend on the other queries in the batch.
    """

    entries: DataFrame
    cells: Cells
    cell_ids: np.ndarray
    sizes: np.ndarray
    probes: int = 2
    caution: float = 2.0

    @classmethod
    def build(
        cls, corpus: DataFrame, path: str, dimension: int = DIMENSION
    ) -> "CellIndex":
        """Assign the n corpus rows to about sqrt(n) cells and write the index under ``path``."""
        spark = corpus.sparkSession
        row_count = corpus.count()
        cells = (
            fit_cells(corpus, math.isqrt(row_count), dimension)
            if row_count
            else Cells(np.zeros((1, dimension)))
        )
        assigned_df = corpus.withColumn("cell", cells.home(col("vector"))).hint(
            "rebalance", "cell"
        )
        entries_df = Table(spark, f"{path}/entries").replace(
            assigned_df.sortWithinPartitions("cell")
        )
        # Safe to collect: at most one row per centroid.
        sizes = dict(entries_df.groupBy("cell").count().collect()) or {0: 0}
        centroids = [
            {"cell": cell, "size": size, "center": cells.centers[cell]}
            for cell, size in sizes.items()
        ]
        return cls._of(
            entries_df,
            Table(spark, f"{path}/centers").replace(
                create_local_dataframe(spark, centroids, _CENTROID_SCHEMA)
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CellIndex":
        """Load an existing index from ``path``."""
        return cls._of(
            Table(spark, f"{path}/entries").read(),
            Table(spark, f"{path}/centers", _CENTROID_SCHEMA).read(),
        )

    @classmethod
    def _of(cls, entries_df: DataFrame, centroids_df: DataFrame) -> "CellIndex":
        centroids = centroids_df.toArrow().sort_by("cell")
        return cls(
            entries_df,
            Cells(as_matrix(centroids["center"])),
            centroids["cell"].to_numpy(),
            centroids["size"].to_numpy(),
        )

    def _search_cells(self, routed_df: DataFrame, ranking: Ranking) -> DataFrame:
        probes_df = routed_df.withColumn("group", explode("cells")).drop("cells")
        # Collects at most one row per centroid. A literal filter can be pushed down, so the scan skips other cells.
        cell_ids_sql = ", ".join(
            str(row.group) for row in probes_df.select("group").distinct().collect()
        )
        entries_df = self.entries.filter(
            f"cell IN ({cell_ids_sql or 'NULL'})"
        ).withColumnRenamed("cell", "group")
        return search_groups(probes_df, entries_df, ranking)

    def search(self, queries: DataFrame, ranking: Ranking) -> DataFrame:
        """Return each query's top-k hits within its probed cells. The scores are exact."""
        with scratch_scope(queries.sparkSession) as scope:
            hits_df = materialize(self._search_twice(queries, ranking), "hits")
            scope.keep_latest()
        return hits_df

    def _search_twice(self, queries: DataFrame, ranking: Ranking) -> DataFrame:
        vector = col("vector")
        # Probe enough cells that even the smallest ones yield k hits after excluding a self-match.
        min_probes = (
            int(np.searchsorted(np.sort(self.sizes).cumsum(), ranking.k + 1)) + 1
        )
        nearest_cells = self.cells.closest(
            vector, max(self.probes, min_probes), self.cell_ids
        )
        routed_df = materialize(queries.withColumn("cells", nearest_cells), "probes")
        first_pass_hits_df = materialize(
            self._search_cells(routed_df, ranking), "first-hits"
        )

        kth_scores_df = first_pass_hits_df.filter(col("hit_rank") == ranking.k).select(
            "query_id", "score"
        )
        radius_factor = min(
            1.0, self.caution / math.sqrt(max(self.cells.centers.shape[1], 1))
        )
        candidate_cells = self.cells.within(
            vector,
            radius_factor * sqrt(2 - 2 * least("score", lit(1.0))),
            self.cell_ids,
        )
        second_pass_df = routed_df.filter(~is_zero_vector(vector)).join(
            kth_scores_df, "query_id"
        )
        second_pass_df = materialize(
            second_pass_df.withColumn(
                "cells", array_except(candidate_cells, "cells")
            ).drop("score"),
            "probes",
        )
        return ranking.merge(
            first_pass_hits_df.unionByName(self._search_cells(second_pass_df, ranking))
        )


def _is_not_self_match(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    return queries["query_id"].to_numpy()[:, None] != corpus["chunk_id"].to_numpy()


def find_approximate_neighbors(
    corpus: DataFrame, k: int, index_path: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return ``k`` approximate nearest neighbors per row, keyed by ``query_id`` and excluding self-matches."""
    # Cap duplicates so that a heavily repeated vector doesn't cause a quadratic number of comparisons.
    index = CellIndex.build(
        materialize(first_copies(corpus, k + 1), "first-copies"), index_path, dimension
    )
    return index.search(
        corpus.select(col("chunk_id").alias("query_id"), "vector"),
        Ranking(k, admits=_is_not_self_match),
    )
