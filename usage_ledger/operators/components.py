"""Connected components for graphs of any size and diameter.

Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). It uses only min aggregations and joins, so no task holds all neighbors of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from usage_ledger.workspace import materialize, scratch_scope


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbors, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its smallest neighbor."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.join(_get_min_neighbors(edges), "high").select(
        source_node.alias("high"), col("lowest").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    needs_contraction = (F.max("links_down") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(needs_contraction.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given edges from a ``high`` to a ``low`` node ID.

    The root is the component's smallest node and has no row of its own.
    """
    with scratch_scope(input_edges.sparkSession) as scope:
        edges = materialize(input_edges.select("high", "low").distinct(), "edges")
        while not _has_converged(edges):
            edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
        scope.keep_latest()
    return edges.select(col("high").alias("node"), col("low").alias("root"))
