"""Partition sizing by row count, so that task size stays bounded as a table grows.

Adaptive query execution coalesces the partitions of a sort or aggregation, but never adds any. With the session's
fixed partition count, each one would grow with the table. ``row_count`` may be an estimate: it never affects results.
"""

import contextlib
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from usage_ledger.session import default_settings, use_smaller_shuffle_partitions

_ROWS_PER_TASK = 1_000_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _required_partitions(row_count: int) -> int:
    return math.ceil(row_count / _ROWS_PER_TASK)


def _needs_more_partitions(spark: SparkSession, row_count: int) -> bool:
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return _required_partitions(row_count) > int(configured_partitions)


def repartition_by_hash(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition by ``keys``, using the session's partition count or more if ``row_count`` requires it."""
    if _needs_more_partitions(rows.sparkSession, row_count):
        return rows.repartition(_required_partitions(row_count), *keys)
    return rows.repartition(*keys)


def repartition_by_range(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Range-partition by ``keys``, choosing the partition count as ``repartition_by_hash`` does."""
    if _needs_more_partitions(rows.sparkSession, row_count):
        return rows.repartitionByRange(_required_partitions(row_count), *keys)
    return rows.repartitionByRange(*keys)


def repartition_if_needed(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition before a join or aggregation on ``keys`` if the session has too few partitions for ``row_count``.

    For a join, apply this to the smaller side. Spark can then still broadcast it, or shuffle the other side to match.
    """
    return (
        repartition_by_hash(rows, row_count, *keys)
        if _needs_more_partitions(rows.sparkSession, row_count)
        else rows
    )


@contextlib.contextmanager
def tasks_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to ``row_count`` rows and coalesce only very small partitions."""
    settings = {}
    if _required_partitions(row_count) > spark.sparkContext.defaultParallelism:
        settings["spark.sql.files.minPartitionNum"] = str(
            _required_partitions(row_count)
        )
    if _needs_more_partitions(spark, row_count):
        settings[_INITIAL_PARTITIONS_KEY] = str(_required_partitions(row_count))
    with default_settings(spark, settings), use_smaller_shuffle_partitions(spark):
        yield
