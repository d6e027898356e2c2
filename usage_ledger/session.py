"""Helpers for creating a Spark session and running independent jobs concurrently."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_settings(cores: int) -> dict[str, str]:
    """Return the Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Skip local checksum files: without its native library, Hadoop spawns a process per file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    app_name: str = "usage-ledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults, leaving master and resources to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or Zstandard, which compresses IDs much better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the tuning ``defaults`` for keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_smaller_shuffle_partitions(
    spark: SparkSession,
) -> contextlib.AbstractContextManager:
    """Temporarily default to a smaller advisory partition size for shuffles of narrow rows.

    Spark sizes tasks by compressed bytes, which underestimates the data volume of such rows.
    """
    return default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
