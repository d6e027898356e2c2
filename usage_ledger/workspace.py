"""Materialize intermediate results on shared storage so that they survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from usage_ledger.errors import ConfigurationError
from usage_ledger.session import is_single_process, get_parquet_codec
from usage_ledger.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="usage-ledger-", ignore_cleanup_errors=True
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and gives the planner accurate size statistics, so later joins broadcast
    the table only if it is actually small.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=get_parquet_codec(rows.sparkSession))
    _scratch_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregate metrics observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics), label), observation.get


@dataclass(frozen=True)
class ScratchScope:
    """Paths of the intermediate tables owned by a ``scratch_scope`` and by its enclosing scope."""

    written: list[str]
    outer: list[str]

    def keep_latest(self) -> None:
        """Transfer the most recently materialized table to the enclosing scope so that it outlives this one."""
        self.outer.append(self.written.pop())


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track the tables that ``materialize`` creates within the block and delete only those on exit.

    Any result that depends on these tables must be written, shown or retained with ``keep_latest`` inside the block.
    """
    scope = ScratchScope([], _scratch_paths.get([]))
    token = _scratch_paths.set(scope.written)
    try:
        yield scope
    finally:
        _scratch_paths.reset(token)
        for path in scope.written:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def tidily(job: Callable) -> Callable:
    """Wrap a job that writes its results in its own scratch scope. Its first argument needs a ``spark`` attribute."""

    @functools.wraps(job)
    def wrapper(instance, *args, **kwargs):
        with scratch_scope(instance.spark):
            return job(instance, *args, **kwargs)

    return wrapper


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse across the jobs in the block. This leaves no files behind, which suits streaming."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
