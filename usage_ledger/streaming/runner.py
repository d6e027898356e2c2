"""Streaming job runner with shared checkpointing, state store settings and idempotent sinks."""

import contextlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.session import run_concurrently, default_settings
from usage_ledger.sources.filesystem import is_local
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import DeliveryLog
from usage_ledger.workspace import cached, scratch_scope

# Keep state off-heap in RocksDB and upload only the changelog for each batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local renames are already atomic, and Spark's default manager spawns several processes per checkpoint file.
LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch writer, checkpointed in the lake under ``name``.

    ``write`` receives the batch and a batch name. After a crash Spark replays the same batch under the
    same name, so ``write`` must be idempotent.
    """

    lake: Lake
    name: str
    stream: DataFrame
    write: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at zero with a new checkpoint; the query ID keeps them from being mistaken for replays.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            self.write(batch, f"{self.name}-{query_id[:8]}-{batch_id:08d}")

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Process available data and stop, or run at ``trigger_interval`` (e.g. "1 minute") if set."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        spark = self.stream.sparkSession
        checkpoint_path = self.lake.path(f"checkpoints/{self.name}")
        defaults = STATE_DEFAULTS | (
            LOCAL_CHECKPOINT_DEFAULTS if is_local(spark, checkpoint_path) else {}
        )
        with default_settings(spark, defaults):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint_path)
                .foreachBatch(self._write_batch)
                .trigger(**trigger)
                .start()
            )


def run(*jobs: StreamJob, every: str | None = None) -> None:
    """Run jobs concurrently until all terminate. The first failure stops the others and is raised."""
    with contextlib.ExitStack() as cleanup:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(every))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def make_append_writer(
    *routes: tuple[DeliveryLog, Callable[[DataFrame], DataFrame]]
) -> Callable[[DataFrame, str], None]:
    """Build a writer that computes each batch once and appends each route's transformed output to its log."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        def make_append_task(log, transform):
            return lambda: log.append(batch_name, transform(batch))

        with cached(batch) if len(routes) > 1 else contextlib.nullcontext():
            if not any(
                run_concurrently(
                    batch.sparkSession, *[make_append_task(*route) for route in routes]
                )
            ):
                # Stateful operators commit only when their output is consumed, so evaluate already written batches too.
                batch.write.format("noop").mode("overwrite").save()

    return write_batch
