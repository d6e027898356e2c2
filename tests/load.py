"""Helpers for generating large test inputs and collecting Spark task metrics."""

import contextlib
import uuid
from collections import Counter

from usage_ledger.schemas import EVENT, conform


def generate_synthetic_events(spark, path, count, **overrides):
    """Write synthetic events for 100 accounts over 20 days to one Parquet file and read them back.

    ``overrides`` maps column names to SQL expressions that replace the defaults.
    """
    column_exprs = {
        "event_id": "left(md5(string(id)), 14)",
        "usage_date": "DATE'2025-01-01' + pmod(hash(id, 1), 20)",
        "account_id": "left(md5(string(pmod(hash(id, 2), 100))), 12)",
        "service_name": "concat('service-', pmod(hash(id, 3), 20))",
        "cost_usd": "pmod(hash(id, 4), 5000) / 100",
        "ingestion_date": "DATE'2025-01-25'",
    } | overrides
    events_df = spark.range(count, numPartitions=1).selectExpr(
        [f"{sql} AS {name}" for name, sql in column_exprs.items()]
    )
    conform(events_df, EVENT).write.parquet(str(path))
    return spark.read.parquet(str(path))


@contextlib.contextmanager
def measured(spark):
    """Yield a counter that is filled on exit with shuffle, output and peak scan memory metrics for the block's jobs.

    ``largest_share`` is the maximum number of shuffle records read by a single task.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 1000).iterator()
        while tasks.hasNext():
            task_metrics = tasks.next().taskMetrics().get()
            metrics[
                "shuffled_rows"
            ] += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics["bytes"] += (
                task_metrics.shuffleWriteMetrics().bytesWritten()
                + task_metrics.outputMetrics().bytesWritten()
            )
            metrics["largest_share"] = max(
                metrics["largest_share"],
                task_metrics.shuffleReadMetrics().recordsRead(),
            )
            records_written = (
                task_metrics.shuffleWriteMetrics().recordsWritten()
                + task_metrics.outputMetrics().recordsWritten()
            )
            if task_metrics.inputMetrics().recordsRead() and records_written > 1000:
                metrics["scan_memory"] = max(
                    metrics["scan_memory"], task_metrics.peakExecutionMemory()
                )
