"""Tests that input too large for the configured shuffle partitions runs in more tasks of bounded size, with identical results."""

import contextlib

import duckdb
import pytest

from tests.helpers import collect_multiset
from tests.load import generate_synthetic_events, measured
from usage_ledger import partitioning, queries
from usage_ledger.operators.versions import latest_versions
from usage_ledger.plans.corrections import merge_events
from usage_ledger.plans.stages import normalize
from usage_ledger.session import default_settings

EVENT_COUNT = 40_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic events and late corrections (also as messages) that change the usage date of 10% of the events."""
    path = tmp_path_factory.mktemp("many-accounts")
    column_exprs = {
        "account_id": "concat('account-', id)",
        "usage_date": "DATE'2024-03-10' + int(id % 8)",
    }
    late_column_exprs = column_exprs | {
        "usage_date": "DATE'2024-03-11' + int(id % 8)",
        "ingestion_date": "DATE'2025-01-26'",
    }
    generate_synthetic_events(
        spark,
        path / "billing_events.parquet",
        EVENT_COUNT,
        cost_usd="double(id % 100 - 1)",
        **column_exprs,
    )
    generate_synthetic_events(
        spark, path / "late_events.parquet", EVENT_COUNT // 10, **late_column_exprs
    ).selectExpr(
        "'billing-events' AS topic",
        "0L AS partition_no",
        "monotonically_increasing_id() AS offset_no",
        "TIMESTAMP_NTZ'2024-04-01' AS sent_at",
        "TIMESTAMP_NTZ'2024-04-01' AS received_at",
        "to_json(struct(*)) AS payload",
    ).write.parquet(
        str(path / "cost_messages.parquet")
    )
    return str(path)


@contextlib.contextmanager
def cramped(spark):
    """Temporarily use two shuffle partitions, disable auto-broadcast joins and stop AQE coalescing these tables into one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        with default_settings(spark, settings):
            yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_successive_large_merges_keep_task_size_bounded(
    spark, lake, tmp_path, monkeypatch
):
    base_df, first_batch_df, second_batch_df = [
        generate_synthetic_events(
            spark, tmp_path / str(n), EVENT_COUNT, cost_usd=f"id % {n}D"
        )
        for n in (3, 4, 5)
    ]
    expected = collect_multiset(
        latest_versions(base_df.union(first_batch_df).union(second_batch_df))
    )
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", EVENT_COUNT // 10)
    with cramped(spark), measured(spark) as metrics:
        normalize(lake, base_df)
        merge_events(lake, first_batch_df, "first")
        merge_events(lake, second_batch_df, "second")
        assert collect_multiset(lake.normalized.read()) == expected
    assert 0 < metrics["largest_share"] < EVENT_COUNT / 3
