import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, count

from tests.helpers import (
    to_multiset,
    day,
    events,
    get_data_file_mtimes,
    make_df,
    collect_multiset,
)
from usage_ledger import queries
from usage_ledger.errors import ConfigurationError, SchemaMismatchError
from usage_ledger.schemas import FACT, FACT_KEY, ARCHIVED_CHUNK
from usage_ledger.session import run_concurrently, default_settings
from usage_ledger.sources import tables
from usage_ledger.sources.catalog import discover_partitions, register_external_table
from usage_ledger.sources.filesystem import exists
from usage_ledger.sources.json_files import read_json_arrays, write_json_arrays
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import DeliveryLog, SnapshotTable
from usage_ledger.sources.text_files import read_numbered_lines
from usage_ledger.workspace import materialize, scratch_scope, get_shared_dir


def facts(spark, *rows):
    return make_df(
        spark,
        FACT,
        [
            (account_id, "s", day(usage_day), Decimal(cost))
            for account_id, usage_day, cost in rows
        ],
    )


def test_failed_write_leaves_all_partitions_unchanged(spark, lake):
    lake.facts.replace(facts(spark, ("a", 1, 1), ("a", 2, 2)))
    mtimes_before = get_data_file_mtimes(lake.facts.path)
    failing_metric = count(assert_true(col("total_cost_usd") < 6)).alias("checked")
    with pytest.raises(Exception, match="is not true"):
        lake.facts.replace(
            facts(spark, ("a", 1, 5), ("a", 3, 6)), measures=[failing_metric]
        )
    assert get_data_file_mtimes(lake.facts.path) == mtimes_before


def test_snapshot_replace_is_atomic_and_supports_self_overwrite(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "numbers"))
    snapshot.replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        snapshot.replace(
            spark.range(9), [count(assert_true(col("id") < 6)).alias("checked")]
        )
    snapshot.replace(snapshot.read().filter("id > 0"))
    assert collect_multiset(snapshot.read()) == to_multiset([(1,), (2,)])
    snapshot.replace(snapshot.read().filter("id > 2"))
    assert snapshot.read().isEmpty()


def test_upsert_matches_null_keys_and_supports_deletes(spark, lake):
    lake.facts.replace(
        facts(spark, (None, 1, 1), ("a", 1, 2), ("a", None, 3), ("a", 2, 4))
    )
    changes_df = facts(spark, (None, 1, 10), ("b", 1, 20), ("a", None, 0))
    assert lake.facts.upsert(changes_df, FACT_KEY, keep=col("total_cost_usd") > 0) == {
        day(1),
        None,
    }
    assert collect_multiset(lake.facts.read()) == collect_multiset(
        facts(spark, (None, 1, 10), ("a", 1, 2), ("b", 1, 20), ("a", 2, 4))
    )


def test_delivery_is_written_once_and_immutable(spark, lake):
    row = ("e1", 1, "a", "s", 1.005, 2)
    assert lake.append_events("007", events(spark, row, row))
    mtimes_before = get_data_file_mtimes(lake.raw.path)
    assert not lake.append_events("007", events(spark, row))
    assert get_data_file_mtimes(lake.raw.path) == mtimes_before
    assert collect_multiset(lake.raw.read(), "delivery", "cost_usd") == to_multiset(
        [("007", 1.005)] * 2
    )


def test_uncommitted_delivery_is_ignored_until_rewritten(spark, lake):
    uncommitted_dir = Path(lake.raw.path, "delivery=late")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("a made-up file, cut short")
    assert lake.raw.read().count() == 0
    assert lake.append_events("late", events(spark, ("e1", 1, "a", "s", 1.0, 2)))
    assert lake.raw.read().count() == 1


def test_discovers_new_deliveries_without_listing_or_tracking_full_history(
    spark, lake, monkeypatch
):
    def append_and_consume(current_day, *delivery_names):
        monkeypatch.setattr(tables, "today", lambda: day(current_day))
        for name in delivery_names:
            lake.append_events(name, events(spark))
        with lake.receipts("job").unseen(lake.raw) as pending:
            return pending

    assert append_and_consume(1, "old") == ["old"]
    monkeypatch.setattr(DeliveryLog, "deliveries", None)
    lake.append_events("waiting", events(spark))
    with pytest.raises(ZeroDivisionError), lake.receipts("job").unseen(lake.raw):
        raise ZeroDivisionError
    with pytest.raises(Exception, match="is not true"):
        lake.append_events(
            "broken",
            events(spark, ("e", 1, "a", "s", 1.0, 2)).filter(
                "isnull(assert_true(rand() < 0))"
            ),
        )

    assert append_and_consume(15) == ["waiting"]
    assert append_and_consume(31, "broken", "old") == ["broken"]
    assert append_and_consume(31) == []
    assert collect_multiset(
        spark.read.parquet(lake.receipts("job").path).dropna(), "handled"
    ) == to_multiset([("broken",)])


def test_append_events_validates_delivery_name_and_schema(spark, lake):
    with pytest.raises(ConfigurationError):
        lake.append_events("../normalized", events(spark))
    with pytest.raises(SchemaMismatchError):
        lake.append_events("late", events(spark).drop("cost_usd"))


def test_external_table_supports_partition_discovery_and_pruning(spark, lake):
    lake.facts.put(facts(spark, ("a", 1, 1), ("a", 2, 2)))
    assert register_external_table(lake.facts, "growing_facts").count() == 2
    lake.facts.put(facts(spark, ("a", 3, 3), ("a", None, 4)))
    assert spark.table("growing_facts").count() == 2
    for file in get_data_file_mtimes(f"{lake.facts.path}/usage_date={day(1)}"):
        file.write_text("corrupted on purpose: reading this day would fail")
    in_range_df = discover_partitions(lake.facts, "growing_facts").filter(
        col("usage_date").between(day(2), day(9))
    )
    assert collect_multiset(in_range_df, "total_cost_usd") == to_multiset([(2,), (3,)])


def test_json_array_files_are_valid_json_with_bounded_size(spark, tmp_path):
    chunks_df = make_df(
        spark,
        ARCHIVED_CHUNK,
        [(chunk_id, None, "", " 1 ", None, 'a\n"b"\\雲') for chunk_id in range(60)],
    )
    write_json_arrays(
        chunks_df, str(tmp_path / "notes"), key="chunk_id", rows_per_file=10
    )
    arrays = [
        json.loads(file.read_text())
        for file in get_data_file_mtimes(tmp_path / "notes")
    ]
    assert len(arrays) == 6 and list(arrays[0][0]) == ARCHIVED_CHUNK.names
    assert collect_multiset(
        read_json_arrays(spark, str(tmp_path / "notes"), ARCHIVED_CHUNK)
    ) == collect_multiset(chunks_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.log", "b.log"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 301))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 600 and all(row.line == str(row.line_no) for row in lines)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(1), "earlier")
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inner"))
        lake = Lake.temporary(spark)
        lake.answers.replace(inner_df)
    assert not any(exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == lake.answers.read().count() == 1


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_default_settings_preserve_session_conf_and_reset_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.openCostInBytes": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "5"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
