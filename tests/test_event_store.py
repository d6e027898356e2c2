"""Check how corrections read and write the normalized event store."""

import dataclasses

import pytest
from pyspark.sql.functions import assert_true, col, count

from tests.helpers import day, events, get_data_file_mtimes, collect_multiset
from usage_ledger.operators.versions import latest_versions
from usage_ledger.plans import corrections, stages
from usage_ledger.queries.billing import read_raw_events
from usage_ledger.sources.inputs import read_input

BASE_EVENTS = [
    (f"e{day_number}", day_number, "a", "s", float(day_number), day_number + 1)
    for day_number in range(1, 6)
]


def get_event_files(lake, *day_numbers):
    partition_dirs = [
        f"{lake.normalized.by_day.path}/usage_date={day(day_number)}"
        for day_number in day_numbers
    ]
    return {
        file: mtime
        for partition_dir in partition_dirs
        for file, mtime in get_data_file_mtimes(partition_dir).items()
    }


def test_merge_finds_event_moved_to_new_partition_by_compaction(spark, lake):
    lake.normalized = dataclasses.replace(lake.normalized, compact_after=1)
    stages.normalize(lake, events(spark, *BASE_EVENTS))
    latest_rows = [("e1", 7, "a", "s", 1.0, 10), ("new", None, "a", "s", 1.0, 10)]
    stale_rows = [("e1", 8, "a", "s", 9.0, 9), ("new", 8, "a", "s", 9.0, 9)]
    for batch_id, rows in {"moves": latest_rows, "outdated": stale_rows}.items():
        corrections.merge_events(lake, events(spark, *rows), batch_id)
        lake.normalized.compact_if_due()
        assert collect_multiset(lake.normalized.by_day.read()) == collect_multiset(
            events(spark, *BASE_EVENTS[1:], *latest_rows)
        )
    assert day(1) not in lake.normalized.by_day.days()


def test_failed_rebuild_leaves_events_unchanged_and_later_merges_correct(
    spark, lake, awkward_tables
):
    lake.normalized = dataclasses.replace(lake.normalized, compact_after=1)
    stages.normalize(lake, read_raw_events(spark, awkward_tables))
    mtimes_before = get_data_file_mtimes(lake.normalized.by_day.path)
    with pytest.raises(Exception, match="is not true"):
        lake.normalized.replace(
            events(spark, *BASE_EVENTS),
            [count(assert_true(col("cost_usd") < 3)).alias("checked")],
        )
    assert get_data_file_mtimes(lake.normalized.by_day.path) == mtimes_before

    expected = collect_multiset(
        latest_versions(read_raw_events(spark, awkward_tables, with_late=True))
    )
    for batch_id, expect_no_changes in [("late", False), ("again", True)]:
        changes_df = corrections.merge_events(
            lake, read_input(spark, awkward_tables, "late_events"), batch_id
        )
        lake.normalized.compact_if_due()
        assert changes_df.isEmpty() == expect_no_changes
        assert collect_multiset(lake.normalized.read()) == expected


def test_rebuild_from_empty_input_clears_event_store(spark, lake):
    stages.normalize(lake, events(spark, *BASE_EVENTS))
    stages.normalize(lake, events(spark))
    assert lake.normalized.read().isEmpty() and not lake.normalized.by_day.days()
