import dataclasses

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.helpers import day, get_data_file_mtimes, collect_multiset
from usage_ledger.operators.versions import latest_versions
from usage_ledger.plans import corrections
from usage_ledger.sources.inputs import read_input

BASE_EVENTS = [
    (f"e{day_number}", day_number, "a", "s", float(day_number), day_number + 1)
    for day_number in range(1, 7)
]
LATE_EVENTS = [
    ("e1", 1, "a", "s", 100.0, 9),
    ("e2", 2, "a", "s", 200.0, 1),
    ("e3", 4, "a", "s", 3.0, 9),
    ("e5", 5, "a", "s", -5.0, 9),
    ("e8", 8, "a", "s", 8.0, 8),
    (None, 6, "a", "s", 600.0, 9),
]


def collect_daily_costs(table):
    return {row.usage_date.day: row.total_cost_usd for row in table.read().collect()}


def get_partition_files(table, *day_numbers):
    return [
        get_data_file_mtimes(f"{table.path}/usage_date={day(day_number)}")
        for day_number in day_numbers
    ]


@pytest.mark.parametrize("compact_after", [2, 50])
def test_incremental_merges_match_full_normalization(
    spark, lake, awkward_tables, compact_after
):
    lake.normalized = dataclasses.replace(lake.normalized, compact_after=compact_after)
    raw_df = read_input(spark, awkward_tables, "billing_events")
    for bucket in (2, 0, 0, 1):
        corrections.merge_events(
            lake,
            raw_df.filter(pmod(F.hash(*raw_df.columns), lit(3)) == bucket),
            f"part-{bucket}",
        )
        lake.normalized.compact_if_due()
    assert collect_multiset(lake.normalized.read()) == collect_multiset(
        latest_versions(raw_df)
    )
    assert bool(get_data_file_mtimes(lake.normalized.path)) == (compact_after == 2)
