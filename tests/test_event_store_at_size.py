"""Check that the ID-to-date index is built without buffering an entire file in one task and still covers every event."""

import pytest

from tests.helpers import events, collect_multiset
from tests.load import generate_synthetic_events, measured
from usage_ledger.operators import versions
from usage_ledger.plans.corrections import merge_events
from usage_ledger.plans.stages import normalize


def replace(lake, rows):
    return lake.normalized.replace(rows)


@pytest.mark.parametrize("store", [normalize, replace])
def test_scan_tasks_do_not_sort_event_ids(spark, lake, tmp_path, store):
    raw_df = generate_synthetic_events(spark, tmp_path / "raw", 20_000)
    with measured(spark) as metrics:
        store(lake, raw_df)
    assert metrics.get("scan_memory") == 0
    assert collect_multiset(lake.normalized.read()) == collect_multiset(raw_df)


@pytest.mark.parametrize("id_groups", [1, 2**40])
def test_merge_finds_events_whose_usage_date_changed(
    spark, lake, monkeypatch, id_groups
):
    monkeypatch.setattr(versions, "_ID_GROUPS", id_groups)
    latest_rows = [
        ("stays", 1, "a", "s", 1.0, 5),
        ("moves", 2, "a", "s", 1.0, 5),
        ("undated", None, "a", "s", 1.0, 5),
    ]
    stale_rows = [
        ("stays", 1, "a", "s", 9.0, 4),
        ("moves", 1, "a", "s", 9.0, 4),
        ("undated", 3, "a", "s", 9.0, 4),
    ]
    normalize(
        lake,
        events(
            spark, *stale_rows, *latest_rows, *latest_rows, (None, 1, "a", "s", 1.0, 5)
        ),
    )
    assert collect_multiset(lake.normalized.read()) == collect_multiset(
        events(spark, *latest_rows)
    )
    assert merge_events(lake, events(spark, *stale_rows), "again").isEmpty()
