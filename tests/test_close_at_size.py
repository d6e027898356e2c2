"""Check that a billing close, which shuffles full event rows only once, still selects each event's latest version."""

import pytest

from tests.helpers import day, events, collect_multiset
from usage_ledger.operators import versions


@pytest.mark.parametrize("id_groups", [1, 3, 2**40])
def test_event_gets_usage_date_of_latest_version_despite_hash_collisions(
    spark, monkeypatch, id_groups
):
    monkeypatch.setattr(versions, "_ID_GROUPS", id_groups)
    latest_rows = [
        ("alone", 1, "a", "s", 1.0, None),
        ("stays", 1, None, "s", None, 5),
        ("moves back", 1, "a", "s", 1.0, 5),
        ("loses its day", None, "a", "s", 1.0, 5),
        ("gains a day", 2, "a", "s", 1.0, 5),
        ("tied", 3, "b", None, 1.0, 5),
    ]
    stale_rows = [
        ("stays", 1, "a", "s", 9.0, None),
        ("moves back", 2, "a", "s", 9.0, 4),
        ("moves back", 3, "a", "s", 9.0, 3),
        ("loses its day", 2, "a", "s", 9.0, 4),
        ("gains a day", None, "a", "s", 1.0, 5),
        ("tied", 3, "a", "s", 1.004, 5),
        (None, 1, "a", "s", 1.0, 5),
    ]
    raw_df = events(
        spark, *stale_rows, *latest_rows, *stale_rows, *latest_rows
    ).repartition(3)
    assert collect_multiset(
        versions.latest_versions_by_day(raw_df)
    ) == collect_multiset(events(spark, *latest_rows))
