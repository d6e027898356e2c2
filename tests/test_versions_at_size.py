"""Scale tests for version selection: scan tasks must not buffer whole files, and hot keys must not skew shuffles."""

from datetime import date

import pytest

from tests.helpers import to_multiset, day, events, collect_multiset
from tests.load import generate_synthetic_events, measured
from usage_ledger.operators.versions import (
    compare_event_versions,
    latest_versions,
    latest_versions_by_day,
    version_spans,
)


def without_delivery(raw):
    return compare_event_versions(raw, events(raw.sparkSession))


@pytest.mark.parametrize(
    "choose", [latest_versions, latest_versions_by_day, version_spans, without_delivery]
)
def test_scan_tasks_do_not_buffer_events(spark, tmp_path, choose):
    raw = generate_synthetic_events(spark, tmp_path / "raw", 20_000)
    with measured(spark) as metrics:
        assert choose(raw).toArrow().num_rows == 20_000
    assert metrics.get("scan_memory") == 0


@pytest.mark.parametrize("choose", [latest_versions, latest_versions_by_day])
def test_retry_storm_is_deduplicated_before_shuffle(spark, tmp_path, choose):
    overrides = {
        "event_id": "'storm'",
        "account_id": "'a'",
        "service_name": "'s'",
        "cost_usd": "double(id % 2)",
    }
    raw = generate_synthetic_events(
        spark, tmp_path / "raw", 100_000, **overrides
    ).union(events(spark, ("e", 1, "a", "s", 2.0, 2)))
    with measured(spark) as metrics:
        actual = collect_multiset(choose(raw))
    assert actual == to_multiset(
        [
            ("storm", day(20), "a", "s", 1.0, day(25)),
            ("e", day(1), "a", "s", 2.0, day(2)),
        ]
    )
    assert metrics["shuffled_rows"] < 1000


def test_retry_storm_keeps_one_version_per_ingestion_date(spark, tmp_path):
    ingestion_date_expr = "DATE'2025-02-01' + nullif(int(id % 3), 2)"
    raw = generate_synthetic_events(
        spark,
        tmp_path / "raw",
        60_000,
        event_id="'e'",
        cost_usd="double(id)",
        ingestion_date=ingestion_date_expr,
    )
    first_day = date(2025, 2, 1)
    second_day = date(2025, 2, 2)
    assert collect_multiset(
        version_spans(raw), "ingestion_date", "cost_usd", "replaced_on"
    ) == to_multiset(
        [
            (None, 59_999.0, first_day),
            (first_day, 59_997.0, second_day),
            (second_day, 59_998.0, None),
        ]
    )
