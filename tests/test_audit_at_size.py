"""Check that audit reports on raw events do not buffer an entire file in one task."""

from functools import partial

import pytest

from tests.helpers import day
from tests.load import generate_synthetic_events, measured
from usage_ledger.operators.audit import arrival_lags, monthly_costs_known_on


@pytest.mark.parametrize(
    ("report", "counted"),
    [
        (arrival_lags, "final_versions"),
        (partial(monthly_costs_known_on, cutoffs=[day(25)]), "event_count"),
    ],
)
def test_report_scan_tasks_do_not_buffer_events(spark, tmp_path, report, counted):
    raw_df = generate_synthetic_events(spark, tmp_path / "raw", 20_000)
    with measured(spark) as metrics:
        assert sum(row[counted] for row in report(raw_df).collect()) == 20_000
    assert metrics.get("scan_memory") == 0
