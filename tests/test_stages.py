from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.helpers import to_multiset, day, events, collect_multiset
from usage_ledger.errors import DataValidationError
from usage_ledger.operators.versions import latest_versions
from usage_ledger.plans import controls, indexing, stages
from usage_ledger.schemas import ACCOUNT_DAY
from usage_ledger.sources.text_files import TextFiles

# The golden sample (e1 is corrected from 10 to 12), followed by two intentionally invalid synthetic lines.
BILLING_EXPORT_CSV = """event_id,usage_date,account_id,service_name,cost_usd,ingestion_date
e1,2025-01-01,A1,EC2,10.0,2025-01-02
e2,2025-01-01,A1,S3,5.0,2025-01-02
e3,2025-01-01,A2,EC2,7.0,2025-01-02
e1,2025-01-01,A1,EC2,12.0,2025-01-03
e4,2025-01-02,A1,EC2,8.0,2025-01-03
e5,2025-01-02,"A1,EC2,1.0,2025-01-03
,2025-01-02,A1,EC2,3.0,2025-01-03
"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_processes_billing_export_end_to_end(spark, lake, tmp_path, line_end):
    (tmp_path / "export.csv").write_text(BILLING_EXPORT_CSV, newline=line_end)
    report_df = stages.run_stages(
        lake, TextFiles(spark, str(tmp_path / "*.csv")).read()
    )

    assert all(check.passed for check in report_df.collect())
    assert collect_multiset(lake.published.read(), *ACCOUNT_DAY.names) == to_multiset(
        [("A1", day(1), 17.0), ("A2", day(1), 7.0), ("A1", day(2), 8.0)]
    )
    assert [
        chunk.text
        for chunk in indexing.store_latest_chunks(lake, lake.facts.read()).collect()
    ] == [
        "On 2025-01-02, account A1 spent $8.0 on EC2.",
        "On 2025-01-01, account A1 spent $12.0 on EC2.",
        "On 2025-01-01, account A1 spent $5.0 on S3.",
        "On 2025-01-01, account A2 spent $7.0 on EC2.",
    ]
    assert collect_multiset(lake.rejected_lines.read()) == to_multiset(
        [("export.csv", BILLING_EXPORT_CSV.splitlines()[-2], "bad_fields")]
    )
    assert collect_multiset(lake.keyless_events.read(), "cost_usd") == to_multiset(
        [(3.0,)]
    )


def test_latest_versions_is_independent_of_row_order(spark):
    versions = [
        ("e", 2, "b", "z", 99.0, None),
        ("e", 2, "b", "z", None, 5),
        ("e", None, "b", "z", 1.004, 5),
        ("e", 1, "～", "z", 1.0, 5),
        ("e", 1, "\U0001f4b8", None, 0.995, 5),
    ]
    expected = to_multiset([("e", day(1), "\U0001f4b8", None, 1.0, day(5))])
    assert collect_multiset(latest_versions(events(spark, *versions))) == expected
    assert (
        collect_multiset(
            latest_versions(events(spark, *reversed(versions * 3)).repartition(4))
        )
        == expected
    )


def test_rerun_removes_stale_partitions(spark, lake):
    for rows in (
        [("e1", 1, "a", "s", 1.0, 2), ("e2", None, "a", "s", 2.0, 2)],
        [("e1", 3, "a", "s", 4.0, 4)],
    ):
        stages.normalize(lake, events(spark, *rows))
        stages.aggregate(lake)
    assert collect_multiset(stages.summarize_partitions(lake.facts)) == to_multiset(
        [(day(3), 1, 4.0)]
    )


def test_stage_fails_when_upstream_output_is_missing(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stages.aggregate(lake)


def test_published_rows_share_one_timestamp(spark, lake):
    stages.normalize(
        lake, events(spark, ("e1", 1, "a", "s", 1.0, 2), ("e2", 2, None, "s", -2.0, 3))
    )
    stages.aggregate(lake)
    published_at = datetime(2025, 1, 5, 6, tzinfo=UTC)
    stages.publish(lake, published_at)
    assert lake.published.read().toArrow()["published_at"].to_pylist() == [
        published_at,
        published_at,
    ]
    with pytest.raises(DataValidationError) as exc_info:
        stages.require_checks_passed(stages.validate(lake), "passed", "failed")
    assert {finding["check_name"] for finding in exc_info.value.findings} == {
        "null_account_id",
        "negative_total",
    }


def test_task_retries_do_not_duplicate_metrics_or_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    raw_df = events(
        spark,
        ("e1", 1, "a", "s", 1.0, 2),
        ("e1", 1, "a", "s", 2.0, 3),
        (None, 1, "a", "s", 4.0, 2),
    )
    metrics = stages.normalize(
        lake, raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    )
    assert {stage: tuple(totals.values()) for stage, totals in metrics.items()} == {
        "raw": (3, 7),
        "quarantined": (1, 4),
        "normalized": (1, 2),
    }
    assert lake.keyless_events.read().count() == lake.normalized.read().count() == 1


def test_reconciliation_checks_detect_tampered_facts(spark, lake):
    lake.append_events(
        "base", events(spark, ("e1", 1, "a", None, 1.0, 2), ("e2", 2, "a", "s", 2.0, 3))
    )
    stages.normalize(lake, lake.raw.read())
    stages.aggregate(lake)
    stages.publish(lake)
    assert controls.reconcile(lake, lake.raw.read()).count() == 2

    column_swap = {
        "account_id": "swap",
        "service_name": "account_id",
        "swap": "service_name",
    }
    lake.facts.put(lake.facts.read([day(1)]).withColumnsRenamed(column_swap))
    assert collect_multiset(
        controls.verify_facts(lake), "usage_date", "identical"
    ) == to_multiset([(day(1), False), (day(2), True)])

    lake.facts.replace(lake.facts.read([]), [day(2)])
    with pytest.raises(DataValidationError, match="grains disagree"):
        controls.reconcile(lake, lake.raw.read())
