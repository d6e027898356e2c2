"""Data quality and audit reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.functions.money import cast_decimals_to_double
from usage_ledger.operators import audit, quality
from usage_ledger.plans import controls, stages
from usage_ledger.queries import billing
from usage_ledger.queries.period import AUDIT_CUTOFFS, RUN_DATE
from usage_ledger.session import run_concurrently
from usage_ledger.sources.lake import Lake


def report_blocking_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined rows that have no event ID or block a day's publication, with the reason."""
    return controls.quarantine_blocking_events(
        Lake.temporary(spark), billing.read_raw_events(spark, folder)
    )


def validate_each_day(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store and return the validation result for each calendar day, including days without data."""
    validation_df = controls.store_verdicts(
        Lake.temporary(spark), billing.account_days(spark, folder), run_date
    )
    return validation_df.drop("null_totals")


def find_account_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each account's billing history and count the outage days in each gap."""
    return quality.account_gaps(billing.current_events(spark, folder))


def reconcile_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily totals across the stored stage outputs to check that no cost is lost or double-counted."""
    lake = billing.create_lake_with_facts(spark, folder)
    stages.publish(lake)
    return cast_decimals_to_double(
        controls.reconcile(lake, billing.read_raw_events(spark, folder))
    )


def verify_recomputation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each day's facts are identical when computed with and without the late events."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: controls.store_digests(lake, billing.facts(spark, folder), "first"),
        lambda: controls.store_digests(
            lake, billing.facts(spark, folder, with_late=True), "second"
        ),
    )
    return controls.compare_runs(lake, "first", "second")


def event_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit trail of every corrected event."""
    return cast_decimals_to_double(
        audit.version_history(billing.read_raw_events(spark, folder))
    )


def costs_as_known_on(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = AUDIT_CUTOFFS
) -> DataFrame:
    """Return the monthly cost per account as of each cutoff date."""
    return cast_decimals_to_double(
        audit.monthly_costs_known_on(billing.read_raw_events(spark, folder), cutoffs)
    )


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change to an account's daily cost after it was first published."""
    return cast_decimals_to_double(
        audit.restatements(billing.read_raw_events(spark, folder))
    )


def profile_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ingestion lag of first and final event versions, for sizing the reprocessing window."""
    return audit.arrival_lags(billing.read_raw_events(spark, folder))


def measure_next_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the share of each day's final cost that was ingested in time for publication."""
    return cast_decimals_to_double(
        audit.next_day_completeness(billing.read_raw_events(spark, folder))
    )
