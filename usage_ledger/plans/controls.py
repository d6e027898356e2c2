"""Validation and reconciliation jobs that check the lake's tables and store the results."""

from datetime import date

from pyspark.sql import DataFrame

from usage_ledger.operators import quality
from usage_ledger.operators.rollups import aggregate_service_day_facts
from usage_ledger.operators.versions import latest_versions
from usage_ledger.partitioning import tasks_for
from usage_ledger.plans.stages import require_checks_passed
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import new_run_id
from usage_ledger.workspace import materialize, tidily


@tidily
def store_verdicts(lake: Lake, totals: DataFrame, run_date: date) -> DataFrame:
    """Validate account totals for each calendar day without publishing, then store and return the results."""
    run_id = new_run_id()
    results = materialize(quality.day_verdicts(totals, run_date), "verdicts")
    lake.verdicts.append(run_id, quality.fill_missing_days(results))
    return lake.verdicts.read([run_id]).drop("delivery")


@tidily
def quarantine_blocking_events(lake: Lake, raw: DataFrame) -> DataFrame:
    """Quarantine and return rows with a null id and events that block a day from being published."""
    invalid_events = quality.blocking_events(raw)
    with tasks_for(lake.spark, raw.count()):
        return lake.blocking_events.replace(invalid_events)


def reconcile(lake: Lake, raw: DataFrame, published_only: bool = False) -> DataFrame:
    """Store and return the daily cost reconciliation across all grains; raise if any day has a mismatch.

    A daily close intentionally withholds some days. Set ``published_only`` to check only the published ones.
    """
    published = lake.published.read()
    reconciliation = quality.grain_balance(
        raw, lake.normalized.read(), lake.facts.read(), published
    )
    if published_only:
        reconciliation = reconciliation.join(
            published.select("usage_date").distinct(), "usage_date", "left_semi"
        )
    stored = lake.grain_balance.replace(reconciliation)
    require_checks_passed(stored, "balanced", "the grains disagree")
    return stored


def store_digests(lake: Lake, facts: DataFrame, run_name: str) -> None:
    """Store the daily row counts and digests of ``facts`` under ``run_name``."""
    lake.digests.append(run_name, quality.day_digests(facts))


def compare_runs(lake: Lake, first_run: str, second_run: str) -> DataFrame:
    """Compare the stored digests of two runs and flag the days with identical output."""
    return quality.compare_digests(
        lake.digests.read([first_run, second_run]), first_run, second_run
    )


def verify_facts(lake: Lake) -> DataFrame:
    """Compare the stored facts (first run) with facts recomputed from the raw table (second run)."""
    run_id = new_run_id()
    store_digests(lake, lake.facts.read(), f"{run_id}.stored")
    store_digests(
        lake,
        aggregate_service_day_facts(latest_versions(lake.raw.read())),
        f"{run_id}.recomputed",
    )
    return compare_runs(lake, f"{run_id}.stored", f"{run_id}.recomputed")
