"""Reports over existing lake tables. Each reads the coarsest grain that has the data it needs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from usage_ledger.operators import anomalies, attribution, audit, baselines, quality
from usage_ledger.operators.dimensions import find_dimension_key_issues, join_accounts
from usage_ledger.operators.messages import hourly_totals, preview_differences
from usage_ledger.sources.lake import Lake


def _read_facts_as_events(lake: Lake) -> DataFrame:
    """Read the facts with the cost column renamed, so they can be used in place of the underlying events."""
    return lake.facts.read().withColumnRenamed("total_cost_usd", "cost_usd")


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "attributed-costs": lambda lake: join_accounts(
        lake.published.read(), lake.accounts.read()
    ),
    "chargeback": lambda lake: attribution.chargeback(
        _read_facts_as_events(lake), lake.accounts.read()
    ),
    "regional-mix": lambda lake: attribution.regional_mix(
        _read_facts_as_events(lake),
        lake.accounts.read(),
        lake.services.read(),
        lake.regions.read(),
    ),
    "top-spenders": lambda lake: attribution.top_spenders(_read_facts_as_events(lake)),
    "daily-changes": lambda lake: anomalies.daily_changes(lake.facts.read()),
    "change-quantiles": lambda lake: anomalies.change_quantiles(lake.facts.read()),
    "anomalies": lambda lake: anomalies.detect_percent_anomalies(lake.facts.read()),
    "spike-breakdown": lambda lake: anomalies.spike_breakdown(lake.facts.read()),
    "latest-day": lambda lake: baselines.latest_day_flags(lake.published.read()),
    "narratives": lambda lake: baselines.narratives(lake.published.read()),
    "trailing-spikes": lambda lake: baselines.trailing_spikes(lake.published.read()),
    "baselines": lambda lake: baselines.trimmed_baselines(lake.published.read()),
    "account-gaps": lambda lake: quality.account_gaps(lake.facts.read()),
    "blocking-events": lambda lake: quality.blocking_events(lake.raw.read()),
    "unapplied-costs": lambda lake: quality.unapplied_costs(
        lake.facts.read(), lake.normalized.read()
    ),
    "dimension-keys": lambda lake: find_dimension_key_issues(
        lake.normalized.read(), lake.accounts.read(), lake.services.read()
    ),
    "version-history": lambda lake: audit.version_history(lake.raw.read()),
    "restatements": lambda lake: audit.restatements(lake.raw.read()),
    "arrival-lags": lambda lake: audit.arrival_lags(lake.raw.read()),
    "next-day-completeness": lambda lake: audit.next_day_completeness(lake.raw.read()),
    "hourly-spend": lambda lake: hourly_totals(lake.hourly_spend.read()),
    "preview-differences": lambda lake: preview_differences(
        lake.preview.read(), lake.published.read(lake.preview.days())
    ),
}
