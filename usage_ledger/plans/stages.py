"""The normalize, aggregate and publish stages, followed by a data quality check.

Each stage reads the stored output of the previous one, so it can be run, rerun and scheduled independently.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count

from usage_ledger.errors import DataValidationError
from usage_ledger.functions.dates import Day
from usage_ledger.functions.money import round_to_cents, total
from usage_ledger.operators import billing_lines
from usage_ledger.operators.quality import run_table_checks
from usage_ledger.operators.rollups import (
    aggregate_account_day_totals,
    control_totals,
    aggregate_service_day_facts,
    add_publication_metadata,
)
from usage_ledger.operators.versions import keyless_events
from usage_ledger.partitioning import repartition_by_range, tasks_for
from usage_ledger.schemas import EVENT, conform
from usage_ledger.session import run_concurrently, use_smaller_shuffle_partitions
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import DatePartitionedTable
from usage_ledger.workspace import materialize, tidily


@tidily
def ingest_lines(lake: Lake, lines: DataFrame, delivery: str) -> bool:
    """Parse CSV lines and append the events to the raw store. Returns False if the delivery was already ingested."""
    if lake.raw.holds(delivery):
        return False
    parsed = materialize(billing_lines.parse_lines(lines), "parsed-lines")
    lake.delivered_rejects.append(delivery, billing_lines.rejected_lines(parsed))
    lake.file_receipts.append(delivery, billing_lines.file_receipts(parsed))
    return lake.append_events(delivery, billing_lines.get_accepted_events(parsed))


def normalize(lake: Lake, events: DataFrame) -> dict[str, dict]:
    """Store the latest version of each raw event and quarantine rows without an ID.

    Returns control totals for the 'raw', 'quarantined' and 'normalized' rows. The last two are observed in the
    write tasks, so task retries aren't double-counted. The raw totals come from a scan of only the cost column.
    """
    events = conform(events, EVENT)
    metric_exprs = control_totals(round_to_cents(col("cost_usd")))
    quarantine_observation = Observation()
    normalized_totals, raw_totals, _ = run_concurrently(
        lake.spark,
        lambda: lake.normalized.rebuild(events, metric_exprs),
        lambda: events.agg(*metric_exprs).first().asDict(),
        lambda: lake.keyless_events.replace(
            keyless_events(events).observe(quarantine_observation, *metric_exprs)
        ),
    )
    return {
        "raw": raw_totals,
        "quarantined": quarantine_observation.get,
        "normalized": normalized_totals,
    }


@tidily
def normalize_lines(lake: Lake, lines: DataFrame) -> dict[str, dict]:
    """Parse CSV lines and ``normalize`` the events. Rejected lines are quarantined with their raw text."""
    parsed = materialize(billing_lines.parse_lines(lines), "parsed-lines")
    totals, _ = run_concurrently(
        lake.spark,
        lambda: normalize(lake, billing_lines.get_accepted_events(parsed)),
        lambda: lake.rejected_lines.replace(billing_lines.rejected_lines(parsed)),
    )
    return totals


def aggregate(lake: Lake, days: Collection[Day] | None = None) -> dict[str, dict]:
    """Rebuild the facts for ``days`` (default: all) from the normalized events and return their control totals."""
    row_count = lake.normalized.row_bound(days)
    # Range-partition on the fact key, date first, so the aggregation and the write share a single shuffle.
    events = repartition_by_range(
        lake.normalized.read(days),
        row_count,
        "usage_date",
        "account_id",
        "service_name",
    )
    with use_smaller_shuffle_partitions(lake.spark):
        return {
            "facts": lake.facts.replace(
                aggregate_service_day_facts(events),
                days,
                control_totals(),
                arranged=True,
            )
        }


def summarize_partitions(table: DatePartitionedTable) -> DataFrame:
    """Compute the row count and total cost of each partition from the stored files."""
    return (
        table.read()
        .groupBy("usage_date")
        .agg(
            count("*").alias("row_count"),
            total("total_cost_usd").alias("total_cost_usd"),
        )
    )


def publish(lake: Lake, published_at: datetime | None = None) -> dict[str, dict]:
    """Publish daily account totals for all facts without validation. Use ``close.daily_close`` to validate first."""
    published_at = published_at or datetime.now(UTC)
    facts = lake.facts.read()
    totals_with_metadata = add_publication_metadata(
        aggregate_account_day_totals(facts), published_at.date(), published_at
    )
    with tasks_for(lake.spark, facts.count()):
        return {
            "published": lake.published.replace(
                totals_with_metadata, measures=control_totals()
            )
        }


def validate(lake: Lake) -> DataFrame:
    """Return the data quality report for the published table, with one row per rule."""
    return run_table_checks(lake.published.read())


def require_checks_passed(
    report: DataFrame, passed_column: str, message: str
) -> list[Row]:
    """Collect a small report, or raise ``DataValidationError`` with the rows where ``passed_column`` isn't true."""
    rows = report.collect()
    failed_checks = [row.asDict() for row in rows if not row[passed_column]]
    if failed_checks:
        raise DataValidationError(message, failed_checks)
    return rows


def run_stages(lake: Lake, lines: DataFrame) -> DataFrame:
    """Run all stages on CSV lines, then store and return the data quality report."""
    normalize_lines(lake, lines)
    aggregate(lake)
    publish(lake)
    return lake.quality_report.replace(validate(lake))
