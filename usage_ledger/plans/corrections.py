"""Incremental processing of late-arriving and corrected events with minimal rewrites."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from usage_ledger.functions.dates import (
    Day,
    get_lookback_days,
    find_date_gaps,
    sort_days,
)
from usage_ledger.operators.versions import keyless_events, find_superseding_versions
from usage_ledger.partitioning import tasks_for
from usage_ledger.plans import stages
from usage_ledger.plans.close import (
    MERGED_DELIVERIES,
    Publication,
    Run,
    close_raw_store,
    has_unfinished_close,
    publish_facts,
)
from usage_ledger.session import run_concurrently
from usage_ledger.sources.events import get_affected_days
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import new_run_id


@dataclass(frozen=True)
class BackfillResult:
    """The publication result of a backfill and the affected days outside its window."""

    publication: Publication
    deferred_days: list[Day]


def merge_events(lake: Lake, events: DataFrame, delivery: str) -> DataFrame:
    """Upsert raw ``events`` into the normalized table and return the ``old`` and ``new`` versions of changed rows.

    The merge is idempotent and returns the same changes on replay, so a job that failed after merging can still
    determine which days need their facts rebuilt.
    """
    table = lake.normalized
    with tasks_for(lake.spark, table.row_bound() + events.count()):
        changes, _ = run_concurrently(
            lake.spark,
            lambda: table.apply(
                delivery, find_superseding_versions(table.versions_for(events), events)
            ),
            lambda: lake.delivered_keyless.append(delivery, keyless_events(events)),
        )
    return changes


def refresh_facts(lake: Lake) -> set[Day]:
    """Merge new raw deliveries and rebuild the facts for days affected by any merge since the last refresh.

    Returns the rebuilt days.
    """
    with lake.receipts(MERGED_DELIVERIES).unseen(lake.raw) as deliveries:
        if deliveries:
            merge_events(lake, lake.raw.read(deliveries), new_run_id())
    with lake.receipts("aggregated-changes").unseen(
        lake.event_changes
    ) as change_entries:
        affected_days = get_affected_days(lake.event_changes.read(change_entries))
        stages.aggregate(lake, affected_days)
    lake.normalized.compact_if_due()
    return affected_days


def _get_complete_published_days(lake: Lake) -> set[Day]:
    """Return the published days that passed their latest completeness check. Other days may contain stale rows."""
    latest_status = (
        lake.verdicts.read()
        .groupBy("usage_date")
        .agg(max_by("data_complete", "delivery").alias("complete"))
    )
    return {
        row.usage_date for row in latest_status.filter("complete").collect()
    } & lake.published.days()


def close_incrementally(lake: Lake, run_date: date) -> Publication:
    """Publish the same totals as a full close of the raw store, reprocessing only the pending days.

    A day is pending if a merge affected it since the last incremental close, or if it is still withheld or missing.
    An interrupted full close may have changed any day, so it is resumed first.
    """
    if has_unfinished_close(lake):
        close_raw_store(lake, run_date, resume=True)
    refresh_facts(lake)
    with lake.receipts("published-changes").unseen(
        lake.event_changes
    ) as change_entries:
        billed_days = lake.facts.days()
        up_to_date_days = _get_complete_published_days(lake) - get_affected_days(
            lake.event_changes.read(change_entries)
        )
        pending_days = (billed_days | lake.published.days()) - up_to_date_days
        return publish_facts(
            Run.start(lake, run_date),
            pending_days,
            find_date_gaps(billed_days, before=run_date),
        )


def reprocess_window(lake: Lake, run_date: date, window_days: int = 90) -> set[date]:
    """Rebuild the facts for ``run_date`` and the preceding ``window_days``, and return those days."""
    lookback_days = get_lookback_days(run_date, window_days)
    stages.aggregate(lake, lookback_days)
    return lookback_days


def backfill(
    lake: Lake, delivery: str, run_date: date, window_days: int = 30
) -> BackfillResult:
    """Merge a raw delivery and republish the affected days within the ``window_days`` before ``run_date``.

    The entire delivery is merged into the normalized table. Facts and totals outside the window stay unchanged
    until a close or a wider reprocessing window covers them.
    """
    affected_days = get_affected_days(
        merge_events(lake, lake.raw.read([delivery]), delivery)
    )
    lake.receipts(MERGED_DELIVERIES).acknowledge([delivery])
    backfill_days = affected_days & (
        get_lookback_days(run_date, window_days) - {run_date}
    )
    run = Run.start(lake, run_date)
    run.record(stages.aggregate(lake, backfill_days))
    publication = publish_facts(run, backfill_days)
    lake.normalized.compact_if_due()
    return BackfillResult(publication, sort_days(affected_days - backfill_days))
