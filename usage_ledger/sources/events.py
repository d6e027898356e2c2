"""Merge-on-read storage for normalized events: a date-partitioned base table plus a change log.

A merge only appends the changed versions to the log, and readers apply them. To find the old versions, it looks up
the incoming event IDs in a narrow ID-to-date index and reads only the matching partitions.
"""

import contextlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from usage_ledger.functions.dates import Day, is_in_days
from usage_ledger.operators.versions import (
    build_distinct_id_index_entries,
    latest_versions_by_day,
    build_id_index_entries,
)
from usage_ledger.partitioning import repartition_if_needed
from usage_ledger.schemas import BOOLEAN, DATE, EVENT, INT, LONG, record
from usage_ledger.session import use_smaller_shuffle_partitions
from usage_ledger.sources.filesystem import exists
from usage_ledger.sources.tables import (
    DatePartitionedTable,
    DeliveryLog,
    SnapshotTable,
    create_local_dataframe,
)
from usage_ledger.workspace import materialize

_ID_INDEX_SCHEMA = record(id_block=INT, id_hash=LONG, usage_date=DATE, moves=BOOLEAN)
_GENERATION_DIGITS = 6


def get_affected_days(changes: DataFrame) -> set[Day]:
    """Return the old and new usage dates of the changed events."""
    affected_days = changes.selectExpr(
        "explode(array(coalesce(old, new).usage_date, new.usage_date))"
    )
    return {day for (day,) in affected_days.distinct().collect()}


def _count_total_rows(base_df: DataFrame, changes: DataFrame) -> int:
    return base_df.select(lit(1)).union(changes.select(lit(1))).count()


@dataclass(frozen=True)
class EventTable:
    """Merge-on-read table holding the current version of each event.

    ``changes`` is never truncated, because it is also the audit trail and tells downstream stages which days are
    stale. Its entries are named ``merge-<generation>-<delivery>``. Two empty entries act as markers:
    ``rebuild-<generation>`` means a rewrite has started, and ``snapshot-<generation>`` means the base table
    supersedes that generation's merges.
    """

    spark: SparkSession
    path: str
    changes: DeliveryLog
    compact_after: int = 50

    @property
    def by_day(self) -> DatePartitionedTable:
        """The date-partitioned base table, excluding pending merges."""
        return DatePartitionedTable(
            self.spark,
            f"{self.path}/events",
            EVENT,
            sort_by=("account_id", "service_name"),
        )

    @property
    def _id_days(self) -> SnapshotTable:
        """The ID-to-date index covering every event in ``by_day``. Extra entries only cause extra partition reads.

        ``moves`` is used only by the rebuild that wrote it.
        """
        return SnapshotTable(self.spark, f"{self.path}/id_days", _ID_INDEX_SCHEMA)

    def _generation(self) -> str:
        return str(len(self.changes.deliveries("snapshot-*"))).zfill(_GENERATION_DIGITS)

    def _pending(self) -> list[str]:
        return self.changes.deliveries(f"merge-{self._generation()}-*")

    def _mark(self, marker_type: str) -> None:
        self.changes.append(
            f"{marker_type}-{self._generation()}",
            create_local_dataframe(self.spark, [], self.changes.schema),
        )

    def _knows_all_days(self) -> bool:
        return self._id_days.exists() and not self.changes.holds(
            f"rebuild-{self._generation()}"
        )

    def _days_of(self, incoming_events: DataFrame) -> set[Day]:
        if not self._knows_all_days():
            return self.by_day.days()
        lookup_keys = build_id_index_entries(incoming_events)
        # The files are sorted by id_block, so pushing down a literal filter skips nearly all pages for a small delivery.
        blocks = ", ".join(
            str(block)
            for (block,) in lookup_keys.select("id_block").distinct().collect()
        )
        index_entries = self._id_days.read().filter(f"id_block IN ({blocks or 'NULL'})")
        matched_entries = index_entries.join(
            lookup_keys.select("id_hash").distinct(), "id_hash", "left_semi"
        )
        return {
            day for (day,) in matched_entries.select("usage_date").distinct().collect()
        }

    def row_bound(self, days: Collection[Day] | None = None) -> int:
        """Return an upper bound on the event count for ``days`` (default: all), avoiding the join in ``read``."""
        if days is None and self._knows_all_days():
            # Count the index so that a merge doesn't have to scan unaffected partitions.
            base_df = self._id_days.read()
        else:
            base_df = self.by_day.read(self.by_day.days() if days is None else days)
        return _count_total_rows(base_df, self.changes.read(self._pending()))

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the current events for ``days`` (default: all). Requires a prior write or merge."""
        pending_merges = self._pending()
        base_exists = exists(self.spark, self.by_day.path)
        if not pending_merges:
            return self.by_day.read(days if base_exists else None)
        base_df = self.by_day.read(days if base_exists else [])
        changes = self.changes.read(pending_merges)
        row_count = _count_total_rows(base_df, changes)
        if len(pending_merges) > 1:
            changes = (
                repartition_if_needed(changes, row_count, "event_id")
                .groupBy("event_id")
                .agg(F.max("new").alias("new"))
            )
        unchanged = base_df.join(
            repartition_if_needed(changes.select("event_id"), row_count, "event_id"),
            "event_id",
            "anti",
        )
        upserts = changes.select("event_id", "new.*")
        return unchanged.unionByName(
            upserts if days is None else upserts.filter(is_in_days(days))
        )

    def versions_for(self, incoming_events: DataFrame) -> DataFrame:
        """Return a superset of the current stored versions of ``incoming_events``, avoiding the join in ``read``."""
        upserts = self.changes.read(self._pending()).select("event_id", "new.*")
        return self.by_day.read(self._days_of(incoming_events)).unionByName(upserts)

    @contextlib.contextmanager
    def _rewriting(self) -> Iterator[None]:
        had_data = exists(self.spark, self.path) or self._pending()
        if had_data:
            self._mark("rebuild")
        with use_smaller_shuffle_partitions(self.spark):
            yield
        if had_data:
            self._mark("snapshot")

    def _store_sightings(self, index_entries: DataFrame) -> DataFrame:
        self._id_days.replace(index_entries, sort_by=["id_block"])
        return self._id_days.read()

    def rebuild(self, raw_events: DataFrame, measures: Sequence[Column] = ()) -> dict:
        """Deduplicate ``raw_events`` to the latest version of each event and overwrite the table, as in ``replace``."""
        with self._rewriting():
            events = latest_versions_by_day(raw_events, store=self._store_sightings)
            return self.by_day.replace(events, measures=measures, arranged=True)

    def replace(self, events: DataFrame, measures: Sequence[Column] = ()) -> dict:
        """Overwrite the table with ``events`` and return ``measures`` computed over them.

        ``events`` must not read from this table. A failed write leaves the existing events unchanged.
        """
        with self._rewriting():
            self._store_sightings(
                build_distinct_id_index_entries(events, events.count())
            )
            return self.by_day.replace(events, measures=measures)

    def apply(self, delivery_id: str, changes: DataFrame) -> DataFrame:
        """Atomically upsert the ``new`` versions in ``changes``, unless ``delivery_id`` was already applied.

        Returns the stored changes for that delivery, so a retry gets the same result as the first attempt.
        """
        self.changes.append(f"merge-{self._generation()}-{delivery_id}", changes)
        return self.changes.read(
            self.changes.deliveries(f"merge-{'?' * _GENERATION_DIGITS}-{delivery_id}")
        )

    def compact_if_due(self) -> None:
        """Compact pending merges into the affected partitions once there are at least ``compact_after`` of them."""
        pending_merges = self._pending()
        if len(pending_merges) < self.compact_after:
            return
        if not self._knows_all_days():
            self.replace(materialize(self.read(), "events"))
            return
        changes = self.changes.read(pending_merges)
        new_or_moved = changes.filter(
            "old IS NULL OR old.usage_date IS DISTINCT FROM new.usage_date"
        )
        index_entries = build_distinct_id_index_entries(
            new_or_moved.select("event_id", "new.usage_date"), changes.count()
        )
        self._id_days.extend(index_entries.sortWithinPartitions("id_block"))
        days = get_affected_days(changes)
        self.by_day.replace(self.read(days), days)
        self._mark("snapshot")
