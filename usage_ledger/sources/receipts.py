"""Checkpointing for incremental jobs that consume a delivery log."""

import contextlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from usage_ledger.schemas import DATE, STRING, record
from usage_ledger.sources import tables
from usage_ledger.sources.tables import (
    DeliveryLog,
    SnapshotTable,
    create_local_dataframe,
)

# Upper bound on the time needed to write a delivery, including clock skew between machines.
MAX_WRITE_DURATION = timedelta(days=7)

# A row with a null `handled` is a watermark: the job has processed all deliveries that were complete on that date.
_RECEIPT_SCHEMA = record(handled=STRING, noted_on=DATE)


@dataclass(frozen=True)
class ProcessedDeliveryTracker:
    """Tracks a job's watermark (the date it last caught up) and the deliveries processed since shortly before it."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, _RECEIPT_SCHEMA)

    def _rows(
        self, names: Collection[str | None], processed_date: date | None = None
    ) -> DataFrame:
        return create_local_dataframe(
            self.spark,
            [{"handled": name, "noted_on": processed_date} for name in names],
            _RECEIPT_SCHEMA,
        )

    def _stored(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._rows([])

    def acknowledge(self, deliveries: Collection[str]) -> None:
        """Mark the given deliveries as processed."""
        self._table.replace(
            self._stored().union(self._rows(deliveries, tables.today())).coalesce(1)
        )

    def _pending(self, log: DeliveryLog) -> list[str]:
        if not self._table.exists():
            return log.deliveries()
        watermark = (
            self._stored().filter("handled IS NULL").agg(F.max("noted_on")).first()[0]
        )
        candidates = (
            log.deliveries()
            if watermark is None
            else log.arrivals(watermark - MAX_WRITE_DURATION)
        )
        unprocessed = (
            self._rows(candidates)
            .select("handled")
            .subtract(self._stored().select("handled"))
        )
        return sorted(name for (name,) in unprocessed.collect() if log.holds(name))

    @contextlib.contextmanager
    def unseen(self, log: DeliveryLog) -> Iterator[list[str]]:
        """Yield the unprocessed deliveries and mark them as processed if the block succeeds.

        ``log`` must have ``notes_arrivals`` enabled.
        """
        start_date = tables.today()
        pending = self._pending(log)
        yield pending
        retained = (
            self._stored()
            .dropna()
            .filter(col("noted_on") >= lit(start_date - 2 * MAX_WRITE_DURATION))
        )
        self._table.replace(
            retained.union(self._rows([*pending, None], start_date)).coalesce(1)
        )
