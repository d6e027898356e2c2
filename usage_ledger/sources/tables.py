"""Parquet table abstractions: full overwrite, staged snapshot, date partition overwrite and append-only log."""

import hashlib
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from usage_ledger.errors import ConfigurationError
from usage_ledger.functions.dates import Day, is_in_days
from usage_ledger.schemas import STRING, conform, record
from usage_ledger.session import default_settings, get_parquet_codec
from usage_ledger.sources.filesystem import exists, make_directory, glob_paths

SNAPSHOT_LAYER = "snapshot"

# Directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ARRIVALS = "_arrivals"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    ).coalesce(1)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def new_run_id() -> str:
    """Generate a unique delivery name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _overwrite_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Write ``rows`` using dynamic partition overwrite.

    New files are staged, then committed partition by partition once all tasks have finished. A failed job
    therefore leaves the table unchanged, and ``rows`` may be read from the partitions being overwritten.
    """
    writer = (
        rows.write.partitionBy(partition_column)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, compression=get_parquet_codec(rows.sparkSession))


@dataclass(frozen=True)
class Table:
    """A table that is fully overwritten on each write, for results that can be recomputed.

    If no schema is set, the input DataFrame's schema is used.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def read(self) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(self.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the written data."""
        if self.schema is not None:
            rows = conform(rows, self.schema)
        rows.write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stays readable downstream while its next snapshot is written, even if the write fails.

    Spark stages new files only for partition overwrites, so the snapshot is stored as a single partition.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    @property
    def _content(self) -> Table:
        return Table(self.spark, f"{self.path}/layer={SNAPSHOT_LAYER}", self.schema)

    def exists(self) -> bool:
        return exists(self.spark, self._content.path)

    def read(self) -> DataFrame:
        return self._content.read()

    def replace(
        self,
        rows: DataFrame,
        measures: Sequence[Column] = (),
        sort_by: Sequence[str] = (),
    ) -> dict:
        """Overwrite the snapshot with ``rows`` and return the metrics defined by ``measures``.

        ``rows`` may be read from this table. ``sort_by`` sorts the rows within each file, without a shuffle.
        """
        if self.schema is not None:
            rows = conform(rows, self.schema)
        observation = Observation()
        # Observing after the sort would hide the ordering from the writer and trigger a second sort.
        observed = rows.observe(observation, count("*").alias("written"), *measures)
        snapshot = observed.withColumn(
            "layer", lit(SNAPSHOT_LAYER)
        ).sortWithinPartitions("layer", *sort_by)
        _overwrite_partitions(snapshot, self.path, "layer")
        metrics = observation.get
        if not metrics.pop("written"):
            self._content.replace(create_local_dataframe(self.spark, [], rows.schema))
        return metrics

    def extend(self, rows: DataFrame) -> None:
        """Append ``rows``, which must match the snapshot's schema."""
        rows.write.mode("append").parquet(self._content.path)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``usage_date`` whose partitions are overwritten individually.

    A failed job leaves all partitions unchanged. Sets of dates have low cardinality, so they are kept on the driver.
    ``sort_by`` sorts the rows within each file, which reduces file size and downstream shuffle size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str] = ()

    def _partition(self, day: Day) -> str:
        return f"{self.path}/usage_date={_NULL_PARTITION if day is None else day.isoformat()}"

    def _days_with(self, suffix: str) -> set[Day]:
        paths = glob_paths(self.spark, f"{self.path}/usage_date=*{suffix}")
        partition_values = [
            path.removesuffix(suffix).rpartition("=")[2] for path in paths
        ]
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def days(self) -> set[Day]:
        """Return the dates of non-empty partitions.

        Only truncated partitions are written directly, so a ``_SUCCESS`` marker identifies an empty partition.
        """
        return self._days_with("") - self._days_with(f"/{_SUCCESS_MARKER}")

    def versions(self) -> dict[Day, str]:
        """Return a hash for each non-empty partition that changes whenever the partition is rewritten."""
        partition_hashes = {}
        for path in sorted(self.read().inputFiles()):
            partition_value, _, file_name = path.rpartition("/usage_date=")[
                2
            ].partition("/")
            partition_hashes[partition_value] = hashlib.md5(
                file_name.encode(), usedforsecurity=False
            ).hexdigest()
        return {
            day: partition_hashes[self._partition(day).rpartition("=")[2]]
            for day in self.days()
        }

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the whole table, which must exist, or only ``days`` without listing files in other partitions."""
        paths = (
            [self.path]
            if days is None
            else [self._partition(day) for day in self.days() & set(days)]
        )
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # By default Spark runs one listing task per partition, and the task overhead outweighs the listing itself.
        with default_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.parquet(*paths).select(self.schema.names)

    def put(
        self, rows: DataFrame, measures: Sequence[Column] = (), arranged: bool = False
    ) -> tuple[set[Day], dict]:
        """Overwrite or add the partitions in ``rows``. Return their dates and the metrics defined by ``measures``.

        Set ``arranged`` to skip the shuffle when ``rows`` is already range-partitioned by date.
        """
        # Rebalancing splits a large partition across tasks and keeps a small one in a single file.
        partitioned = rows if arranged else rows.hint("rebalance", "usage_date")
        # Wrap the date in a struct because collect_set drops nulls.
        days_metric = expr("collect_set(struct(usage_date)) AS days")
        observation = Observation()
        # Creating a file has a fixed overhead, so even a small write should use all cores.
        with default_settings(
            partitioned.sparkSession, {_MIN_PARTITION_SIZE_KEY: "1k"}
        ):
            observed = conform(
                partitioned.observe(observation, days_metric, *measures), self.schema
            )
            _overwrite_partitions(
                observed.sortWithinPartitions("usage_date", *self.sort_by),
                self.path,
                "usage_date",
            )
        metrics = observation.get
        return {row.usage_date for row in metrics.pop("days")}, metrics

    def replace(
        self,
        rows: DataFrame,
        days: Collection[Day] | None = None,
        measures: Sequence[Column] = (),
        arranged: bool = False,
    ) -> dict:
        """Overwrite the whole table with ``rows``, or only the partitions for ``days`` if given.

        A target partition with no new rows is truncated: its directory remains, but ``days()`` excludes it.
        Return the metrics defined by ``measures``, computed over the written rows.
        """
        existing_days = self.days() if days is None else self.days() & set(days)
        written_days, metrics = self.put(
            rows if days is None else rows.where(is_in_days(days)), measures, arranged
        )
        for day in existing_days - written_days:
            empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                "usage_date"
            )
            empty_df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(
                self._partition(day)
            )
        return metrics

    def upsert(
        self, rows: DataFrame, key: Sequence[str], keep: Column | None = None
    ) -> set[Day]:
        """Upsert ``rows`` by ``key`` and return the dates of the rewritten partitions.

        The key must include ``usage_date``. A row for which ``keep`` isn't true acts as a delete.
        ``rows`` is read several times and should be materialized, which also lets Spark broadcast a small key set.
        """
        days = {
            row.usage_date for row in rows.select("usage_date").distinct().collect()
        }
        # Compare keys as structs to make the join null-safe.
        upsert_keys = rows.select(struct(*key).alias("_replaced"))
        unchanged = self.read(days).join(
            upsert_keys, struct(*key) == col("_replaced"), "anti"
        )
        self.replace(
            unchanged.unionByName(
                (rows if keep is None else rows.where(keep)).select(self.schema.names)
            ),
            days,
        )
        return days


@dataclass(frozen=True)
class DeliveryLog:
    """An append-only table with one partition per named delivery.

    A delivery is committed once Spark writes its ``_SUCCESS`` marker. It is then immutable and
    appending it again is a no-op, which makes job retries and micro-batch replays idempotent.
    With ``notes_arrivals`` enabled, recent deliveries can be found without listing the whole log.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    notes_arrivals: bool = False

    def _partition(self, delivery: str) -> str:
        if not _DELIVERY_NAME_PATTERN.fullmatch(delivery):
            raise ConfigurationError(
                f"delivery name {delivery!r} doesn't match {_DELIVERY_NAME_PATTERN.pattern}"
            )
        return f"{self.path}/delivery={delivery}"

    def deliveries(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of committed deliveries that match a glob pattern."""
        markers = glob_paths(
            self.spark, f"{self.path}/delivery={pattern}/{_SUCCESS_MARKER}"
        )
        return sorted(
            marker.removesuffix(f"/{_SUCCESS_MARKER}").rpartition("=")[2]
            for marker in markers
        )

    def arrivals(self, since: date) -> list[str]:
        """Return the names of deliveries whose write started on or after ``since``, including uncommitted ones."""
        day_paths = glob_paths(self.spark, f"{self.path}/{_ARRIVALS}/*")
        recent_days = [
            day
            for day in (path.rpartition("/")[2] for path in day_paths)
            if day >= since.isoformat()
        ]
        paths = [
            path
            for day in recent_days
            for path in glob_paths(self.spark, f"{self.path}/{_ARRIVALS}/{day}/*")
        ]
        return [path.rpartition("/")[2] for path in paths]

    def holds(self, delivery: str) -> bool:
        return exists(self.spark, f"{self._partition(delivery)}/{_SUCCESS_MARKER}")

    def append(self, delivery: str, rows: DataFrame) -> bool:
        """Write ``rows`` to the partition for ``delivery``. Return False if it is already committed."""
        rows = conform(rows, self.schema)
        if self.holds(delivery):
            return False
        if self.notes_arrivals:
            make_directory(self.spark, f"{self.path}/{_ARRIVALS}/{today()}/{delivery}")
        rows.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).format(
            self.file_format
        ).save(self._partition(delivery))
        return True

    def read(self, deliveries: Collection[str] | None = None) -> DataFrame:
        """Read the given deliveries, or all committed ones, including the ``delivery`` partition column."""
        schema = record(self.schema, delivery=STRING)
        paths = [
            self._partition(name)
            for name in (self.deliveries() if deliveries is None else deliveries)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .load(paths, self.file_format)
        )
