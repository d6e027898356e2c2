"""Table locations under the lake's base path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from usage_ledger import schemas
from usage_ledger.schemas import STRING, record
from usage_ledger.sources.events import EventTable
from usage_ledger.sources.receipts import ProcessedDeliveryTracker
from usage_ledger.sources.tables import (
    DatePartitionedTable,
    DeliveryLog,
    SnapshotTable,
    Table,
)
from usage_ledger.workspace import new_scratch_path


def with_null_kafka_metadata(events: DataFrame) -> DataFrame:
    """Conform non-Kafka events to the raw table schema by adding null Kafka metadata columns."""
    null_metadata = dict.fromkeys(schemas.MESSAGE_POSITION.names, lit(None))
    return schemas.conform(events, schemas.EVENT).withColumns(null_metadata)


class Lake:
    """Catalog of one ledger's tables. Assumes a single writer per table at a time."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path.rstrip("/")

        self.raw = DeliveryLog(
            spark, self.path("raw"), schemas.RAW_EVENT, notes_arrivals=True
        )
        self.event_changes = DeliveryLog(
            spark, self.path("event_changes"), schemas.EVENT_CHANGE, notes_arrivals=True
        )
        self.normalized = EventTable(spark, self.path("normalized"), self.event_changes)
        self.facts = DatePartitionedTable(
            spark, self.path("facts/account_service_day_cost"), schemas.FACT
        )
        self.published = DatePartitionedTable(
            spark, self.path("published/daily_account_cost"), schemas.PUBLISHED
        )
        self.accounts = SnapshotTable(spark, self.path("dimensions/account"))
        self.services = SnapshotTable(spark, self.path("dimensions/service"))
        self.regions = SnapshotTable(spark, self.path("dimensions/region"))
        self.ownership = SnapshotTable(spark, self.path("dimensions/ownership_history"))

        self.quality_report = Table(spark, self.path("audit/quality_report"))
        self.grain_balance = Table(spark, self.path("audit/grain_balance"))
        self.verdicts = DeliveryLog(
            spark, self.path("audit/day_verdicts"), schemas.DAY_VALIDATION
        )
        self.missing_days = DeliveryLog(
            spark, self.path("audit/missing_days"), schemas.DAY_RANGE
        )
        self.digests = DeliveryLog(
            spark, self.path("audit/day_digests"), schemas.DAY_DIGEST
        )
        self.run_log = DeliveryLog(spark, self.path("logs/runs"), schemas.STAGE_RECORD)
        self.request_log = DeliveryLog(
            spark, self.path("logs/requests"), record(line=STRING), "text"
        )
        self.request_records = DeliveryLog(
            spark, self.path("logs/request_records"), schemas.PARSED_REQUEST
        )
        self.file_receipts = DeliveryLog(
            spark, self.path("logs/file_receipts"), schemas.FILE_LOAD_SUMMARY
        )

        self.rejected_lines = Table(
            spark, self.path("quarantine/rejected_lines"), schemas.REJECTED_LINE
        )
        self.keyless_events = Table(
            spark, self.path("quarantine/keyless_events"), schemas.EVENT
        )
        self.blocking_events = Table(spark, self.path("quarantine/blocking_events"))
        self.unindexed_chunks = Table(spark, self.path("quarantine/unindexed_chunks"))
        self.unusable_questions = Table(
            spark, self.path("quarantine/unusable_questions")
        )
        # The tables above reflect the latest full run; those below are appended to on every delivery.
        self.delivered_rejects = DeliveryLog(
            spark,
            self.path("quarantine/delivered/rejected_lines"),
            schemas.REJECTED_LINE,
        )
        self.delivered_keyless = DeliveryLog(
            spark, self.path("quarantine/delivered/keyless_events"), schemas.EVENT
        )
        self.invalid_log_lines = DeliveryLog(
            spark, self.path("quarantine/delivered/log_lines"), schemas.TEXT_LINE
        )
        self.malformed_messages = DeliveryLog(
            spark, self.path("quarantine/delivered/malformed_messages"), schemas.MESSAGE
        )
        self.refused_messages = DeliveryLog(
            spark,
            self.path("quarantine/delivered/refused_messages"),
            schemas.REJECTED_MESSAGE,
        )

        self.cost_messages = DeliveryLog(
            spark, self.path("live/cost_messages"), schemas.DECODED_COST
        )
        self.late_messages = DeliveryLog(
            spark, self.path("live/late_messages"), schemas.LIVE_CHARGE
        )
        self.distinct_events = DeliveryLog(
            spark, self.path("live/distinct_events"), schemas.EVENT
        )
        self.preview = DatePartitionedTable(
            spark, self.path("live/daily_preview"), schemas.PREVIEW
        )
        self.day_tallies = DatePartitionedTable(
            spark, self.path("live/day_tallies"), schemas.DAY_AGGREGATE
        )
        self.broker_clock = SnapshotTable(
            spark, self.path("live/broker_clock"), schemas.BROKER_WATERMARK
        )
        self.closed_days = DatePartitionedTable(
            spark, self.path("live/closed_days"), schemas.CLOSED_DAY
        )
        self.hourly_spend = DeliveryLog(
            spark, self.path("live/hourly_spend"), schemas.HOURLY_SPEND
        )
        self.alerts = DatePartitionedTable(
            spark, self.path("live/spend_alerts"), schemas.SPEND_ALERT
        )
        self.alert_means = SnapshotTable(spark, self.path("live/alert_means"))
        self.replies = DeliveryLog(
            spark, self.path("live/replies"), schemas.ANSWER_RESPONSE
        )

        self.chunk_embeddings = Table(spark, self.path("retrieval/chunk_embeddings"))
        self.question_embeddings = Table(
            spark, self.path("retrieval/question_embeddings")
        )
        self.answers = Table(spark, self.path("retrieval/answers"))
        self.failed_answers = Table(spark, self.path("retrieval/failed_answers"))
        self.precedents = Table(spark, self.path("retrieval/precedents"))
        self.explanations = SnapshotTable(spark, self.path("retrieval/explanations"))
        self.index = SnapshotTable(spark, self.path("retrieval/index"))
        self.cell_index_path = self.path("retrieval/cell_index")
        self.cluster_centers = Table(spark, self.path("models/cluster_centers"))
        self.cost_model = Table(spark, self.path("models/expected_cost"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, relative_path: str) -> str:
        return f"{self.base_path}/{relative_path}"

    def append_events(self, delivery: str, events: DataFrame) -> bool:
        """Append a batch of events to the raw table. Return False if the delivery already exists."""
        return self.raw.append(delivery, with_null_kafka_metadata(events))

    def for_embedder(self, name: str) -> "Lake":
        """Return a nested lake that stores the named embedder's index separately from the main index."""
        return Lake(self.spark, self.path(f"embedders/named-{name.encode().hex()}"))

    def receipts(self, consumer: str) -> ProcessedDeliveryTracker:
        """Return the tracker of deliveries processed by an incremental job."""
        return ProcessedDeliveryTracker(
            self.spark, self.path(f"checkpoints/{consumer}")
        )
