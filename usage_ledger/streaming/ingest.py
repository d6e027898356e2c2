"""Streaming jobs for exactly-once ingestion of messages and files into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct, when
from pyspark.sql.types import StructType

from usage_ledger.functions.dates import is_in_days
from usage_ledger.functions.json_fields import parse_json_objects
from usage_ledger.operators import billing_lines
from usage_ledger.plans.corrections import merge_events
from usage_ledger.schemas import COST_PAYLOAD, EVENT
from usage_ledger.session import run_concurrently
from usage_ledger.sources.lake import Lake, with_null_kafka_metadata
from usage_ledger.streaming.deliveries import first_deliveries, with_watermark
from usage_ledger.streaming.runner import StreamJob, make_append_writer
from usage_ledger.workspace import materialize, materialize_with_metrics

LANDED_EVENTS = "landed-events"


def _decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON messages, keeping the raw ``payload`` only for malformed ones."""
    decoded = parse_json_objects(messages, "payload", schema)
    return decoded.withColumn("payload", when(col("malformed"), col("payload")))


def _filter_malformed(batch: DataFrame) -> DataFrame:
    return batch.filter("malformed")


def _filter_well_formed(batch: DataFrame) -> DataFrame:
    return batch.filter("NOT malformed")


def consume_costs(lake: Lake, messages: DataFrame) -> StreamJob:
    """Decode and store every cost message received, and quarantine malformed payloads."""
    write_batch = make_append_writer(
        (lake.cost_messages, lambda batch: batch),
        (lake.malformed_messages, _filter_malformed),
    )
    return StreamJob(
        lake, "consumed-costs", _decode_messages(messages, COST_PAYLOAD), write_batch
    )


def land_events(
    lake: Lake, messages: DataFrame, watermark_delay: str | None = None
) -> StreamJob:
    """Append each billing message to the raw table once. Version resolution is left to the batch jobs."""
    write_batch = make_append_writer(
        (lake.raw, _filter_well_formed), (lake.malformed_messages, _filter_malformed)
    )
    return StreamJob(
        lake,
        LANDED_EVENTS,
        _decode_messages(first_deliveries(messages, watermark_delay), EVENT),
        write_batch,
    )


def _filter_new_versions(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's distinct event versions that aren't in ``existing``, reading only matching ingestion dates."""
    days_metric = collect_set(struct("ingestion_date")).alias("days")
    versions, metrics = materialize_with_metrics(
        batch.select(EVENT.names).distinct(), "versions", days_metric
    )
    candidates = existing.filter(
        is_in_days({day for (day,) in metrics["days"]}, "ingestion_date")
    )
    return versions.subtract(
        candidates.join(versions.select("event_id"), "event_id", "semi").select(
            EVENT.names
        )
    )


def deduplicate_events(
    lake: Lake, messages: DataFrame, watermark_delay: str | None = None
) -> StreamJob:
    """Store each distinct version of an event once.

    By default, events are deduplicated against the target table and no streaming state is needed. With a
    ``watermark_delay``, the table isn't read and each version is kept in the state store for that duration.
    """
    events = _decode_messages(messages, EVENT).filter(col("event_id").isNotNull())
    log = lake.distinct_events
    if watermark_delay is None:
        return StreamJob(
            lake,
            "new-versions",
            events,
            make_append_writer(
                (log, lambda batch: _filter_new_versions(batch, log.read()))
            ),
        )
    deduplicated = with_watermark(
        events, watermark_delay
    ).dropDuplicatesWithinWatermark(EVENT.names)
    return StreamJob(
        lake,
        "distinct-events",
        deduplicated,
        make_append_writer((log, lambda batch: batch)),
    )


def upsert_events(lake: Lake, messages: DataFrame) -> StreamJob:
    """Merge each micro-batch into the normalized events. The table is the only state, so late data is never dropped."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        # Materialize to get size statistics; without them Spark shuffles the existing events even for a tiny batch.
        materialized_batch = materialize(batch, "delivery")
        run_concurrently(
            lake.spark,
            lambda: merge_events(
                lake, _filter_well_formed(materialized_batch), batch_name
            ),
            lambda: lake.malformed_messages.append(
                batch_name, _filter_malformed(materialized_batch)
            ),
        )

    return StreamJob(
        lake, "upserted-events", _decode_messages(messages, EVENT), write_batch
    )


def ingest_files(lake: Lake, lines: DataFrame) -> StreamJob:
    """Append events from incoming CSV files to the raw table, quarantine rejected lines and log a summary per file."""
    write_batch = make_append_writer(
        (
            lake.raw,
            lambda batch: with_null_kafka_metadata(
                billing_lines.get_accepted_events(batch)
            ),
        ),
        (lake.delivered_rejects, billing_lines.rejected_lines),
        (lake.file_receipts, billing_lines.file_receipts),
    )
    return StreamJob(
        lake, "billing-files", billing_lines.parse_lines(lines), write_batch
    )
