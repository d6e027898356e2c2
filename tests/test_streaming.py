"""Tests for restarts, crash recovery and arrival order. All messages are synthetic, some intentionally malformed."""

import dataclasses
import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import to_multiset, day, collect_multiset
from usage_ledger.schemas import ACCOUNT, MESSAGE, SERVICE
from usage_ledger.sources.text_files import TextFiles
from usage_ledger.streaming import ingest
from usage_ledger.streaming.runner import run


def message(offset, payload, sent_day=1, received_day=None):
    text = payload if isinstance(payload, str) else json.dumps(payload, default=str)
    return (
        "test",
        0,
        offset,
        datetime(2025, 1, sent_day),
        datetime(2025, 1, received_day or sent_day),
        text,
    )


def make_event_message(
    offset, cost, ingestion_day=2, usage_day=1, event_id="e1", **message_kwargs
):
    fields = {
        "event_id": event_id,
        "usage_date": day(usage_day),
        "cost_usd": cost,
        "ingestion_date": day(ingestion_day),
    }
    return message(offset, fields, **message_kwargs)


def charge(offset, cost, **message_kwargs):
    return message(
        offset, {"account_id": "a", "service": "s", "cost": cost}, **message_kwargs
    )


def crash_before_commit(job):
    """Run the job and fail it after the next micro-batch is written but before it is committed."""

    def write_then_fail(batch_df, batch_name):
        job.write(batch_df, batch_name)
        raise RuntimeError("crashed on purpose")

    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        run(dataclasses.replace(job, write=write_then_fail))


def test_each_file_is_ingested_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = ingest.ingest_files(lake, TextFiles(spark, str(landing_dir)).stream())
    for name in ("first.csv", "second.csv"):
        (landing_dir / name).write_text(
            "e1,2025-01-01,a,s,1.005,2025-01-02\n\ncut,short\n"
        )
        run(job)
    file_audit_df = lake.file_receipts.read().drop("delivery")
    assert collect_multiset(file_audit_df) == to_multiset(
        [("first.csv", 1, 1, 1, 1.01), ("second.csv", 1, 1, 1, 1.01)]
    )
    assert lake.raw.read().count() == lake.delivered_rejects.read().count() == 2
