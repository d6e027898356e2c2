"""Check the shuffle and output volume of generating anomaly chunks from raw events."""

from tests.helpers import day
from tests.load import generate_synthetic_events, measured
from usage_ledger.queries.corpora import generated_chunks


def test_chunk_generation_stays_within_per_event_byte_budget(spark, lake, tmp_path):
    generate_synthetic_events(spark, tmp_path / "billing_events.parquet", 100_000)
    with measured(spark) as metrics:
        assert generated_chunks(lake, str(tmp_path), day(26)).count() > 10_000
    assert metrics["bytes"] / 100_000 < 105
