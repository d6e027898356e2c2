"""Retrieval corpora for question answering: archived chunks and generated anomaly chunks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.operators.rollups import aggregate_sorted_facts
from usage_ledger.plans.indexing import store_anomaly_chunks
from usage_ledger.queries import billing
from usage_ledger.session import use_smaller_shuffle_partitions
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.lake import Lake
from usage_ledger.vectors.exact import select_valid_vectors
from usage_ledger.workspace import materialize, tidily


def read_stored_vectors(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the archived chunks that have a valid embedding, in the format expected by vector search."""
    return select_valid_vectors(
        read_input(spark, folder, "anomaly_chunks"), "chunk_id", *columns
    )


@tidily
def generated_chunks(
    lake: Lake, folder: str, run_date: date, with_late: bool = False
) -> DataFrame:
    """Generate anomaly chunks from the billing events, store them in ``lake`` and return them."""
    with use_smaller_shuffle_partitions(lake.spark):
        facts_df = materialize(
            aggregate_sorted_facts(
                billing.current_events(lake.spark, folder, with_late)
            ),
            "facts",
        )
    return store_anomaly_chunks(lake, facts_df, run_date)
