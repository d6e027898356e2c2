"""Shared query inputs derived from ``billing_events`` at different grains."""

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.operators.rollups import (
    aggregate_account_day_totals,
    aggregate_service_day_facts,
)
from usage_ledger.operators.versions import latest_versions
from usage_ledger.plans import stages
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.lake import Lake


def read_raw_events(
    spark: SparkSession, folder: str, with_late: bool = False
) -> DataFrame:
    events = read_input(spark, folder, "billing_events")
    return (
        events.unionByName(read_input(spark, folder, "late_events"))
        if with_late
        else events
    )


def current_events(
    spark: SparkSession, folder: str, with_late: bool = False
) -> DataFrame:
    return latest_versions(read_raw_events(spark, folder, with_late))


def facts(spark: SparkSession, folder: str, with_late: bool = False) -> DataFrame:
    return aggregate_service_day_facts(current_events(spark, folder, with_late))


def account_days(
    spark: SparkSession, folder: str, with_late: bool = False
) -> DataFrame:
    return aggregate_account_day_totals(
        current_events(spark, folder, with_late), "cost_usd"
    )


def store_facts(lake: Lake, folder: str) -> None:
    """Run the normalize and aggregate stages."""
    stages.normalize(lake, read_raw_events(lake.spark, folder))
    stages.aggregate(lake)


def create_lake_with_facts(spark: SparkSession, folder: str) -> Lake:
    """Create a temporary lake populated by the normalize and aggregate stages."""
    lake = Lake.temporary(spark)
    store_facts(lake, folder)
    return lake
