"""Queries that apply late-arriving events to a ledger already loaded with ``billing_events``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from usage_ledger.functions.dates import is_in_days
from usage_ledger.functions.money import cast_decimals_to_double, total
from usage_ledger.operators.audit import affected_days
from usage_ledger.operators.quality import unapplied_costs
from usage_ledger.operators.versions import with_rounded_costs
from usage_ledger.partitioning import repartition_if_needed
from usage_ledger.plans import corrections, stages
from usage_ledger.plans.close import close_raw_store
from usage_ledger.queries import billing
from usage_ledger.queries.period import LATE_RUN_DATE, RUN_DATE
from usage_ledger.schemas import ACCOUNT_DAY
from usage_ledger.sources.events import get_affected_days
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.lake import Lake


def _create_lake_after_close(spark: SparkSession, folder: str, run_date: date) -> Lake:
    lake = Lake.temporary(spark)
    lake.append_events("base", billing.read_raw_events(spark, folder))
    close_raw_store(lake, run_date)
    return lake


def append_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw row counts and costs per delivery and ingestion date after submitting the late delivery twice."""
    lake = Lake.temporary(spark)
    late_events_df = read_input(spark, folder, "late_events")
    for delivery, events_df in [
        ("base", billing.read_raw_events(spark, folder)),
        ("late", late_events_df),
        ("late", late_events_df),
    ]:
        lake.append_events(delivery, events_df)
    return cast_decimals_to_double(
        with_rounded_costs(lake.raw.read())
        .groupBy("delivery", "ingestion_date")
        .agg(count("*").alias("row_count"), total("cost_usd").alias("total_cost_usd"))
    )


def merge_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the late events and return all normalized events, marked 'inserted', 'updated' or 'unchanged'."""
    lake = Lake.temporary(spark)
    stages.normalize(lake, billing.read_raw_events(spark, folder))
    changes_df = corrections.merge_events(
        lake, read_input(spark, folder, "late_events"), "late"
    )
    actions_df = changes_df.select(
        "event_id", when(isnull("old"), "inserted").otherwise("updated").alias("action")
    )
    actions_df = repartition_if_needed(
        actions_df, lake.normalized.row_bound(), "event_id"
    )
    return (
        lake.normalized.read()
        .join(actions_df, "event_id", "left")
        .fillna({"action": "unchanged"})
    )


def find_affected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days affected by late events, with counts of added and removed events and the net cost change."""
    return cast_decimals_to_double(
        affected_days(
            billing.read_raw_events(spark, folder),
            read_input(spark, folder, "late_events"),
        )
    )


def overwrite_affected_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild only the affected date partitions and return all stored facts, flagging the rewritten rows."""
    lake = billing.create_lake_with_facts(spark, folder)
    days = get_affected_days(
        corrections.merge_events(lake, read_input(spark, folder, "late_events"), "late")
    )
    stages.aggregate(lake, days)
    return cast_decimals_to_double(
        lake.facts.read().withColumn("rewritten", is_in_days(days).eqNullSafe(True))
    )


def reprocess_rolling_window(
    spark: SparkSession,
    folder: str,
    run_date: date = LATE_RUN_DATE,
    window_days: int = 90,
) -> DataFrame:
    """Reprocess a rolling window and return each day's stored fact totals and unapplied cost corrections."""
    lake = billing.create_lake_with_facts(spark, folder)
    corrections.merge_events(lake, read_input(spark, folder, "late_events"), "late")
    reprocessed_days = corrections.reprocess_window(lake, run_date, window_days)
    return cast_decimals_to_double(
        unapplied_costs(lake.facts.read(), lake.normalized.read()).select(
            "usage_date",
            is_in_days(reprocessed_days).eqNullSafe(True).alias("in_window"),
            "row_count",
            "total_cost_usd",
            "unapplied_cost_usd",
        )
    )


def backfill_late_events(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = LATE_RUN_DATE,
    window_days: int = 30,
) -> DataFrame:
    """Run a bounded backfill and return the published table, flagging the rows the backfill wrote."""
    lake = _create_lake_after_close(spark, folder, first_run_date)
    lake.append_events("late", read_input(spark, folder, "late_events"))
    corrections.backfill(lake, "late", run_date, window_days)
    is_rewritten = col("run_date") == lit(run_date)
    return cast_decimals_to_double(
        lake.published.read().select(
            *ACCOUNT_DAY.names, is_rewritten.alias("rewritten")
        )
    )


def run_incremental_close(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = LATE_RUN_DATE,
) -> DataFrame:
    """Return the published table after a second close that reprocesses only affected and previously withheld days."""
    lake = _create_lake_after_close(spark, folder, first_run_date)
    lake.append_events("late", read_input(spark, folder, "late_events"))
    corrections.close_incrementally(lake, run_date)
    return cast_decimals_to_double(lake.published.read().select(ACCOUNT_DAY.names))
