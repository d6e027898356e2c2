"""Daily cost aggregations at two grains: per account and service (facts), and per account."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from usage_ledger.functions.money import total, sum_or_zero
from usage_ledger.schemas import ACCOUNT_DAY_KEY, FACT_KEY


def aggregate_service_day_facts(events: DataFrame) -> DataFrame:
    """Sum the cost of normalized events by account, service and day. Rows with null keys are included."""
    return events.groupBy(FACT_KEY).agg(total("cost_usd").alias("total_cost_usd"))


def aggregate_sorted_facts(events: DataFrame) -> DataFrame:
    """Return ``aggregate_service_day_facts`` sorted by the fact key, without an extra shuffle.

    Sorting helps an account's facts compress well, both in storage and in transit.
    """
    return aggregate_service_day_facts(
        events.repartitionByRange(*FACT_KEY)
    ).sortWithinPartitions(FACT_KEY)


def aggregate_account_day_totals(
    costs: DataFrame, cost_col: str = "total_cost_usd"
) -> DataFrame:
    """Sum cost by account and day, from facts or, with ``cost_col="cost_usd"``, directly from events."""
    return costs.groupBy(ACCOUNT_DAY_KEY).agg(total(cost_col).alias("total_cost_usd"))


def add_publication_metadata(
    totals: DataFrame, run_date: date, published_at: datetime
) -> DataFrame:
    """Mark account totals as complete and add the publication timestamp and run date."""
    return totals.withColumns(
        {
            "data_complete": lit(True),
            "published_at": lit(published_at),
            "run_date": lit(run_date),
        }
    )


def control_totals(cost_col: Column | str = "total_cost_usd") -> list[Column]:
    """Return the ``row_count`` and ``total_cost_usd`` aggregate expressions for a stage's output."""
    return [
        count("*").alias("row_count"),
        sum_or_zero(cost_col).alias("total_cost_usd"),
    ]


def diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'insert', 'update' and 'delete' changes between two snapshots of published totals."""

    def prepare_snapshot(totals, label):
        cost = col("total_cost_usd").cast("double").alias(f"{label}_cost_usd")
        return totals.select(*ACCOUNT_DAY_KEY, cost, lit(True).alias(f"in_{label}"))

    action = (
        when(isnull("in_old"), "insert")
        .when(isnull("in_new"), "delete")
        .when(~col("old_cost_usd").eqNullSafe(col("new_cost_usd")), "update")
    )
    return (
        prepare_snapshot(old, "old")
        .join(prepare_snapshot(new, "new"), ACCOUNT_DAY_KEY, "full")
        .select(
            *ACCOUNT_DAY_KEY, action.alias("action"), "old_cost_usd", "new_cost_usd"
        )
        .filter(col("action").isNotNull())
    )
