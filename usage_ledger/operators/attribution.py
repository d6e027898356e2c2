"""Monthly cost attribution reports built from normalized events.

Events are aggregated per account before any dimension join, so even a heavily skewed account contributes
only a few rows to the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lag, row_number, when

from usage_ledger.functions.dates import usage_month
from usage_ledger.functions.money import percent_change, share_of_total, total
from usage_ledger.operators.dimensions import join_accounts, join_dimensions
from usage_ledger.workspace import materialize


def _aggregate_monthly_costs(events: DataFrame, *keys: str) -> DataFrame:
    dated_events = events.filter(col("usage_date").isNotNull())
    return dated_events.groupBy(usage_month(), *keys).agg(
        total("cost_usd").alias("total_cost_usd")
    )


def chargeback(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return cost per organization, billing owner and month, compared with the previous calendar month."""
    owner_window = Window.partitionBy("org", "billing_owner").orderBy("usage_month")
    is_consecutive_month = lag("usage_month").over(owner_window) == add_months(
        "usage_month", -1
    )
    return (
        join_accounts(_aggregate_monthly_costs(events, "account_id"), accounts)
        .groupBy("org", "billing_owner", "usage_month")
        .agg(
            count("account_id").alias("account_count"),
            total("total_cost_usd").alias("total_cost_usd"),
        )
        .withColumn(
            "previous_cost_usd",
            when(is_consecutive_month, lag("total_cost_usd").over(owner_window)),
        )
        .withColumn(
            "change_pct",
            percent_change(col("total_cost_usd"), col("previous_cost_usd")),
        )
    )


def regional_mix(
    events: DataFrame, accounts: DataFrame, services: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return cost per month, geography, service category and pricing model, with its share of the geography total."""
    geography_total = F.sum("total_cost_usd").over(
        Window.partitionBy("usage_month", "geography")
    )
    return (
        join_dimensions(
            _aggregate_monthly_costs(events, "account_id", "service_name"),
            accounts,
            services,
            regions,
        )
        .groupBy("usage_month", "geography", "service_category", "pricing_model")
        .agg(total("total_cost_usd").alias("total_cost_usd"))
        .withColumn(
            "cost_share", share_of_total(col("total_cost_usd"), geography_total)
        )
    )


def top_spenders(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by spend for each service and month, with their share of the total.

    The ranking is computed separately so Spark keeps only ``top_n`` rows per group in each task before the
    shuffle. A sum over the same window would send all accounts of a service to a single task.
    """
    group_keys = ["usage_month", "service_name"]
    spend = materialize(
        _aggregate_monthly_costs(events, "service_name", "account_id").dropna(),
        "monthly-spend",
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        desc("total_cost_usd"), "account_id"
    )
    top_accounts = spend.withColumn(
        "spend_rank", row_number().over(rank_window)
    ).filter(col("spend_rank") <= top_n)
    service_totals = spend.groupBy(group_keys).agg(
        total("total_cost_usd").alias("service_total")
    )
    return top_accounts.join(service_totals, group_keys).select(
        *group_keys,
        "spend_rank",
        "account_id",
        "total_cost_usd",
        share_of_total(col("total_cost_usd"), col("service_total")).alias("cost_share"),
    )
