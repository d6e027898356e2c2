"""Account ownership history (SCD Type 2) and cost per ownership period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from usage_ledger.functions.money import sum_or_zero

OWNER_COLUMNS = ["org", "billing_owner"]
PERIOD_COLUMNS = ["account_id", "period_no", *OWNER_COLUMNS, "valid_from", "valid_to"]


def build_ownership_periods(
    accounts: DataFrame, updates: DataFrame, billed_accounts: DataFrame
) -> DataFrame:
    """Build ownership periods for every account in any input. The first and last periods are open-ended.

    The initial owner comes from ``accounts``, if present. Each day's latest update takes effect at the start of that
    day and opens a new period if it changes the owner. Updates are first deduplicated to one per account and day,
    so window size is bounded by the number of days.
    """
    owner = struct(OWNER_COLUMNS)
    all_accounts = accounts.select("account_id", *OWNER_COLUMNS)
    for source in (updates, billed_accounts):
        all_accounts = all_accounts.unionByName(
            source.select("account_id"), allowMissingColumns=True
        )
    initial_owners = all_accounts.groupBy("account_id").agg(F.max(owner).alias("owner"))
    daily_updates = updates.groupBy(
        "account_id", col("changed_at").cast("date").alias("valid_from")
    ).agg(
        F.max(struct("changed_at", "update_id", owner.alias("owner")))["owner"].alias(
            "owner"
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    return (
        initial_owners.unionByName(daily_updates, allowMissingColumns=True)
        .withColumn("before", lag("owner").over(account_window))
        .filter("owner IS DISTINCT FROM before")
        .withColumn("period_no", row_number().over(account_window))
        .withColumn("valid_to", date_sub(lead("valid_from").over(account_window), 1))
        .select("*", "owner.*")
        .select(PERIOD_COLUMNS)
    )


def period_costs(periods: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum the account's daily ``totals`` within each ownership period and count them as ``billed_days``."""
    day = col("usage_date")
    in_period = coalesce(day >= col("valid_from"), lit(True)) & coalesce(
        day <= col("valid_to"), lit(True)
    )
    costs = totals.withColumnRenamed("account_id", "billed_account")
    return (
        periods.join(
            costs, (col("account_id") == col("billed_account")) & in_period, "left"
        )
        .groupBy(PERIOD_COLUMNS)
        .agg(
            sum_or_zero("total_cost_usd").alias("total_cost_usd"),
            count("usage_date").alias("billed_days"),
        )
    )
