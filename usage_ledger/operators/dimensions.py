"""Account, service and region dimensions, which change independently of the facts.

These joins use no broadcast hints. Spark broadcasts a dimension that is below its size threshold and
otherwise shuffles, with adaptive query execution splitting skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from usage_ledger.functions.money import sum_or_zero
from usage_ledger.schemas import UPDATE_METADATA

# Audit columns of the account dimension. All other non-key columns are attributes.
METADATA_COLUMNS = [*UPDATE_METADATA.names, "action"]


def join_accounts(costs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join all attributes of the account dimension."""
    return costs.join(accounts.drop(*METADATA_COLUMNS), "account_id", "left")


def join_services(costs: DataFrame, services: DataFrame) -> DataFrame:
    """Left join all attributes of the service dimension."""
    return costs.join(services, "service_name", "left")


def join_dimensions(
    costs: DataFrame, accounts: DataFrame, services: DataFrame, regions: DataFrame
) -> DataFrame:
    """Left join the attributes of all dimensions. Unmatched and null keys get null attributes."""
    attributes = [
        *_get_attribute_columns(accounts),
        *regions.drop("region_code").columns,
        *services.drop("service_name").columns,
    ]
    accounts_with_regions = accounts.join(regions, "region_code", "left")
    return join_services(join_accounts(costs, accounts_with_regions), services).select(
        *costs.columns, *attributes
    )


def _get_attribute_columns(accounts: DataFrame) -> list[str]:
    return accounts.drop("account_id", *METADATA_COLUMNS).columns


def find_dimension_key_issues(
    events: DataFrame, accounts: DataFrame, services: DataFrame
) -> DataFrame:
    """Find normalized event keys that are null or 'missing' from their dimension, and 'unused' dimension keys."""
    account_key = [
        lit("account").alias("dimension"),
        col("account_id").alias("key_value"),
    ]
    service_key = [
        lit("service").alias("dimension"),
        col("service_name").alias("key_value"),
    ]
    event_keys = events.select(
        inline(array(struct(account_key), struct(service_key))),
        "cost_usd",
        lit(False).alias("listed"),
    )
    dimension_keys = (
        accounts.select(account_key)
        .unionByName(services.select(service_key))
        .withColumn("listed", lit(True))
    )
    event_count = count_if(~col("listed"))
    issue_type = (
        when(col("key_value").isNull(), "null_key")
        .when(~bool_or("listed"), "missing")
        .when(event_count == 0, "unused")
    )
    return (
        event_keys.unionByName(dimension_keys, allowMissingColumns=True)
        .groupBy("dimension", "key_value")
        .agg(
            issue_type.alias("problem"),
            event_count.alias("event_count"),
            sum_or_zero("cost_usd").alias("total_cost_usd"),
        )
        .filter(col("problem").isNotNull())
    )


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each account's latest update as a whole row, returning one row per account with the resulting ``action``.

    Attributes present only in ``updates`` are null for other accounts; those absent from ``updates`` keep their value.
    Stored rows record the update they came from, so older updates that arrive late are ignored.
    ``stored_rows`` counts the account's rows in ``accounts``.
    """
    combined = accounts.withColumn("_stored", lit(True)).unionByName(
        updates, allowMissingColumns=True
    )
    attributes = _get_attribute_columns(combined.drop("_stored"))
    update_attributes = _get_attribute_columns(updates)
    version = struct(
        "changed_at",
        "update_id",
        isnull("_stored"),
        struct("account_id", *attributes).alias("row"),
    )
    merged_columns = [
        col(f"{'_new' if name in update_attributes else '_old'}.row.{name}")
        for name in attributes
    ]
    action = (
        when(col("_old").isNull(), "inserted")
        .when(col("_old.row") != struct("account_id", *merged_columns), "updated")
        .otherwise("unchanged")
    )
    return (
        combined.groupBy("account_id")
        .agg(
            F.max(when(col("_stored"), version)).alias("_old"),
            F.max(version).alias("_new"),
            count("_stored").alias("stored_rows"),
        )
        .select(
            "account_id",
            *merged_columns,
            "_new.changed_at",
            "_new.update_id",
            action.alias("action"),
            "stored_rows",
        )
    )
