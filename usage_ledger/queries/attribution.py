"""Queries for cost attribution by owner, region and service, and for maintaining those dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.functions.money import cast_decimals_to_double
from usage_ledger.operators import attribution
from usage_ledger.operators.dimensions import find_dimension_key_issues, join_accounts
from usage_ledger.plans import dimensions
from usage_ledger.plans.close import Run, publish_passing_days
from usage_ledger.queries import billing
from usage_ledger.queries.period import RUN_DATE
from usage_ledger.schemas import ACCOUNT_DAY
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.lake import Lake


def _read_dimensions(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, folder, name) for name in table_names]


def merge_account_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending updates and return the account dimension with the merge action for each account."""
    lake = Lake.temporary(spark)
    dimensions.load_accounts(lake, read_input(spark, folder, "dim_account"))
    return dimensions.update_accounts(
        lake, read_input(spark, folder, "account_updates")
    ).drop("update_id")


def evolve_account_dimension(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the region to the account dimension through schema evolution and join it to the unchanged published costs."""
    lake = Lake.temporary(spark)
    dimensions.load_accounts(
        lake, read_input(spark, folder, "dim_account").drop("region_code")
    )
    publish_passing_days(Run.start(lake, run_date), billing.account_days(spark, folder))
    accounts = dimensions.update_accounts(
        lake, read_input(spark, folder, "account_updates", keep_others=True)
    )
    return join_accounts(
        cast_decimals_to_double(lake.published.read().select(ACCOUNT_DAY.names)),
        accounts,
    )


def cost_by_ownership_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's cost per ownership period, so an owner change doesn't reassign historical costs."""
    daily_totals = billing.account_days(spark, folder, with_late=True)
    ownership_dfs = _read_dimensions(spark, folder, "dim_account", "account_updates")
    return cast_decimals_to_double(
        dimensions.allocate_costs_to_owners(
            Lake.temporary(spark), daily_totals, *ownership_dfs
        )
    )


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find billed accounts and services missing from their dimension, and dimension keys that are never billed."""
    dimension_dfs = _read_dimensions(spark, folder, "dim_account", "dim_service")
    return cast_decimals_to_double(
        find_dimension_key_issues(billing.current_events(spark, folder), *dimension_dfs)
    )


def enrich_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each fact with its owner, region and service attributes."""
    dimension_dfs = _read_dimensions(
        spark, folder, "dim_account", "dim_service", "dim_region"
    )
    return cast_decimals_to_double(
        dimensions.enrich(billing.facts(spark, folder), *dimension_dfs)
    )


def cost_by_org_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly chargeback per organization and billing owner."""
    accounts = read_input(spark, folder, "dim_account")
    return cast_decimals_to_double(
        attribution.chargeback(billing.current_events(spark, folder), accounts)
    )


def cost_by_region_and_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly cost per geography, service category and pricing model."""
    dimension_dfs = _read_dimensions(
        spark, folder, "dim_account", "dim_service", "dim_region"
    )
    return cast_decimals_to_double(
        attribution.regional_mix(billing.current_events(spark, folder), *dimension_dfs)
    )


def top_accounts_per_service(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` accounts by spend for each service and month."""
    return cast_decimals_to_double(
        attribution.top_spenders(billing.current_events(spark, folder), count)
    )
