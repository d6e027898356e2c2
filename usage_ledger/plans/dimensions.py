"""Load and upsert dimension tables, and join them to facts with reconciliation checks."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from usage_ledger.errors import SchemaMismatchError, DataValidationError
from usage_ledger.functions.money import sum_or_zero
from usage_ledger.operators.dimensions import apply_account_updates, join_dimensions
from usage_ledger.operators.ownership import build_ownership_periods, period_costs
from usage_ledger.operators.rollups import control_totals
from usage_ledger.schemas import (
    ACCOUNT_DAY_KEY,
    EVENT,
    PUBLISHED,
    STRING,
    UPDATE_METADATA,
    conform,
    record,
)
from usage_ledger.sources.lake import Lake
from usage_ledger.sources.tables import SnapshotTable
from usage_ledger.workspace import materialize_with_metrics, tidily

_ACCOUNT_KEY_SCHEMA = record(account_id=STRING)
_ATTRIBUTE_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_RESERVED_NAMES = {*EVENT.names, *PUBLISHED.names, "action", "stored_rows"} - {
    "account_id"
}


def load_lookup(dimension: SnapshotTable, df: DataFrame, schema: StructType) -> None:
    """Overwrite the service or region dimension with ``df``, which must have at least the columns in ``schema``.

    The first column of ``schema`` is the primary key. A null or duplicate key fails the job before the write.
    """
    df = conform(df, schema, keep_others=True)
    key_column = schema.names[0]
    row_count, key_count = df.agg(count("*"), count_distinct(key_column)).first()
    if row_count != key_count:
        raise DataValidationError(
            f"each row needs a {key_column} of its own",
            [{"rows": row_count, "keys": key_count}],
        )
    dimension.replace(df)


def _conform_with_extra_columns(
    df: DataFrame, required_schema: StructType
) -> DataFrame:
    if invalid_names := [
        name
        for name in df.columns
        if name in _RESERVED_NAMES or not _ATTRIBUTE_NAME_PATTERN.fullmatch(name)
    ]:
        raise SchemaMismatchError(
            f"an attribute needs a lower-case name that no cost table uses, unlike {invalid_names}"
        )
    return conform(df, required_schema, keep_others=True)


def load_accounts(lake: Lake, accounts: DataFrame) -> None:
    """Initialize the account dimension from a snapshot, keeping all of its attributes."""
    null_metadata = {
        field.name: lit(None).cast(field.dataType)
        for field in record(UPDATE_METADATA, action=STRING)
    }
    lake.accounts.replace(
        _conform_with_extra_columns(accounts, _ACCOUNT_KEY_SCHEMA).withColumns(
            null_metadata
        )
    )


@tidily
def update_accounts(lake: Lake, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the account dimension, adding any new attribute columns, and return the dimension.

    Raises if the updates lack the key or change an existing column's type, or if the dimension has duplicate
    accounts. In those cases the dimension is left unchanged.
    """
    existing, updates = lake.accounts.read(), _conform_with_extra_columns(
        updates, record(_ACCOUNT_KEY_SCHEMA, UPDATE_METADATA)
    )
    existing_types = dict(existing.dtypes)
    if mismatches := {
        name: dtype
        for name, dtype in updates.dtypes
        if existing_types.get(name, dtype) != dtype
    }:
        raise SchemaMismatchError(
            "; ".join(
                f"{name} is {dtype}, not {existing_types[name]}"
                for name, dtype in mismatches.items()
            )
        )
    merged, metrics = materialize_with_metrics(
        apply_account_updates(existing, updates),
        "accounts",
        count_if(col("stored_rows") > 1).alias("repeated_accounts"),
    )
    if metrics["repeated_accounts"]:
        raise DataValidationError(
            "the account dimension must hold each account once", [metrics]
        )
    lake.accounts.replace(merged.drop("stored_rows"))
    return lake.accounts.read()


def enrich(
    facts: DataFrame, accounts: DataFrame, services: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join all dimension attributes to the facts. Raises if the joins change the row count or total cost."""
    materialized_facts, input_totals = materialize_with_metrics(
        facts, "facts", *control_totals()
    )
    joined = join_dimensions(materialized_facts, accounts, services, regions)
    enriched, output_totals = materialize_with_metrics(
        joined, "enriched-facts", *control_totals()
    )
    if output_totals != input_totals:
        raise DataValidationError(
            "a dimension repeats a key", [input_totals, output_totals]
        )
    return enriched


def allocate_costs_to_owners(
    lake: Lake, daily_totals: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Write the ownership history and return each ownership period with the sum of its ``daily_totals``.

    Rows with a null account or date are excluded. Raises if any other row is dropped or double-counted.
    """
    valid_costs, input_totals = materialize_with_metrics(
        daily_totals.dropna(subset=ACCOUNT_DAY_KEY), "account-days", *control_totals()
    )
    lake.ownership.replace(build_ownership_periods(accounts, updates, valid_costs))
    allocated_costs, output_totals = materialize_with_metrics(
        period_costs(lake.ownership.read(), valid_costs),
        "period-costs",
        coalesce(F.sum("billed_days"), lit(0)).alias("row_count"),
        sum_or_zero("total_cost_usd").alias("total_cost_usd"),
    )
    if output_totals != input_totals:
        raise DataValidationError(
            "the ownership periods don't cover each cost once",
            [input_totals, output_totals],
        )
    return allocated_costs.drop("billed_days")
