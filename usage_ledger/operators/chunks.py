"""Text chunks for retrieval, with one sentence per cost fact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
)

from usage_ledger.functions.dates import parse_date
from usage_ledger.functions.money import to_money, rounded_quotient
from usage_ledger.schemas import FACT_KEY

# Template arguments: date, account, amount and service, then percentage and direction for a change.
SPEND_TEMPLATE = "On %s, account %s spent $%s on %s."
CHANGE_TEMPLATE = (
    "On %s, account %s spent $%s on %s, a %s%% %s compared to the previous day."
)

_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

_LATEST_FACTS_SQL = """
    SELECT account_id, service_name, usage_date, total_cost_usd
    FROM IDENTIFIER(:facts)
    WHERE account_id IS NOT NULL AND service_name IS NOT NULL
      AND usage_date IS NOT NULL AND total_cost_usd IS NOT NULL
    ORDER BY usage_date DESC, account_id, service_name
    LIMIT :count
"""


def _format_chunk_text(
    template: str, amount: Column, *change_columns: Column
) -> Column:
    values = [
        col("usage_date"),
        col("account_id"),
        amount,
        col("service_name"),
        *change_columns,
    ]
    return format_string(template, *[value.cast("string") for value in values]).alias(
        "text"
    )


def chunk_id() -> Column:
    """Return an ID derived only from the fact key, so it stays stable when a chunk is regenerated."""
    return md5(to_json(struct(FACT_KEY))).alias("chunk_id")


def get_latest_facts(
    spark: SparkSession, table_name: str, limit: int = 20
) -> DataFrame:
    """Return the ``limit`` most recent facts from a registered table, excluding those with null fields."""
    return spark.sql(_LATEST_FACTS_SQL, args={"facts": table_name, "count": limit})


def build_spend_chunks(facts: DataFrame) -> DataFrame:
    """Build one sentence per fact, with all fields as strings. Amounts have one decimal place, or two if needed."""
    amount = regexp_replace(to_money("total_cost_usd").cast("string"), "0$", "")
    return facts.select(
        "account_id",
        "service_name",
        col("usage_date").cast("string"),
        amount.alias("total_cost_usd"),
        _format_chunk_text(SPEND_TEMPLATE, amount),
    )


def build_change_chunks(anomalies: DataFrame) -> DataFrame:
    """Build one sentence per percent-change anomaly."""
    amount = to_money("total_cost_usd")
    previous = to_money("previous_cost_usd")
    percent = rounded_quotient(F.abs(amount - previous) * 100, previous, places=0)
    return anomalies.select(
        *FACT_KEY,
        chunk_id(),
        _format_chunk_text(CHANGE_TEMPLATE, amount, percent, col("direction"))
    )


def parse_chunk_fields(chunks: DataFrame) -> DataFrame:
    """Parse the date and amount strings of archived chunks. Malformed values become null."""
    amount = col("total_cost_usd")
    return chunks.withColumns(
        {
            "usage_date": parse_date(col("usage_date")),
            "total_cost_usd": when(
                amount.rlike(_NUMBER_PATTERN), amount.try_cast("double")
            ),
        }
    )
