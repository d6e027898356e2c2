"""Parsing and validation of billing CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    from_csv,
    lit,
    struct,
    when,
)

from usage_ledger.functions.dates import parse_date
from usage_ledger.functions.money import round_to_cents, sum_or_zero
from usage_ledger.schemas import EVENT, MONEY, STRING, record

SKIPPED_LINE_TYPES = ["blank", "header"]
REJECTED_STATUSES = ["bad_fields", "bad_date", "bad_cost"]

# An RFC 4180 field. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EVENT) - 1}}}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# An empty field is prepended to each line so the parser doesn't strip a leading byte-order mark.
_CSV_STRING_SCHEMA = record(
    **dict.fromkeys(["guard", *EVENT.names], STRING)
).simpleString()
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``status`` and, if the status is 'ok', the six typed event columns.

    ``cost_usd`` is the unrounded value. ``rounded_cost_usd`` is rounded to cents from the original string,
    which may have more precision than a double. The raw text is retained only for rejected lines.
    """
    line = col("line")
    csv_struct = when(
        line.rlike(_RECORD_PATTERN),
        from_csv(concat(lit(","), line), _CSV_STRING_SCHEMA, _CSV_OPTIONS),
    )
    raw_fields = {name: col("_text")[name] for name in EVENT.names}
    typed_fields = raw_fields | {
        "usage_date": parse_date(raw_fields["usage_date"]),
        "cost_usd": when(
            raw_fields["cost_usd"].rlike(_DECIMAL_PATTERN),
            raw_fields["cost_usd"].try_cast("double"),
        ),
        "ingestion_date": parse_date(raw_fields["ingestion_date"]),
    }

    def is_malformed(name):
        return raw_fields[name].isNotNull() & col("_typed")[name].isNull()

    status = (
        when(line == "", "blank")
        .when(col("_text").isNull(), "bad_fields")
        .when(array(*raw_fields.values()) == lit(EVENT.names), "header")
        .when(is_malformed("usage_date") | is_malformed("ingestion_date"), "bad_date")
        .when(is_malformed("cost_usd"), "bad_cost")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    rounded_cost = coalesce(
        raw_fields["cost_usd"].try_cast(MONEY).cast("double"),
        round_to_cents(col("cost_usd")),
    )
    return (
        lines.withColumn("_text", csv_struct)
        .withColumn(
            "_typed",
            struct([value.alias(name) for name, value in typed_fields.items()]),
        )
        .withColumn("status", status)
        .withColumns(
            {name: when(is_valid, col("_typed")[name]) for name in EVENT.names}
        )
        .withColumns(
            {
                "rounded_cost_usd": when(is_valid, rounded_cost),
                "line": when(col("status").isin(REJECTED_STATUSES), line),
            }
        )
        .drop("_text", "_typed")
    )


def get_accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the events from accepted lines, with costs rounded to cents."""
    accepted = parsed.filter(col("status") == "ok")
    return accepted.withColumn("cost_usd", col("rounded_cost_usd")).select(EVENT.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text and rejection ``reason`` of each rejected line."""
    rejected = parsed.filter(col("status").isin(REJECTED_STATUSES))
    return rejected.select("file_name", "line", col("status").alias("reason"))


def file_receipts(parsed: DataFrame) -> DataFrame:
    """Return the accepted, skipped and rejected line counts and the total accepted cost for each file."""
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count_if(status == "ok").alias("accepted_lines"),
        count_if(status.isin(SKIPPED_LINE_TYPES)).alias("skipped_lines"),
        count_if(status.isin(REJECTED_STATUSES)).alias("rejected_lines"),
        sum_or_zero("rounded_cost_usd").alias("accepted_cost_usd"),
    )
