"""Data quality checks and reconciliation between pipeline stages."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    sha2,
    when,
    xxhash64,
)

from usage_ledger.functions.money import to_money, sum_or_zero
from usage_ledger.operators.rollups import aggregate_account_day_totals
from usage_ledger.operators.versions import (
    keyless_events,
    latest_versions,
    with_rounded_costs,
)
from usage_ledger.schemas import ACCOUNT_DAY_KEY, EVENT
from usage_ledger.workspace import materialize

EMPTY_DAY_VALIDATION = {
    "row_count": 0,
    "null_accounts": 0,
    "negative_totals": 0,
    "null_totals": 0,
    "passed": False,
    "data_complete": False,
}


def run_table_checks(totals: DataFrame) -> DataFrame:
    """Run the table-level checks on account totals in a single scan and return one row per check."""
    violations = {
        "null_account_id": count_if(col("account_id").isNull()),
        "null_usage_date": count_if(col("usage_date").isNull()),
        "negative_total": count_if(col("total_cost_usd") < 0),
        "empty_table": (count("*") == 0).cast("long"),
    }
    return (
        totals.agg(
            count("*").alias("rows_checked"),
            *[expr.alias(name) for name, expr in violations.items()]
        )
        .unpivot("rows_checked", list(violations), "check_name", "violations")
        .select(
            "check_name",
            "violations",
            "rows_checked",
            (col("violations") == 0).alias("passed"),
        )
    )


def day_verdicts(totals: DataFrame, run_date: date) -> DataFrame:
    """Validate account totals and return one result per usage date.

    A day has ``passed`` unless it has a null date, a null account or a negative total. It is ``data_complete``
    if it passed and is earlier than ``run_date``. Null totals are counted but do not fail validation.
    """
    usage_date = col("usage_date")
    passed = (
        usage_date.isNotNull()
        & (col("null_accounts") == 0)
        & (col("negative_totals") == 0)
    )
    return (
        totals.groupBy("usage_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("account_id").isNull()).alias("null_accounts"),
            count_if(col("total_cost_usd") < 0).alias("negative_totals"),
            count_if(col("total_cost_usd").isNull()).alias("null_totals"),
        )
        .withColumns(
            {"passed": passed, "data_complete": passed & (usage_date < lit(run_date))}
        )
    )


def fill_missing_days(results: DataFrame) -> DataFrame:
    """Add a failed validation result for each missing date between the first and last date."""
    date_range = results.agg(
        sequence(F.min("usage_date"), F.max("usage_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("usage_date"))
    return results.join(calendar, "usage_date", "full").fillna(EMPTY_DAY_VALIDATION)


def filter_complete_days(facts: DataFrame, run_date: date) -> DataFrame:
    """Filter facts to the days that a daily close on ``run_date`` would publish."""
    complete_days = (
        day_verdicts(aggregate_account_day_totals(facts), run_date)
        .filter("data_complete")
        .select("usage_date")
    )
    # Safe to broadcast: at most one row per calendar day.
    return facts.join(broadcast(complete_days), "usage_date", "left_semi")


def blocking_events(events: DataFrame) -> DataFrame:
    """Return raw rows with a null id and current events that make a day fail validation, each with a ``reason``."""
    latest = materialize(latest_versions(events), "current-events")
    missing_date = isnull("usage_date")
    missing_account = isnull("account_id")
    is_credit = col("cost_usd") < 0
    credit_keys = latest.filter(is_credit).select(ACCOUNT_DAY_KEY).distinct()
    negative_total_keys = (
        aggregate_account_day_totals(
            latest.join(
                materialize(credit_keys, "credited-days"), ACCOUNT_DAY_KEY, "semi"
            ),
            "cost_usd",
        )
        .filter(col("total_cost_usd") < 0)
        .select(*ACCOUNT_DAY_KEY, lit(True).alias("overdrawn"))
    )
    reason = (
        when(missing_date, "no_usage_date")
        .when(missing_account, "no_account_id")
        .when(col("overdrawn"), "negative_total")
    )
    invalid_events = (
        latest.filter(missing_date | missing_account | is_credit)
        .join(negative_total_keys, ACCOUNT_DAY_KEY, "left")
        .select(*EVENT.names, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    null_id_events = with_rounded_costs(keyless_events(events)).select(
        *EVENT.names, lit("no_event_id").alias("reason")
    )
    return invalid_events.unionByName(null_id_events)


def account_gaps(events: DataFrame) -> DataFrame:
    """Find the gaps of consecutive unbilled days in each account's normalized events.

    ``outage_days`` counts the days in a gap on which no account was billed. It is derived by numbering the
    dates that have any billing, which avoids exploding each gap into one row per day.
    """
    billed_days = materialize(
        events.select(ACCOUNT_DAY_KEY).dropna().distinct(), "billed-days"
    )
    feed_days = billed_days.agg(
        array_sort(collect_set("usage_date")).alias("days")
    ).select(posexplode("days").alias("feed_day_no", "usage_date"))
    account_window = Window.partitionBy("account_id").orderBy("usage_date")
    previous_date = lag("usage_date").over(account_window)
    missing_days = datediff("usage_date", previous_date) - 1
    feed_days_in_gap = col("feed_day_no") - lag("feed_day_no").over(account_window) - 1
    return (
        # Safe to broadcast: at most one row per calendar day.
        billed_days.join(broadcast(feed_days), "usage_date")
        .select(
            "account_id",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("usage_date", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - feed_days_in_gap).alias("outage_days"),
        )
        .filter(col("missing_days") > 0)
    )


def grain_balance(
    raw: DataFrame, normalized: DataFrame, facts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Split each day's raw cost into dropped and retained cost, and reconcile the three stored grains."""
    cost = col("cost_usd")
    cost_columns = [
        "raw_cost_usd",
        "keyless_cost_usd",
        "event_cost_usd",
        "fact_cost_usd",
        "published_cost_usd",
    ]
    grains = [
        with_rounded_costs(raw).select(
            "usage_date",
            cost.alias("raw_cost_usd"),
            when(isnull("event_id"), cost).alias("keyless_cost_usd"),
        ),
        normalized.select("usage_date", cost.alias("event_cost_usd")),
        facts.select("usage_date", col("total_cost_usd").alias("fact_cost_usd")),
        totals.select("usage_date", col("total_cost_usd").alias("published_cost_usd")),
    ]
    raw_cost, null_id_cost, event_cost, fact_cost, published_cost = map(
        col, cost_columns
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            grains,
        )
        .groupBy("usage_date")
        .agg(*[sum_or_zero(name).alias(name) for name in cost_columns])
        .select(
            "usage_date",
            raw_cost,
            null_id_cost,
            (raw_cost - null_id_cost - event_cost).alias("superseded_cost_usd"),
            event_cost,
            fact_cost,
            published_cost,
            ((event_cost == fact_cost) & (fact_cost == published_cost)).alias(
                "balanced"
            ),
        )
    )


def _fact_hash_sum(seed: int) -> Column:
    columns = [col("account_id"), col("service_name"), to_money("total_cost_usd")]
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.sum(
        xxhash64(lit(seed), *columns, *[c.isNull() for c in columns]).cast(
            "decimal(28, 0)"
        )
    )


def day_digests(facts: DataFrame) -> DataFrame:
    """Compute the row count and digest of each day's facts. Summing row hashes makes it order-independent."""
    digest_input = concat_ws(":", count("*"), _fact_hash_sum(1), _fact_hash_sum(2))
    return facts.groupBy("usage_date").agg(
        count("*").alias("row_count"), sha2(digest_input, 256).alias("digest")
    )


def compare_digests(digests: DataFrame, first_run: str, second_run: str) -> DataFrame:
    """Compare the daily digests of two runs, identified by the ``delivery`` column."""

    def get_run_value(run_name, column_name, default):
        return coalesce(
            F.max(when(col("delivery") == run_name, col(column_name))), lit(default)
        )

    return (
        digests.groupBy("usage_date")
        .agg(
            get_run_value(first_run, "row_count", 0).alias("first_rows"),
            get_run_value(second_run, "row_count", 0).alias("second_rows"),
            get_run_value(first_run, "digest", "empty").alias("first_digest"),
            get_run_value(second_run, "digest", "empty").alias("second_digest"),
        )
        .withColumn("identical", col("first_digest") == col("second_digest"))
    )


def unapplied_costs(facts: DataFrame, normalized: DataFrame) -> DataFrame:
    """Return each day's fact count and total, and the normalized event cost not yet reflected in the facts."""
    fact_costs = facts.select("usage_date", "total_cost_usd", lit(1).alias("fact"))
    return (
        fact_costs.unionByName(
            normalized.select("usage_date", "cost_usd"), allowMissingColumns=True
        )
        .groupBy("usage_date")
        .agg(
            count("fact").alias("row_count"),
            sum_or_zero("total_cost_usd").alias("total_cost_usd"),
            (sum_or_zero("cost_usd") - sum_or_zero("total_cost_usd")).alias(
                "unapplied_cost_usd"
            ),
        )
    )
