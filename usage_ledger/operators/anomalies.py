"""Day-over-day cost changes and anomalies.

Windows run over daily rows, never raw events, so window partitions stay bounded regardless of account
size. Thresholds are checked by cross-multiplying exact amounts rather than comparing rounded percentages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from usage_ledger.functions.money import (
    percent_change,
    safe_divide,
    multiply_exact,
    total,
    sum_or_zero,
)
from usage_ledger.operators.quantiles import estimate_quantiles_by_group
from usage_ledger.operators.versions import compare_event_versions
from usage_ledger.schemas import ACCOUNT_DAY_KEY, FACT, FACT_KEY

THRESHOLD_PCT = 50.0
SPIKE_FACTOR = 1.5


def _previous_billed_value(column: str) -> Column:
    return lag(column).over(
        Window.partitionBy("account_id", "service_name").orderBy("usage_date")
    )


def _previous_day_value(column: str) -> Column:
    return when(
        datediff("usage_date", _previous_billed_value("usage_date")) == 1,
        _previous_billed_value(column),
    )


def _is_anomaly(amount: Column, previous: Column, threshold_pct: float) -> Column:
    return (previous > 0) & (
        F.abs(amount - previous) * 100 >= multiply_exact(previous, threshold_pct)
    )


def daily_changes(facts: DataFrame) -> DataFrame:
    """Compare each fact with the previous calendar day and the last billed day. Facts with nulls are dropped."""
    return (
        facts.select(FACT.names)
        .dropna()
        .select(
            "*",
            _previous_day_value("total_cost_usd").alias("previous_cost_usd"),
            _previous_billed_value("usage_date").alias("last_billed_date"),
            _previous_billed_value("total_cost_usd").alias("last_billed_cost_usd"),
        )
        .select(
            *FACT.names,
            "previous_cost_usd",
            percent_change(col("total_cost_usd"), col("previous_cost_usd")).alias(
                "change_pct"
            ),
            "last_billed_date",
            "last_billed_cost_usd",
        )
    )


def detect_percent_anomalies(
    facts: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return facts that rose or fell by at least ``threshold_pct`` from a positive cost on the previous day."""
    amount = col("total_cost_usd")
    previous = col("previous_cost_usd")
    direction = when(amount >= previous, "increase").otherwise("decrease")
    return (
        daily_changes(facts)
        .filter(_is_anomaly(amount, previous, threshold_pct))
        .select(*FACT.names, previous, "change_pct", direction.alias("direction"))
    )


def change_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute day-over-day percent change for each service."""
    return estimate_quantiles_by_group(
        daily_changes(facts), col("service_name"), F.abs("change_pct"), unit="pct"
    )


def find_anomaly_revisions(
    events: DataFrame, delivery: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the anomalies 'raised', 'withdrawn' or 'revised' by a delivery.

    Old and new costs are kept as two columns of the same rows, so both states share every shuffle.
    """
    old, new = col("old"), col("new")
    is_unchanged = old.eqNullSafe(new)

    def build_posting(version, old_cost, new_cost):
        keys = [version[name].alias(name) for name in FACT_KEY]
        return struct(*keys, old_cost.alias("old_cost"), new_cost.alias("new_cost"))

    def detect_anomaly(amount_column):
        amount = col(amount_column)
        previous = _previous_day_value(amount_column)
        anomaly = struct(amount.alias("amount"), previous.alias("previous"))
        return when(_is_anomaly(amount, previous, threshold_pct), anomaly)

    postings = array(
        build_posting(new, when(is_unchanged, old.cost_usd), new.cost_usd),
        when(~is_unchanged, build_posting(old, old.cost_usd, lit(None).cast("double"))),
    )
    status = (
        when(old.isNull() & new.isNotNull(), "raised")
        .when(old.isNotNull() & new.isNull(), "withdrawn")
        .when(old.amount * new.previous != new.amount * old.previous, "revised")
    )
    return (
        compare_event_versions(events, delivery)
        .select(inline(postings))
        .dropna(subset=FACT_KEY)
        .groupBy(FACT_KEY)
        .agg(total("old_cost").alias("old_total"), total("new_cost").alias("new_total"))
        .select(
            *FACT_KEY,
            detect_anomaly("old_total").alias("old"),
            detect_anomaly("new_total").alias("new"),
        )
        .select(
            *FACT_KEY,
            status.alias("status"),
            percent_change(old.amount, old.previous).alias("old_change_pct"),
            percent_change(new.amount, new.previous).alias("new_change_pct"),
        )
        .filter(col("status").isNotNull())
    )


def spike_breakdown(facts: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Break down by service the days when an account's cost was at least ``factor`` times the previous day's."""
    amount = col("total_cost_usd")
    day_offset = col("days_later")
    account_day_window = Window.partitionBy(ACCOUNT_DAY_KEY)
    account_total = col("account_total")
    account_previous = col("account_previous")
    change = amount - col("previous_cost_usd")
    return (
        # Emit each fact twice: as the cost on its own day and as the previous cost on the next day.
        facts.dropna(subset=ACCOUNT_DAY_KEY)
        .withColumn("days_later", explode(lit([0, 1])))
        .withColumn("usage_date", date_add("usage_date", day_offset))
        # The aggregation and the window share one shuffle. Each account-day has at most two rows per service.
        .repartition(*ACCOUNT_DAY_KEY)
        .groupBy(*ACCOUNT_DAY_KEY, "service_name")
        .agg(
            sum_or_zero(when(day_offset == 0, amount)).alias("total_cost_usd"),
            sum_or_zero(when(day_offset == 1, amount)).alias("previous_cost_usd"),
        )
        .withColumn("account_total", F.sum(amount).over(account_day_window))
        .withColumn(
            "account_previous", F.sum("previous_cost_usd").over(account_day_window)
        )
        .filter(
            (account_previous > 0)
            & (account_total >= multiply_exact(account_previous, factor))
        )
        .withColumns(
            {
                "change_usd": change,
                "change_share": safe_divide(change, account_total - account_previous),
            }
        )
        .drop("account_total", "account_previous")
    )
