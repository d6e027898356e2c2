"""A per-account model of expected daily cost: a recent level multiplied by a weekend factor.

Both are based on medians, so they are robust to past spikes and outages, and the level tracks growth faster
than the all-time mean. Each account has one row per day, so group size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    median,
    row_number,
    try_divide,
    weekday,
    when,
)

from usage_ledger.functions.money import safe_divide, total
from usage_ledger.operators.anomalies import SPIKE_FACTOR
from usage_ledger.operators.baselines import known_totals
from usage_ledger.schemas import ACCOUNT_DAY

# The level averages the medians over two lookback windows of billed days: one responsive, one stable.
LEVEL_WINDOW_DAYS = (7, 14)
# Shrink the weekend factor toward 1, as if this many additional weekend days had shown no effect.
WEEKEND_PRIOR_DAYS = 3
WEEKEND_FACTOR_RANGE = (0.05, 20.0)


def _is_weekend() -> Column:
    return weekday("usage_date") >= 5


def _seasonal_factor() -> Column:
    return when(_is_weekend(), col("weekend_factor")).otherwise(1.0)


def fit_expected_cost(totals: DataFrame) -> DataFrame:
    """Fit ``weekday_level`` and ``weekend_factor`` for each account, and compute its overall ``mean_cost_usd``."""
    amount = col("total_cost_usd").cast("double")
    account_window = Window.partitionBy("account_id")
    recency_window = account_window.orderBy(desc("usage_date"))

    weekend_cost = median(when(_is_weekend(), amount)).over(account_window)
    weekday_cost = median(when(~_is_weekend(), amount)).over(account_window)
    min_factor, max_factor = map(lit, WEEKEND_FACTOR_RANGE)
    observed_factor = least(
        greatest(
            coalesce(try_divide(weekend_cost, weekday_cost), lit(1.0)), min_factor
        ),
        max_factor,
    )
    observed_weight = 1 - WEEKEND_PRIOR_DAYS / (
        count_if(_is_weekend()).over(account_window) + WEEKEND_PRIOR_DAYS
    )

    levels = [
        median(when(col("recency") <= days, amount / _seasonal_factor()))
        for days in LEVEL_WINDOW_DAYS
    ]
    return (
        known_totals(totals)
        .withColumns(
            {
                "weekend_factor": 1 + (observed_factor - 1) * observed_weight,
                "recency": row_number().over(recency_window),
            }
        )
        .groupBy("account_id")
        .agg(
            (sum(levels) / len(levels)).alias("weekday_level"),
            F.max("weekend_factor").alias("weekend_factor"),
            safe_divide(total("total_cost_usd"), count("*")).alias("mean_cost_usd"),
        )
    )


def score_expected_cost(
    totals: DataFrame, model: DataFrame, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Compare daily totals with their expected cost and flag anomalies. Accounts not in the model are dropped."""
    expected_cost = col("weekday_level") * _seasonal_factor()
    return (
        known_totals(totals)
        .join(model, "account_id")
        .select(
            *ACCOUNT_DAY.names,
            "mean_cost_usd",
            expected_cost.alias("expected_cost_usd"),
            (col("total_cost_usd").cast("double") > factor * expected_cost).alias(
                "anomaly_detected"
            ),
        )
    )
