"""Approximate median and tail quantiles per group, using mergeable sketches to avoid a sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, percentile_approx

PERCENTILES = (50, 95, 99)
# Maximum rank error as a fraction of the group size. Each estimate is an actual input value.
RANK_ERROR = 0.0002


def estimate_quantiles_by_group(
    df: DataFrame, group_col: Column, value_col: Column, unit: str
) -> DataFrame:
    """Return the exact ``value_count`` and estimates such as ``p95_<unit>`` for each group with non-null values."""
    estimates = percentile_approx(
        value_col, [p / 100 for p in PERCENTILES], round(1 / RANK_ERROR)
    )
    return (
        df.filter(value_col.isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("value_count"),
            *[estimates[i].alias(f"p{p}_{unit}") for i, p in enumerate(PERCENTILES)],
        )
    )
