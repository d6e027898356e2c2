"""Exact arithmetic on dollar amounts.

An event's cost is a double rounded to cents. All sums of costs are ``decimal(38, 2)``, so
totals and threshold checks don't depend on aggregation order.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, typeof, when
from pyspark.sql.types import DecimalType

from usage_ledger.schemas import MONEY

# Ten billion costs below this limit can be summed exactly without overflow.
MAX_COST = 1e26

# Below this dollar amount, the floating-point error from multiplying by 100 is well under half a cent.
_MAX_CENT_PRECISE_AMOUNT = 1e13


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def round_to_cents(amount: Column) -> Column:
    """Round to cents using the decimal representation (1.005 gives 1.01). NaN and infinities become null."""
    # Fast path: nearly all amounts are already whole cents and can skip the BigDecimal conversion.
    rounded = when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return when(F.abs(amount) < math.inf, rounded + 0.0)


def to_money(amount: Column | str) -> Column:
    """Cast an amount already rounded to cents to the ``MONEY`` decimal type."""
    return _to_column(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, replacing null with zero."""
    return coalesce(to_money(amount), lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate amounts already rounded to cents into an exact sum, or null if there are no values."""
    amount = _to_column(amount)
    # Spark casts double to decimal via a string. Converting via integer cents takes half the time.
    is_cent_precise = (typeof(amount) == "double") & (
        F.abs(amount) < _MAX_CENT_PRECISE_AMOUNT
    )
    return F.sum(
        when(
            is_cent_precise, multiply_exact(rint(amount * 100).cast("long"), 0.01)
        ).otherwise(to_money(amount))
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or zero if there are no values."""
    return money_or_zero(total(amount))


def multiply_exact(amount: Column, factor: float) -> Column:
    """Multiply an amount exactly by a factor with up to four decimal places."""
    return amount * lit(Decimal(str(factor)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two exact amounts, returning the nearest double, or null if the denominator is zero."""
    return try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def share_of_total(amount: Column, total_amount: Column) -> Column:
    """Return ``amount / total_amount``, or null if the total is not positive."""
    return when(total_amount > 0, safe_divide(amount, total_amount))


def percent_change(amount: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline`` to ``amount``, or null if the baseline is not positive."""
    return share_of_total((amount - baseline) * 100, baseline)


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """Compute a non-negative quotient, rounded half up from its exact value.

    Decimal division already rounds to six places, so double rounding would turn 0.4999996 into 1.
    Subtracting the remainder first makes the division exact.
    """
    scaled_numerator = numerator * (2 * 10**places) + denominator
    divisor = denominator * 2
    return (
        (scaled_numerator - scaled_numerator % divisor) / divisor / 10**places
    ).cast(DecimalType(38, places))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for downstream consumers."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
