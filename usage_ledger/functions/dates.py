"""Strict date parsing and date arithmetic, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_micros,
    when,
)

# A usage date; None represents events with a null date.
Day = date | None

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


class DayRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_DATE}T{_ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )


def start_of_hour(utc_time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return utc_time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(utc_time)
    )


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to whole seconds since the Unix epoch."""
    return (utc_time - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def usage_month() -> Column:
    """Truncate ``usage_date`` to the first day of the month."""
    return trunc("usage_date", "month").alias("usage_month")


def is_in_days(days: Collection[Day], column: str = "usage_date") -> Column:
    """Return a predicate matching rows whose ``column`` is in ``days``, where None matches null dates."""
    date_literals = ", ".join(
        f"DATE'{day.isoformat()}'" for day in days if day is not None
    )
    predicate = expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
    return predicate | col(column).isNull() if None in days else predicate


def get_lookback_days(end_date: date, num_days: int) -> set[date]:
    """Return ``end_date`` and the ``num_days`` days before it."""
    return {end_date - timedelta(days=offset) for offset in range(num_days + 1)}


def find_date_gaps(days: Collection[Day], before: date) -> list[DayRange]:
    """Return the gaps of any length between ``days``, limited to dates earlier than ``before``."""
    sorted_dates = sorted({min(day, before) for day in days if day is not None})
    one_day = timedelta(days=1)
    return [
        DayRange(left + one_day, right - one_day)
        for left, right in pairwise(sorted_dates)
        if right - left > one_day
    ]


def sort_days(days: Collection[Day]) -> list[Day]:
    """Sort days in ascending order, with None first."""
    return sorted(days, key=lambda day: (day is not None, day))
