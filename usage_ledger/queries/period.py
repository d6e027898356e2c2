"""Default billing period dates for the queries."""

from datetime import date

RUN_DATE = date(2024, 3, 31)
LATE_RUN_DATE = date(2024, 4, 2)
AUDIT_CUTOFFS = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1))
CATALOG_REGISTERED_ON = date(2024, 3, 1)
CATALOG_RANGE = (date(2024, 2, 23), date(2024, 3, 7))
FORECAST_WEEK = (date(2024, 3, 24), date(2024, 3, 30))
LIVE_START_DATE = date(2024, 3, 25)
