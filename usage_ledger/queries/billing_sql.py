"""Shared DuckDB SQL fragments for each billing grain. Amounts are integer ``cents``."""

ALL_EVENTS = "(FROM billing_events UNION ALL FROM late_events)"
EVENT_COLUMNS = "event_id, usage_date, account_id, service_name, cents / 100 AS cost_usd, ingestion_date"
VERSION_ORDER = ["ingestion_date", "cents", "usage_date", "account_id", "service_name"]
NEWEST_FIRST = ", ".join(f"{column} DESC NULLS LAST" for column in VERSION_ORDER)
OLDEST_FIRST = ", ".join(f"{column} NULLS FIRST" for column in VERSION_ORDER)


def cents(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN ({amount}::VARCHAR::DECIMAL(34, 2) * 100)::HUGEINT END"


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def rounded_events_sql(source: str = "billing_events") -> str:
    return f"""(SELECT event_id, usage_date, account_id, service_name, {cents("cost_usd")} AS cents, ingestion_date
        FROM {source})"""


def latest_events_sql(source: str = "billing_events") -> str:
    return f"""(FROM {rounded_events_sql(source)} WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {NEWEST_FIRST}) = 1)"""


def facts(source: str = "billing_events") -> str:
    return f"(SELECT account_id, service_name, usage_date, sum(cents) AS cents FROM {latest_events_sql(source)} GROUP BY ALL)"


def account_day_totals_sql(source: str = "billing_events") -> str:
    return f"(SELECT account_id, usage_date, sum(cents) AS cents FROM {latest_events_sql(source)} GROUP BY ALL)"


def drop_nulls_sql(relation: str) -> str:
    return f"(FROM {relation} WHERE COLUMNS(*) IS NOT NULL)"


def valid_days_sql(source: str = "billing_events", run_date: str = "2024-03-31") -> str:
    return f"""(SELECT usage_date FROM {account_day_totals_sql(source)} WHERE usage_date < DATE '{run_date}'
        GROUP BY ALL HAVING count(*) FILTER (account_id IS NULL OR cents < 0) = 0)"""


def published(source: str = "billing_events", run_date: str = "2024-03-31") -> str:
    return f"(FROM {account_day_totals_sql(source)} WHERE usage_date IN {valid_days_sql(source, run_date)})"


def changes(facts_relation: str) -> str:
    """Return SQL joining facts without nulls to the prior day's total (``previous``), where that total is positive."""
    return f"""(WITH known AS {drop_nulls_sql(facts_relation)}
        SELECT today.*, before.cents AS previous, 100 * (today.cents - before.cents) / before.cents AS pct
        FROM known AS today JOIN known AS before
          ON (before.account_id, before.service_name) = (today.account_id, today.service_name)
         AND before.usage_date + 1 = today.usage_date
        WHERE before.cents > 0)"""


def anomalies(facts_relation: str) -> str:
    return (
        f"(FROM {changes(facts_relation)} WHERE 2 * abs(cents - previous) >= previous)"
    )


def json_object(expr: str) -> str:
    """Return SQL that parses ``expr`` as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def json_text(path: str) -> str:
    """Return SQL that extracts the string at ``path`` from the JSON column ``body``."""
    return f"(CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN body ->> '$.{path}' END)"


def json_number(path: str) -> str:
    """Return SQL that extracts the number at ``path`` from the JSON column ``body``."""
    return f"""(CASE WHEN json_type(body, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.{path}' AS DOUBLE) END)"""
