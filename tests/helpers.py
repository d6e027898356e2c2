"""Helpers for building small test inputs and inspecting results."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np

from usage_ledger.schemas import EVENT
from usage_ledger.sources.inputs import INPUT_SCHEMAS
from usage_ledger.sources.tables import create_local_dataframe


def day(day_of_month):
    """Return the given day of January 2025 as a date, or None if the input is None."""
    return None if day_of_month is None else date(2025, 1, day_of_month)


def make_df(spark, schema, rows):
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def events(spark, *rows):
    """Build an events DataFrame from tuples in schema order, with both dates given as days of January 2025."""
    return make_df(
        spark,
        EVENT,
        [
            (event_id, day(usage_day), *other_fields, day(ingestion_day))
            for event_id, usage_day, *other_fields, ingestion_day in rows
        ],
    )


def _normalize_value(value):
    if isinstance(value, float | Decimal):
        return float(f"{value:.13g}") if math.isfinite(value) else str(value)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats and decimals to 13 significant digits."""
    return Counter(map(_normalize_value, rows))


def collect_multiset(df, *columns):
    return to_multiset((df.select(*columns) if columns else df).collect())


def get_data_file_mtimes(path):
    """Map each data file under ``path`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("part-*")}


def connect_duckdb(input_dir):
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def pairwise_cosine_similarity(left, right):
    """Return the pairwise cosine similarity matrix, rounded to six decimal places."""
    left = np.array(left, float)
    right = np.array(right, float)
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.round(left @ right.T / np.where(norm_products > 0, norm_products, 1), 6)
