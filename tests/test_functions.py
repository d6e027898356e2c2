import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import make_df
from usage_ledger.errors import SchemaMismatchError
from usage_ledger.functions import dates, money
from usage_ledger.functions.embeddings import is_valid_embedding
from usage_ledger.functions.json_fields import parse_json_objects
from usage_ledger.schemas import (
    COST_PAYLOAD,
    DOUBLE,
    EMBEDDING,
    EVENT,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    conform,
    record,
)


def evaluate(spark, column_func, data_type, values):
    df = make_df(spark, record(value=data_type), [(value,) for value in values])
    return [result for (result,) in df.select(column_func(col("value"))).collect()]


def test_round_to_cents_rounds_decimal_repr_half_away_from_zero(spark):
    costs = [
        1.005,
        -1.005,
        2.675,
        0.004999,
        1e15 + 0.125,
        1e20,
        *(np.arange(-3000, 3000) / 1000).tolist(),
    ]
    expected = [
        float(Decimal(repr(cost)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for cost in costs
    ]
    assert evaluate(spark, money.round_to_cents, DOUBLE, costs) == expected


def test_round_to_cents_nulls_non_finite_values_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark,
        money.round_to_cents,
        DOUBLE,
        [math.nan, math.inf, -math.inf, None, -0.0, -0.001],
    )
    assert list(map(str, rounded)) == ["None"] * 4 + ["0.0"] * 2


def test_total_preserves_cent_precision_with_large_amounts(spark):
    assert evaluate(spark, money.total, DOUBLE, [1e20, 0.01, 0.1, 0.2, -1e20]) == [
        Decimal("0.31")
    ]


def test_total_is_exact_across_magnitudes(spark):
    costs = [
        float(f"{sign}{'7' * digits}.{digits * 5:02}")
        for sign in "+-+"
        for digits in range(1, 16)
    ]
    assert evaluate(spark, money.total, DOUBLE, costs) == [
        sum(Decimal(repr(cost)) for cost in costs)
    ]


def test_rounded_quotient_avoids_double_rounding(spark):
    def divide_and_round(amount):
        return money.rounded_quotient(amount, lit(10_000_000), places=0)

    assert evaluate(
        spark, divide_and_round, MONEY, [Decimal("4999999.99"), Decimal("5000000.00")]
    ) == [0, 1]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        " 2024-02-29",
        "2024",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(spark, dates.parse_date, STRING, date_strings)
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_start_of_hour_ignores_dst_transitions(spark):
    assert evaluate(
        spark, dates.start_of_hour, TIMESTAMP_NTZ, [datetime(2024, 3, 10, 2, 30)]
    ) == [datetime(2024, 3, 10, 2)]


def test_is_valid_embedding_requires_expected_dimension_and_finite_values(spark):
    embeddings = [
        [1, 2],
        [0, 0],
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    assert (
        evaluate(
            spark, lambda value: is_valid_embedding(value, 2), EMBEDDING, embeddings
        )
        == [True] * 2 + [False] * 8
    )


def test_parse_json_objects_enforces_schema_types(spark):
    # Synthetic payloads, most of them intentionally invalid.
    expected = {
        ' {"cost": 18.5, "service": "E\\u00432 ", "account_id": ""} ': (
            "",
            "EC2 ",
            18.5,
            False,
        ),
        '{"account_id": 7, "service": ["S3"], "cost": "5.2"}': (
            None,
            None,
            None,
            False,
        ),
        '{"Cost": 1, "tags": {"cost": 2}, "service": true}': (None, None, None, False),
        '{"cost": 1, "cost": 2e1}': (None, None, 20.0, False),
        "{}": (None, None, None, False),
    }
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1},{}',
        '{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
    ]
    expected |= dict.fromkeys(malformed, (None, None, None, True))
    payloads_df = make_df(spark, record(payload=STRING), [(text,) for text in expected])
    assert {
        row[0]: row[1:]
        for row in parse_json_objects(payloads_df, "payload", COST_PAYLOAD).collect()
    } == expected


def test_conform_widens_numeric_types_and_drops_extra_columns(spark):
    conformed_df = conform(
        spark.sql("SELECT 'x' AS extra, 2 AS cost, 1 AS line_no"),
        record(line_no=LONG, cost=DOUBLE),
    )
    assert conformed_df.dtypes == [("line_no", "bigint"), ("cost", "double")]


def test_conform_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SchemaMismatchError,
        match="usage_date is missing.*cost_usd is string, not double",
    ):
        conform(spark.sql("SELECT 'e1' AS event_id, '1.5' AS cost_usd"), EVENT)
