import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit, randn

from tests.helpers import (
    to_multiset,
    connect_duckdb,
    day,
    events,
    get_data_file_mtimes,
    make_df,
    collect_multiset,
)
from usage_ledger.errors import SchemaMismatchError, DataValidationError
from usage_ledger.operators import anomalies, audit, forecast, request_log
from usage_ledger.operators.dimensions import join_accounts
from usage_ledger.operators.quantiles import PERCENTILES, estimate_quantiles_by_group
from usage_ledger.plans import dimensions
from usage_ledger.queries import explanations, explanations_sql
from usage_ledger.schemas import ACCOUNT, ACCOUNT_UPDATE, FACT, REGION, SERVICE
from usage_ledger.session import default_settings
from usage_ledger.sources.inputs import read_input


def make_daily_facts(spark, *amounts, start=day(1)):
    """Build a fact DataFrame for one account, with one row per amount on consecutive days."""
    rows = [
        ("a", "s", start + timedelta(days=offset), Decimal(str(amount)))
        for offset, amount in enumerate(amounts)
    ]
    return make_df(spark, FACT, rows)


def test_anomaly_thresholds_are_exact_and_configurable(spark):
    facts_df = make_daily_facts(spark, "0.20", "0.30", "0.44", "0.22")
    anomalies_df = anomalies.detect_percent_anomalies(facts_df)
    assert collect_multiset(anomalies_df, "usage_date", "direction") == to_multiset(
        [(day(2), "increase"), (day(4), "decrease")]
    )
    assert anomalies.detect_percent_anomalies(facts_df, threshold_pct=46.5).count() == 3


def test_event_versions_are_numbered_across_partitions(spark):
    costs = random.Random(0).sample(range(1, 501), 500)
    rows = [
        ("only repeated", 1, "a", "s", 1.0, 2),
        *[("hot", 1, "a", "s", float(cost), 2) for cost in costs],
    ]
    raw_df = events(spark, *rows, *rows)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history = collect_multiset(
            audit.version_history(raw_df),
            "version_no",
            "cost_usd",
            "cost_change_usd",
            "is_current",
        )
    assert history == to_multiset(
        [(version_no, version_no, 1, version_no == 500) for version_no in range(1, 501)]
    )


@pytest.mark.parametrize("block_lines", [1, 7, 50])
def test_finds_unanswered_retrievals_across_blocks(spark, awkward_tables, block_lines):
    unanswered_df = request_log.find_unanswered_retrievals(
        read_input(spark, awkward_tables, "request_log"), block_lines
    )
    assert collect_multiset(unanswered_df) == to_multiset(
        connect_duckdb(awkward_tables)
        .sql(explanations_sql.FIND_UNANSWERED_REQUESTS)
        .fetchall()
    )


def test_computes_phase_latencies_across_blocks(spark, awkward_tables):
    latencies_df = request_log.compute_phase_latencies(
        read_input(spark, awkward_tables, "request_log"), block_lines=7
    )
    assert collect_multiset(latencies_df) == to_multiset(
        connect_duckdb(awkward_tables)
        .sql(explanations_sql.MEASURE_REQUEST_PHASES)
        .fetchall()
    )


def assert_quantiles_within_tolerance(estimates_df, grouped_values):
    values_by_group = defaultdict(list)
    for group, value in grouped_values:
        values_by_group[group].append(value)
    estimates_by_group = {group: stats for group, *stats in estimates_df.collect()}
    assert estimates_by_group and estimates_by_group.keys() == values_by_group.keys()
    for group, (count, *quantiles) in estimates_by_group.items():
        values = np.array(values_by_group[group])
        assert count == len(values) and quantiles == sorted(quantiles)
        for percentile, estimate in zip(PERCENTILES, quantiles):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= percentile / 100
                <= (values <= estimate).mean() + 0.002
            )


def test_quantile_sketches_stay_accurate_when_many_are_merged(spark):
    values_df = spark.range(0, 200_000, 1, 16).select(
        lit("all").alias("group"), exp(randn(0)).alias("value")
    )
    assert_quantiles_within_tolerance(
        estimate_quantiles_by_group(values_df, col("group"), col("value"), "x"),
        values_df.collect(),
    )


def test_latency_quantiles_are_within_rank_tolerance(spark, tables):
    latencies = connect_duckdb(tables).sql(
        f"""SELECT logged_at::DATE, latency_seconds FROM ({explanations_sql.PARSE_REQUEST_LOG})
        WHERE event_type = 'generation' AND latency_seconds IS NOT NULL"""
    )
    assert_quantiles_within_tolerance(
        explanations.estimate_latency_quantiles(spark, tables), latencies.fetchall()
    )


def test_cost_model_fits_level_shift_and_weekly_seasonality_but_ignores_spike(spark):
    monday = date(2025, 1, 6)
    history = [
        *[100, 100, 100, 100, 100, 50, 50] * 6,
        *[200, 200, 200, 200, 200, 100, 100] * 2,
    ]
    history[-4] = 5000
    model = forecast.fit_expected_cost(make_daily_facts(spark, *history, start=monday))
    next_week_df = make_daily_facts(
        spark, 200, 400, 200, 200, 200, 200, 100, start=monday + timedelta(weeks=8)
    )
    scored_rows = (
        forecast.score_expected_cost(next_week_df, model)
        .orderBy("usage_date")
        .collect()
    )
    assert [row.expected_cost_usd for row in scored_rows] == pytest.approx(
        [200] * 5 + [100] * 2, rel=0.2
    )
    assert [row.anomaly_detected for row in scored_rows] == [
        False,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_ignores_late_arriving_stale_account_update(spark, lake):
    dimensions.load_accounts(
        lake, make_df(spark, ACCOUNT, [("a", "Ops", "kim", "north")])
    )
    for org, hour, action in [
        (None, 12, "updated"),
        ("Sales", 11, "unchanged"),
        (None, 12, "unchanged"),
    ]:
        update_df = make_df(
            spark,
            ACCOUNT_UPDATE,
            [("a", org, "kim", "north", datetime(2025, 1, 1, hour), 24 - hour)],
        )
        assert collect_multiset(
            dimensions.update_accounts(lake, update_df), "org", "action"
        ) == to_multiset([(None, action)])


def test_rejects_dimension_with_duplicate_keys(spark, lake):
    accounts_df = make_df(
        spark, ACCOUNT, [("a", "Ops", None, None), ("a", "Sales", None, None)]
    )
    with pytest.raises(DataValidationError):
        dimensions.enrich(
            make_daily_facts(spark, 1),
            accounts_df,
            make_df(spark, SERVICE, []),
            make_df(spark, REGION, []),
        )
    with pytest.raises(DataValidationError):
        dimensions.load_lookup(
            lake.regions,
            make_df(spark, REGION, [("north", "Arctic"), ("north", None)]),
            REGION,
        )
    dimensions.load_accounts(lake, accounts_df)
    with pytest.raises(DataValidationError):
        dimensions.update_accounts(lake, make_df(spark, ACCOUNT_UPDATE, []))


def test_account_schema_evolution_allows_new_columns_and_rejects_type_changes(
    spark, lake
):
    def make_update_df(*column_exprs):
        metadata_sql = "TIMESTAMP_NTZ'2025-01-01' AS changed_at, 1 AS update_id"
        return spark.sql(f"SELECT {', '.join(column_exprs)}, {metadata_sql}")

    dimensions.load_accounts(
        lake,
        make_df(
            spark, ACCOUNT, [("a", "Ops", "kim", "north"), ("b", "Ops", None, None)]
        ),
    )
    for _ in range(2):
        accounts_df = dimensions.update_accounts(
            lake,
            make_update_df("'a' AS account_id", "'Sales' AS org", "7 AS cost_center"),
        )
        joined_df = join_accounts(
            spark.sql("SELECT explode(array('a', 'b')) AS account_id"), accounts_df
        )
        assert collect_multiset(joined_df) == to_multiset(
            [("a", "Sales", "kim", "north", 7), ("b", "Ops", None, None, None)]
        )

    mtimes_before = get_data_file_mtimes(lake.accounts.path)
    for columns_sql in (
        "'Ops' AS org",
        "'a' AS account_id, 'x' AS cost_center",
        "'a' AS account_id, 1 AS cost_usd",
    ):
        with pytest.raises(SchemaMismatchError):
            dimensions.update_accounts(lake, make_update_df(columns_sql))
    assert get_data_file_mtimes(lake.accounts.path) == mtimes_before
