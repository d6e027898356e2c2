"""Tests for the physical plan properties that let queries scale to large and skewed input."""

import re

import pytest

from usage_ledger import queries
from usage_ledger.operators import quality
from usage_ledger.plans import stages
from usage_ledger.queries import billing
from usage_ledger.sources.tables import Table
from usage_ledger.workspace import materialize


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    def explain(query_name):
        queries.get_queries_by_name()[query_name](spark, awkward_tables).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_null_event_id_filter_is_pushed_down(
    spark, lake, awkward_tables, monkeypatch, capsys
):
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: df.explain("formatted") or original_replace(table, df),
    )
    stages.normalize(lake, billing.read_raw_events(spark, awkward_tables))
    assert "PushedFilters: [IsNull(event_id)]" in capsys.readouterr().out


def test_blocking_events_shuffles_by_event_id_once(
    spark, awkward_tables, monkeypatch, capsys
):
    monkeypatch.setattr(
        quality, "materialize", lambda df, label: df.explain() or materialize(df, label)
    )
    quality.blocking_events(billing.read_raw_events(spark, awkward_tables)).explain()
    assert capsys.readouterr().out.count("hashpartitioning(event_id") == 1
