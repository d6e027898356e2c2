"""Edge-case tests for the built-in queries, using small inputs and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import to_multiset, day
from usage_ledger.explain.providers import DEFAULT_ANSWER, KEYWORD_ANSWERS
from usage_ledger.queries import (
    attribution,
    controls,
    corrections,
    explanations,
    retrieval,
)


def make_event(event_id, usage_day, cost, ingestion_day=None, account="a", service="s"):
    """Build a billing event row. Day 1 is 2025-01-01, and ingestion defaults to the day after usage."""

    def to_date(day_number):
        return None if day_number is None else day(1) + timedelta(days=day_number - 1)

    return (
        event_id,
        to_date(usage_day),
        account,
        service,
        cost,
        to_date(ingestion_day or (usage_day or 0) + 1),
    )


def vector(*leading_values):
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


def chunk(chunk_id, text, embedding=None, account=None, service=None):
    return chunk_id, account, service, None, None, text, embedding


def make_cost_message(offset, payload, sent_at=datetime(2024, 3, 26)):
    return "cost-events", 0, offset, sent_at, sent_at, payload


def make_log_line(line_number, event_type, data, file="one", at="2024-04-01T10:00:00"):
    return (
        file,
        line_number,
        f'{{"timestamp": "{at}", "event_type": "{event_type}", "data": {data}}}',
    )


def test_restatements_start_two_days_after_usage_and_track_date_changes(run_query):
    rows = [
        *[
            make_event("timely", 1, 10.0),
            make_event("late", 1, 5.0, 3),
            make_event("late", 2, 5.0, 6),
        ],
        *[make_event("charge", 1, 7.0, 4), make_event("credit", 1, -7.0, 4)],
    ]
    assert run_query(controls.report_restatements, billing_events=rows) == to_multiset(
        [
            ("a", day(1), day(3), 10, 15, 5),
            ("a", day(1), day(6), 15, 10, -5),
            ("a", day(2), day(6), 0, 5, 5),
        ]
    )


def test_cutoff_date_is_inclusive(run_query):
    usage_date = date(2023, 12, 31)
    december = date(2023, 12, 1)
    versions = [
        (1.0, date(2024, 1, 1)),
        (2.0, date(2024, 2, 2)),
        (4.0, date(2024, 3, 2)),
        (8.0, None),
    ]
    rows = [
        ("e", usage_date, None, "s", cost, ingestion_date)
        for cost, ingestion_date in versions
    ]
    assert run_query(controls.costs_as_known_on, billing_events=rows) == to_multiset(
        (date(2024, month, 1), None, december, 1, cost)
        for month, cost in [(1, 1), (2, 1), (3, 2)]
    )


def test_arrival_lag_uses_usage_date_of_latest_version(run_query):
    rows = [
        make_event("moved", 1, 1.0),
        make_event("moved", 3, 1.0, 8),
        make_event("plain", 1, 1.0),
        make_event("undated", None, 1.0),
    ]
    assert run_query(controls.profile_arrival_lag, billing_events=rows) == to_multiset(
        [(-1, 1, 0, 0), (1, 1, 1, 0.5), (5, 0, 1, 1)]
    )


def test_next_day_completeness_can_exceed_one(run_query):
    rows = [
        make_event("cut", 1, 30.0),
        make_event("cut", 1, 10.0, 3),
        make_event("late", 1, 10.0, 3),
    ]
    rows += [make_event("moved", 5, 4.0), make_event("moved", 6, 4.0, 8)]
    assert run_query(
        controls.measure_next_day_completeness, billing_events=rows
    ) == to_multiset(
        [
            (day(1), 1, 30, 2, 20, 1.5),
            (day(5), 1, 4, 0, 0, None),
            (day(6), 0, 0, 1, 4, 0),
        ]
    )


def test_only_days_missing_for_all_accounts_count_as_outage(run_query):
    rows = [make_event("1", 1, 1.0), make_event("2", 2, None), make_event("3", 6, 0.0)]
    rows += [
        make_event("4", 4, 1.0, account="b"),
        make_event("5", 5, 1.0, account=None),
    ]
    assert run_query(controls.find_account_gaps, billing_events=rows) == to_multiset(
        [("a", day(3), day(5), 3, 2)]
    )


def test_affected_days_ignore_duplicate_and_stale_versions(run_query):
    existing_events = [
        make_event("moves", 1, 3.0),
        make_event("grows", 2, 5.0),
        make_event("same", 3, 1.0),
        make_event("newer", 4, 1.0, 9),
    ]
    late_events = [
        make_event("moves", None, 3.0, 9),
        make_event("grows", 2, 5.5, 9),
        make_event("same", 3, 1.004),
        make_event("newer", 5, 2.0, 8),
    ]
    assert run_query(
        corrections.find_affected_days,
        billing_events=existing_events,
        late_events=late_events,
    ) == to_multiset(
        [(day(1), 1, 0, -3, True), (None, 0, 1, 3, False), (day(2), 1, 1, 0.5, False)]
    )


def test_credit_is_blocking_only_if_daily_total_is_negative(run_query):
    blocking_events = {
        make_event("overdraws", 1, -5.01): "negative_total",
        make_event("nowhere", None, -1.0, account=None): "no_usage_date",
        make_event("nobody", 3, 1.0, account=None): "no_account_id",
        make_event(None, 3, 1.0): "no_event_id",
    }
    valid_events = [
        make_event("1", 1, 5.0),
        make_event("2", 2, 5.0),
        make_event("cancels", 2, -5.0),
    ]
    valid_events += [make_event("3", 4, -9.0), make_event("3", 4, 1.0, 9)]
    actual = run_query(
        controls.report_blocking_events,
        billing_events=[*blocking_events, *valid_events, make_event(None, 3, 1.0)],
    )
    assert actual == to_multiset(
        [
            *((*row, reason) for row, reason in blocking_events.items()),
            (*make_event(None, 3, 1.0), "no_event_id"),
        ]
    )


def test_dimension_keys_require_exact_match_on_latest_version(run_query):
    rows = [
        make_event("1", 1, 2.0, account="A"),
        make_event("2", 1, None, service=None),
        make_event("3", 1, 9.0, account="old"),
    ]
    actual = run_query(
        attribution.check_dimension_keys,
        billing_events=[*rows, make_event("3", 1, 1.0, 9, account="A")],
        dim_account=[("a",), ("old",)],
        dim_service=[("s",)],
    )
    assert actual == to_multiset(
        [
            ("account", "A", "missing", 2, 3),
            ("account", "old", "unused", 0, 0),
            ("service", None, "null_key", 1, 0),
        ]
    )


def test_regional_shares_require_positive_total_and_keep_unmatched_keys(run_query):
    rows = [
        make_event("1", 1, 3.0),
        make_event("2", 31, 1.0, service="unknown"),
        make_event("3", 32, 0.0),
    ]
    actual = run_query(
        attribution.cost_by_region_and_pricing,
        billing_events=[
            *rows,
            make_event("4", 1, 2.0, account="b"),
            make_event("undated", None, 7.0),
        ],
        dim_account=[("a", None, None, "north"), ("b", None, None, "moon")],
        dim_service=[("s", "compute", "spot")],
        dim_region=[("north", "Arctic")],
    )
    assert actual == to_multiset(
        [
            (day(1), "Arctic", "compute", "spot", 3, 0.75),
            (day(1), "Arctic", None, None, 1, 0.25),
            (day(1), None, "compute", "spot", 2, 1),
            (date(2025, 2, 1), "Arctic", "compute", "spot", 0, None),
        ]
    )


def test_top_accounts_break_ties_by_id_and_compute_share_over_all_accounts(run_query):
    rows = [
        make_event(account_id, 1, 1.0, account=account_id)
        for account_id in "abcdefghij"
    ]
    rows += [
        make_event("z", 1, 10.0, account="z"),
        make_event("nobody", 1, 99.0, account=None),
    ]
    tied_rows = [
        (day(1), "s", rank, account_id, 1, 0.05)
        for rank, account_id in enumerate("abcdefghi", 2)
    ]
    assert run_query(
        attribution.top_accounts_per_service, billing_events=rows
    ) == to_multiset([(day(1), "s", 1, "z", 10, 0.5), *tied_rows])


def test_prompt_includes_top_three_chunks_verbatim(run_query):
    chunks = [
        chunk(4, "tied, later", vector(1, 1)),
        chunk(3, " %s {x} $1", vector(2, 2)),
        chunk(9, "best", vector(5)),
    ]
    chunks += [chunk(1, "opposite", vector(-1)), chunk(0, "too short", [1.0])]
    questions = [
        (1, datetime(2024, 4, 1), "Why 100%? ", vector(1)),
        (2, datetime(2024, 4, 1), "no vector", None),
    ]
    prompt = (
        "You are a cloud cost analyst.\n\nUser question:\nWhy 100%? \n\n"
        "Relevant historical anomaly:\nbest\n %s {x} $1\ntied, later\n\nBased on this context, clearly explain:\n"
        "1) Why the cost likely increased\n2) What technical drivers may have caused it\n"
        "3) What a finance team should investigate"
    )
    assert run_query(
        explanations.build_prompts, anomaly_chunks=chunks, cost_questions=questions
    ) == to_multiset([(1, 3, prompt)])


def test_ownership_change_is_effective_from_start_of_day(run_query):
    updates = [
        ("a", "Lost", None, None, datetime(2025, 1, 2, 23), 1),
        ("a", "Sales", None, None, datetime(2025, 1, 2, 23), 2),
        ("a", "Sales", None, "only the region", datetime(2025, 1, 3), 3),
        ("a", None, None, None, datetime(2025, 1, 4), 4),
        ("new", None, None, None, datetime(2025, 1, 4), 5),
    ]
    actual = run_query(
        attribution.cost_by_ownership_period,
        dim_account=[("a", "Ops", "kim")],
        account_updates=updates * 2,
        billing_events=[
            make_event("1", 1, 1.0),
            make_event("2", 2, 2.0),
            make_event("3", 1, 8.0, account="unlisted"),
        ],
        late_events=[make_event("4", None, 9.0), make_event("5", 3, 4.0)],
    )
    assert actual == to_multiset(
        [
            ("a", 1, "Ops", "kim", None, day(1), 1),
            ("a", 2, "Sales", None, day(2), day(3), 6),
            ("a", 3, None, None, day(4), None, 0),
            ("new", 1, None, None, None, None, 0),
            ("unlisted", 1, None, None, None, None, 8),
        ]
    )


def test_embedder_relevance_is_based_on_service_named_in_question(run_query):
    chunks = [
        chunk(1, "x", [1.0, 0.0], service="S3"),
        chunk(2, "why ec2", [1.0, 1.0], service="EC2"),
    ]
    chunks += [
        chunk(3, "ec2", [1.0], service="Ec2"),
        chunk(4, "y", [0.0, 1.0], service=""),
    ]
    questions = [
        (1, datetime(2024, 4, 1), "Why eC2?", [1.0, 0.0]),
        (2, datetime(2024, 4, 1), "", vector(1)),
    ]
    assert run_query(
        retrieval.compare_embedders, anomaly_chunks=chunks, cost_questions=questions
    ) == to_multiset(
        [
            ("stored", 1, 2, [1, 2, 4], 2, 1 / 3, 0.5),
            ("stored", 2, 2, [], 0, None, None),
            ("tokens", 1, 256, [2, 3, 1], 2, 2 / 3, 1),
            ("tokens", 2, 256, [1, 2, 3], 0, None, None),
        ]
    )


def test_anomaly_explanations_use_only_chunks_from_same_account(run_query):
    costs = [("a", 1, 10.0), ("a", 2, 20.0), ("b", 1, 10.0), ("b", 2, 1.0)]
    rows = [
        (f"{account}{n}", date(2024, 3, n), account, "db", cost, date(2024, 3, 9))
        for account, n, cost in costs
    ]
    chunks = [
        chunk(7, "S3 backups", account="a"),
        chunk(8, "db increase", account="a"),
        chunk(9, "EC2", account="c"),
    ]
    actual = run_query(
        explanations.explain_detected_anomalies,
        billing_events=rows,
        anomaly_chunks=chunks,
    )
    assert {
        (account, chunk_ids, answer) for account, _, _, chunk_ids, _, answer in actual
    } == {
        ("a", (8, 7), KEYWORD_ANSWERS["S3"]),
        ("b", (), DEFAULT_ANSWER),
    }


def test_ranks_without_hits_and_questions_without_vectors_are_reported(run_query):
    asked_at = datetime(2024, 3, 10, 2, 30)
    questions = [
        (1, asked_at, "why", vector(1)),
        (2, asked_at, "why", vector(0, 1)),
        (3, asked_at, "why", None),
    ]
    chunks = [chunk(1, "", vector(3, 4)), chunk(2, "", vector(-1))]
    assert run_query(
        explanations.track_top_k_similarity,
        anomaly_chunks=chunks,
        cost_questions=questions,
    ) == to_multiset(
        (asked_at.date(), *row)
        for row in [
            (1, 3, 2, 0.7, 0.6, 0.8),
            (2, 3, 2, -0.5, -1, 0),
            (3, 3, 0, None, None, None),
        ]
    )


def test_model_failures_are_deduplicated_per_file_and_divided_by_total_attempts(
    run_query,
):
    timeout_payload = '{"detail": "timeout"}'
    lines = [
        make_log_line(1, "error", timeout_payload),
        make_log_line(2, "error", timeout_payload),
        make_log_line(3, "error", '{"detail": 7}'),
    ]
    lines += [
        make_log_line(1, "error", timeout_payload, "two", "2024-04-01T23:59:59"),
        make_log_line(4, "generation", timeout_payload),
    ]
    lines += [
        make_log_line(5, "Error", timeout_payload),
        make_log_line(6, "generation", "{}", at="2024-04-02T00:00:00"),
    ]
    first_seen = datetime(2024, 4, 1, 10)
    last_seen = datetime(2024, 4, 1, 23, 59, 59)
    assert run_query(
        explanations.report_model_failures, request_log=lines
    ) == to_multiset(
        [
            (first_seen.date(), "timeout", 2, 2, first_seen, last_seen, 0.5),
            (first_seen.date(), None, 1, 1, first_seen, first_seen, 0.25),
        ]
    )


def test_log_parsing_ignores_extra_fields_with_duplicate_keys(run_query):
    object_payloads = ['{"query":"q","x":1,"x":2}', '{"x":{"y":1,"y":2},"query":"q"}']
    non_object_payloads = ['[{"query":"q"}]', json.dumps('{"query":"q"}')]
    lines = [
        make_log_line(line_number, "a", data)
        for line_number, data in enumerate(object_payloads + non_object_payloads)
    ]
    actual = {
        row[1]: (row[2], row[5])
        for row in run_query(explanations.parse_request_log, request_log=lines)
    }
    assert actual == {0: (True, "q"), 1: (True, "q"), 2: (True, None), 3: (True, None)}
