import sys
import urllib.error
import uuid
from datetime import datetime

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.awkward_tables import write_tables
from tests.helpers import (
    to_multiset,
    connect_duckdb,
    get_data_file_mtimes,
    make_df,
    collect_multiset,
)
from usage_ledger.errors import ConfigurationError, ModelUnavailableError
from usage_ledger.explain.embedders import (
    ClientEmbedder,
    TokenHashEmbedder,
    get_configured_embedder,
)
from usage_ledger.explain.providers import (
    DEFAULT_ANSWER,
    KEYWORD_ANSWERS,
    ClientProvider,
    RuleBasedProvider,
)
from usage_ledger.explain.remote import CallPolicy, Endpoint
from usage_ledger.operators import request_log
from usage_ledger.plans import answering, evaluation, indexing
from usage_ledger.queries import explanations, retrieval, retrieval_sql, streams_sql
from usage_ledger.schemas import EMBEDDING, LONG, QUESTION, STRING, TEXT_LINE, record
from usage_ledger.session import default_settings
from usage_ledger.sources.text_files import read_numbered_lines
from usage_ledger.vectors.exact import Ranking

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_BACKOFF_POLICY = CallPolicy(tasks=2, attempts=2, first_pause_seconds=0)


def chunks(spark, texts):
    return make_df(spark, record(chunk_id=LONG, text=STRING), texts.items())


def questions(spark, *texts):
    return make_df(spark, record(question_id=LONG, query=STRING), enumerate(texts))


def make_http_error(status):
    return urllib.error.HTTPError("http://model.invalid", status, "refused", None, None)


def make_fake_endpoint(log_dir):
    """Return a fake model endpoint that records each embedded text as a file in ``log_dir``."""

    def send(url, body, headers, timeout):
        if "forbidden" in str(body):
            raise make_http_error(400)
        if "messages" in body:
            return {
                "choices": [
                    {
                        "message": {
                            "content": f"{body['model']} read {body['messages'][0]['content']}"
                        }
                    }
                ]
            }
        for text in body["input"]:
            (log_dir / f"sent-{uuid.uuid4().hex}").write_text(text)
        items = [
            {"index": index, "embedding": [len(text), 1]}
            for index, text in enumerate(body["input"])
        ]
        return {"data": items[::-1]}

    return Endpoint("http://model.invalid", "tiny", send=send)


def read_sent_texts(log_dir):
    return sorted(file.read_text() for file in log_dir.glob("sent-*"))


def test_keyword_rules_search_full_prompt_case_sensitively(spark):
    expected = {
        "S3 then EC2": KEYWORD_ANSWERS["EC2"],
        "DNS3": KEYWORD_ANSWERS["S3"],
        "ec2 s3": DEFAULT_ANSWER,
    }
    prompts_df = make_df(spark, record(prompt=STRING), [(text,) for text in expected])
    assert (
        dict(
            RuleBasedProvider().answer(prompts_df).select("prompt", "answer").collect()
        )
        == expected
    )


def test_unknown_provider_raises_before_reading_tables(spark):
    with default_settings(spark, {"spark.usage_ledger.provider": "psychic"}):
        with pytest.raises(ConfigurationError, match="psychic"):
            explanations.answer_questions(spark, "/no/such/folder")


def test_hosted_embedder_is_built_from_spark_conf(spark):
    prefix = "spark.usage_ledger.embedder"
    with default_settings(
        spark, {prefix: "hosted", f"{prefix}.model": "tiny", f"{prefix}.dimension": "2"}
    ):
        with pytest.raises(ConfigurationError, match="url"):
            get_configured_embedder(spark)
        with default_settings(
            spark, {f"{prefix}.url": "http://model.invalid", f"{prefix}.tasks": "99"}
        ):
            embedder = get_configured_embedder(spark)
    assert (embedder.name, embedder.dimension, embedder.policy.tasks) == ("tiny", 2, 99)


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([429, 503], True), ([500, 500, 500], False), ([400], False)],
)
def test_only_transient_errors_are_retried(statuses, succeeds):
    remaining = list(statuses)

    def call(request):
        if remaining:
            raise make_http_error(remaining.pop(0))
        return request

    ((result, error),) = CallPolicy(attempts=3, first_pause_seconds=0).call_each(
        call, ["done"]
    )
    assert (result, error is None) == ("done" if succeeds else None, succeeds)


def test_retry_limit_is_per_request_and_consecutive_failures_raise():
    calls = []
    policy = CallPolicy(threads=1, attempts=3, first_pause_seconds=0, outage_after=2)

    def call(request):
        calls.append(request)
        if request.islower():
            raise make_http_error(503)

    policy.call_each(call, "aUbUc")
    assert "".join(calls) == "aaaUbbbUccc"
    with pytest.raises(ModelUnavailableError, match="2 requests in a row"):
        policy.call_each(call, "ab")


def test_auth_error_raises_without_retrying_individual_texts():
    calls = []

    def call(texts):
        calls.append(texts)
        raise make_http_error(401)

    with pytest.raises(ModelUnavailableError, match="401"):
        NO_BACKOFF_POLICY.call_in_bundles(call, ["one", "two"], 64)
    assert calls == [["one", "two"]]


def test_embedding_dimension_mismatch_fails_job(spark, lake, tmp_path):
    embedder = ClientEmbedder(
        "tiny",
        64,
        make_fake_endpoint(tmp_path).embed,
        policy=CallPolicy(first_pause_seconds=600),
    )
    with pytest.raises(PythonException, match="vectors of 64 numbers"):
        indexing.index_texts(lake, chunks(spark, {1: "one"}), embedder)


def test_index_is_unchanged_after_model_outage_or_dimension_change(
    spark, lake, tmp_path
):
    def raise_connection_error(texts):
        raise ConnectionError("down on purpose")

    model_lake = lake.for_embedder("tiny")
    changed_df = chunks(spark, {1: "new"}).withColumn("service_name", lit("s"))
    working_embedder = ClientEmbedder("tiny", None, make_fake_endpoint(tmp_path).embed)
    wrong_dimension_embedder = ClientEmbedder(
        "tiny", None, lambda texts: [[1, 2, 3]] * len(texts)
    )
    index_df = indexing.index_texts(
        model_lake, chunks(spark, {1: "one"}), working_embedder
    )
    assert index_df.schema["unit_vector"].metadata == {
        "embedder": "tiny",
        "dimension": 2,
    }
    mtimes_before = get_data_file_mtimes(model_lake.index.path)
    failing_embedder = ClientEmbedder(
        "tiny", None, raise_connection_error, policy=NO_BACKOFF_POLICY
    )
    for job in (
        lambda: indexing.index_texts(model_lake, changed_df, failing_embedder),
        lambda: indexing.refresh_index(model_lake, changed_df, failing_embedder),
        lambda: indexing.refresh_index(
            model_lake, changed_df, wrong_dimension_embedder
        ),
        lambda: evaluation.compare_embedders(
            lake, questions(spark, "why"), changed_df, [failing_embedder]
        ),
    ):
        with pytest.raises(ModelUnavailableError):
            job()
        assert get_data_file_mtimes(model_lake.index.path) == mtimes_before


def test_hosted_queries_call_endpoint_and_record_errors(spark, tmp_path):
    question_rows = [
        (key, datetime(2025, 1, 1), text, [1.0, 0.0, 0.0])
        for key, text in [(1, "why"), (2, "forbidden")]
    ]
    chunk_rows = [
        (key, None, None, None, None, text, [1.0, key, 0.0])
        for key, text in [(1, "close"), (5, "far away")]
    ]
    data_dir = write_tables(
        tmp_path, cost_questions=question_rows, anomaly_chunks=chunk_rows
    )
    endpoint = make_fake_endpoint(tmp_path)
    expected_error = "HTTPError: HTTP Error 400: refused"

    embedded_df = retrieval.embed_with_hosted_model(
        spark, data_dir, ClientEmbedder("tiny", None, endpoint.embed)
    )
    assert collect_multiset(embedded_df) == to_multiset(
        [
            ("chunk", 1, "tiny", [5, 1], None),
            ("chunk", 5, "tiny", [8, 1], None),
            ("question", 1, "tiny", [3, 1], None),
            ("question", 2, "tiny", None, expected_error),
        ]
    )
    answers_df = explanations.answer_with_language_model(
        spark, data_dir, provider=ClientProvider("tiny", endpoint.generate)
    )
    answered_row, failed_row = sorted(answers_df.collect())
    assert (
        answered_row.answer.startswith("tiny read")
        and "close\nfar away" in answered_row.answer
    )
    assert failed_row == (2, "tiny", [1, 5], None, expected_error)


def test_question_embedding_error_is_reported_as_failure(spark, lake, tmp_path):
    embedder = ClientEmbedder(
        "tiny", None, make_fake_endpoint(tmp_path).embed, policy=NO_BACKOFF_POLICY
    )
    indexing.index_texts(lake, chunks(spark, {1: "EC2 rose"}), embedder)
    answers_df = answering.answer_from_index(
        lake, questions(spark, "why", "forbidden"), embedder, RuleBasedProvider()
    )
    assert collect_multiset(answers_df, "query", "answer") == to_multiset(
        [("why", KEYWORD_ANSWERS["EC2"]), ("forbidden", None)]
    )
    failures_df = request_log.summarize_daily_failures(
        read_numbered_lines(spark, lake.request_log.path)
    )
    assert collect_multiset(failures_df, "detail", "failure_rate") == to_multiset(
        [("HTTPError: HTTP Error 400: refused", 0.5)]
    )


def test_rerun_appends_logs_without_duplicating_explanations_or_questions(spark, lake):
    chunks_df = chunks(spark, {1: "EC2 rose"}).withColumn("account_id", lit("a"))
    corpus = indexing.as_corpus(
        indexing.index_texts(lake, chunks_df, TokenHashEmbedder(2))
    )
    questions_df = make_df(
        spark, QUESTION, [(1, datetime(2020, 1, 1), "why", [1.0, 1.0])]
    )
    for _ in range(2):
        explanations_df = answering.explain_anomalies(
            lake, chunks_df, chunks_df, TokenHashEmbedder(), RuleBasedProvider()
        )
        answering.log_rankings(lake, questions_df, corpus, Ranking(2))
    assert collect_multiset(explanations_df, "chunk_id", "explanation") == to_multiset(
        [(1, KEYWORD_ANSWERS["EC2"])]
    )
    assert lake.request_log.read().count() == 6
    report_df = request_log.summarize_similarity_by_rank(
        lake.request_log.read(), 2
    ).filter("year(asked_date) = 2020")
    assert collect_multiset(report_df, "hit_rank", "questions", "hits") == to_multiset(
        [(1, 1, 1), (2, 1, 0)]
    )


def test_token_is_read_from_environment_at_call_time(monkeypatch):
    def echo_auth_header(url, body, headers, timeout):
        return {"choices": [{"message": {"content": headers["Authorization"]}}]}

    endpoint = Endpoint(
        "http://model.invalid",
        "tiny",
        token_variable="MODEL_TOKEN",
        send=echo_auth_header,
    )
    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "not-a-secret")
    assert endpoint.generate("") == "Bearer not-a-secret"


def test_client_embedder_deduplicates_texts_and_isolates_failures(
    spark, lake, tmp_path
):
    embedder = ClientEmbedder(
        "tiny", 2, make_fake_endpoint(tmp_path).embed, policy=NO_BACKOFF_POLICY
    )
    texts = {1: "one", 2: "one", 3: "three", 4: "forbidden", 5: "xx", 6: "sixsix"}
    rows_by_id = {
        row.chunk_id: row
        for row in indexing.embed_chunks(lake, chunks(spark, texts), embedder).collect()
    }
    assert [rows_by_id[chunk_id].embedding for chunk_id in texts] == [
        [3, 1],
        [3, 1],
        [5, 1],
        None,
        [2, 1],
        [6, 1],
    ]
    assert "400" in rows_by_id[4].embedding_error
    assert read_sent_texts(tmp_path) == ["one", "sixsix", "three", "xx"]


def test_client_provider_deduplicates_prompts_and_rejects_non_string_answers(spark):
    provider = ClientProvider(
        "tiny", lambda prompt: uuid.uuid4().hex if prompt else None, NO_BACKOFF_POLICY
    )
    answers_df = provider.answer(
        make_df(spark, record(prompt=STRING), [("why",), ("",), ("why",)])
    )
    assert sorted(collect_multiset(answers_df).values()) == [1, 2]
    assert "not a text" in answers_df.filter("prompt = ''").first().answer_error


def test_refresh_index_embeds_only_added_and_changed_chunks(spark, lake, tmp_path):
    embedder = ClientEmbedder(
        "tiny", 2, make_fake_endpoint(tmp_path).embed, policy=NO_BACKOFF_POLICY
    )
    indexing.index_texts(
        lake, chunks(spark, {1: "kept", 2: "before", 3: "gone"}), embedder
    )
    index_df = indexing.refresh_index(
        lake, chunks(spark, {1: "kept", 2: "after", 4: "new"}), embedder
    )
    assert collect_multiset(index_df, "chunk_id", "status") == to_multiset(
        [(1, "kept"), (2, "changed"), (4, "added")]
    )
    assert read_sent_texts(tmp_path) == ["after", "before", "gone", "kept", "new"]


def test_build_index_reports_unindexed_chunks(spark, lake):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0]), (5, [1.0, None])]
    index_df = indexing.build_index(
        lake,
        make_df(spark, record(chunk_id=LONG, embedding=EMBEDDING), rows),
        dimension=2,
    )
    assert collect_multiset(index_df, "chunk_id", "unit_vector") == to_multiset(
        [(1, [0.6, 0.8]), (2, [0.0, 0.0])]
    )
    assert collect_multiset(
        lake.unindexed_chunks.read(), "chunk_id", "status"
    ) == to_multiset([(3, "missing"), (4, "wrong_dimension"), (5, "not_finite")])


def test_question_embedder_must_match_index_embedder(spark, lake):
    indexing.index_texts(lake, chunks(spark, {1: "EC2 rose"}), TokenHashEmbedder())
    with pytest.raises(ConfigurationError, match="built with"):
        answering.answer_from_index(
            lake, questions(spark, "why"), TokenHashEmbedder(32), RuleBasedProvider()
        )


def test_failed_answers_are_stored_separately_and_logged(spark, lake, tmp_path):
    embedder = TokenHashEmbedder()
    provider = ClientProvider(
        "tiny", make_fake_endpoint(tmp_path).generate, NO_BACKOFF_POLICY
    )
    indexing.index_texts(
        lake, chunks(spark, {1: "EC2 rose", 2: "storage fell"}), embedder
    )
    answering.answer_from_index(
        lake, questions(spark, "what rose"), embedder, RuleBasedProvider()
    )
    log_mtimes_before = get_data_file_mtimes(lake.request_log.path)

    questions_df = questions(spark, "what fell", "forbidden")
    answering.store_answers(
        lake, answering.answer_from_index(lake, questions_df, embedder, provider)
    )

    (answered_row,) = lake.answers.read().collect()
    assert (
        answered_row.answer.startswith("tiny read You are a cloud cost analyst.")
        and "storage fell" in answered_row.answer
    )
    assert 0 <= answered_row.retrieval_seconds <= answered_row.latency_seconds
    assert collect_multiset(
        lake.failed_answers.read(), "query", "answer"
    ) == to_multiset([("forbidden", None)])
    assert (
        get_data_file_mtimes(lake.request_log.path).items() > log_mtimes_before.items()
    )
    log_df = read_numbered_lines(spark, lake.request_log.path)
    assert collect_multiset(
        request_log.find_unanswered_retrievals(log_df), "query"
    ) == to_multiset([("forbidden",)])
    assert collect_multiset(request_log.parse_log(log_df), "event_type") == {
        ("retrieval",): 3,
        ("generation",): 2,
        ("error",): 1,
    }


def test_load_request_log_is_idempotent_for_valid_and_quarantined_lines(spark, lake):
    # The second line is intentionally truncated.
    texts = [
        '{"timestamp": "2025-01-01T00:00:00", "event_type": "retrieval"}',
        '{"timestamp": "2025',
    ]
    lines_df = make_df(
        spark,
        TEXT_LINE,
        [("service.jsonl", line_no, text) for line_no, text in enumerate(texts, 1)],
    )
    for _ in range(2):
        answering.load_request_log(lake, lines_df, "monday")
    assert collect_multiset(lake.request_records.read(), "line_no") == to_multiset(
        [(1,)]
    )
    assert collect_multiset(lake.invalid_log_lines.read(), "line") == to_multiset(
        [(texts[1],)]
    )


def test_falls_back_to_token_hash_embedder_without_hosted_model(spark, tables):
    texts_sql = """(SELECT 'chunk' AS source, chunk_id AS item_id, text FROM anomaly_chunks
        UNION ALL SELECT 'question', question_id, query FROM cost_questions)"""
    expected_sql = f"SELECT source, item_id, 'token-hash', embedding, NULL FROM {retrieval_sql.embed_text_sql(texts_sql, 'text')}"
    assert collect_multiset(
        retrieval.embed_with_hosted_model(spark, tables)
    ) == to_multiset(connect_duckdb(tables).sql(expected_sql).fetchall())


def test_falls_back_to_rule_based_provider_without_language_model(spark, tables):
    answers_sql = streams_sql.STREAM_ANSWER_QUESTIONS
    expected_sql = f"SELECT question_id, 'rules', context_ids, explanation, NULL FROM ({answers_sql})"
    actual_df = explanations.answer_with_language_model(spark, tables)
    assert collect_multiset(actual_df) == to_multiset(
        connect_duckdb(tables).sql(expected_sql).fetchall()
    )
