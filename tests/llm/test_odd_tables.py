"""Contract tests for all document operators, covering edge-case rows and columns and physical plans."""

import random

import pytest
from pyspark.sql.functions import col, lit, struct, when

from tests.helpers import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    TURN_SCHEMA,
    ParquetTableFactory,
    generate_prose,
)
from usage_ledger.llm.byte_bpe import decode_tokens, encode_texts
from usage_ledger.llm.chat import format_conversations
from usage_ledger.llm.decontamination import decontaminate
from usage_ledger.llm.documents import pack_documents, unpack_documents, expand_struct
from usage_ledger.llm.language import identify_languages, train_language_model
from usage_ledger.llm.line_dedup import remove_repeated_lines
from usage_ledger.llm.quality import assess_quality
from usage_ledger.llm.secret_scan import scan_secrets
from usage_ledger.llm.simhash import group_near_duplicates
from usage_ledger.llm.suffix_dedup import remove_repeated_substrings
from usage_ledger.llm.toxicity import score_toxicity

ROW_WISE_OPERATORS = [
    "toxicity",
    "quality",
    "language",
    "decontamination",
    "secrets",
    "tokens",
]
ALL_OPERATORS = [*ROW_WISE_OPERATORS, "substrings", "lines", "near_duplicates"]
INTERNAL_COLUMN_NAMES = [
    "key",
    "id",
    "version",
    "start",
    "data",
    "hash",
    "position",
    "first",
    "label",
    "salt",
    "odd.name",
]


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    return ParquetTableFactory(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def documents(shared):
    rng = random.Random(2)
    duplicate_row = (20, generate_prose(rng, 6), "en")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (20, "same id"),
        (None, "no id"),
        (None, None),
    ]
    return shared(
        DOCUMENT_SCHEMA, [*rows, (21, generate_prose(rng, 2500)), (22, "x" * 100_000)]
    )


@pytest.fixture(scope="module")
def operators(shared, documents, tokenizer):
    language_model = train_language_model(documents)
    benchmark_df = shared(BENCHMARK_SCHEMA, [(1, "no id")])
    return {
        "toxicity": score_toxicity,
        "quality": assess_quality,
        "language": lambda df: identify_languages(df, language_model),
        "decontamination": lambda df: decontaminate(df, benchmark_df),
        "secrets": scan_secrets,
        "tokens": lambda df: decode_tokens(encode_texts(df, tokenizer), tokenizer),
        "substrings": remove_repeated_substrings,
        "lines": remove_repeated_lines,
        "near_duplicates": group_near_duplicates,
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_OPERATORS)
def test_returns_one_result_per_row_unaffected_by_conflicting_columns(
    operators, documents, name
):
    baseline_df = operators[name](documents)
    added_columns = [
        column for column in baseline_df.columns if column not in DOCUMENT_SCHEMA.names
    ]
    conflicting_columns = [
        lit("extra").alias(column)
        for column in [
            *map(str.upper, added_columns),
            *INTERNAL_COLUMN_NAMES,
            "twice",
            "twice",
        ]
    ]
    result_df = operators[name](documents.select("*", *conflicting_columns))

    baseline_rows = baseline_df.collect()
    assert to_multiset(row.doc_id for row in baseline_rows) == to_multiset(
        row.doc_id for row in documents.select("doc_id").collect()
    )
    assert sorted(result_df.select(baseline_df.columns).collect(), key=str) == sorted(
        baseline_rows, key=str
    )
    if name != "near_duplicates":
        assert result_df.columns == [
            *DOCUMENT_SCHEMA.names,
            *INTERNAL_COLUMN_NAMES,
            "twice",
            "twice",
            *added_columns,
        ]


@pytest.mark.parametrize("name", ALL_OPERATORS)
def test_empty_input_returns_no_rows(operators, shared, name):
    assert operators[name](shared(DOCUMENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_avoid_shuffle_and_evaluate_udf_once_when_filtered(
    operators, documents, name
):
    result_df = operators[name](documents)
    plan = get_executed_plan(result_df.where(col(result_df.columns[-1]).isNotNull()))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_unpack_restores_all_columns_when_text_changes(shared):
    rows = [
        (1, "a\nb\nc", "en", "web", 99),
        (2, "d\na\nb\nc", "fi", None, 7),
        (3, None, None, "web", None),
    ]
    deduped_df = remove_repeated_lines(pack_documents(shared(DOCUMENT_SCHEMA, rows)))
    unpacked_df = unpack_documents(
        deduped_df, when(col("n_removed_lines") > 0, col("kept_text"))
    )
    assert sorted(unpacked_df.collect()) == [rows[0], (2, "d", "fi", None, 1), rows[2]]


def test_null_struct_expands_to_null_fields_without_dropping_rows(spark):
    struct_col = when(col("id") == 1, struct(lit("x").alias("a"), lit(2).alias("b")))
    assert sorted(expand_struct(spark.range(2), struct_col).collect()) == [
        (0, None, None),
        (1, "x", 2),
    ]


def test_line_dedup_and_chat_formatting_use_no_python_udfs(shared, documents):
    dedup_plan = get_executed_plan(remove_repeated_lines(documents))
    chat_plan = get_executed_plan(format_conversations(shared(TURN_SCHEMA, [])))
    assert not any(
        keyword in dedup_plan + chat_plan for keyword in ("Python", "Arrow", "Pandas")
    )
    assert chat_plan.count("Exchange") == 1
