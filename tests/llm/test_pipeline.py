import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    collect_ordered_by_id,
    generate_prose,
    generate_sentence,
)
from usage_ledger.llm.byte_bpe import decode_tokens
from usage_ledger.sources.filesystem import glob_paths
from usage_ledger.workspace import get_shared_dir

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def question(generator):
    return generate_sentence(generator, 25)


@pytest.fixture
def folder(stored, question):
    stored(LABEL_SCHEMA, [], "labels")
    stored(BENCHMARK_SCHEMA, [(1, question)], "benchmark")
    return str(stored.folder)


def test_pipeline_applies_all_stages_and_removes_intermediate_outputs(
    spark, stored, folder, generator, question
):
    first_text, second_text, third_text, long_line = *(
        generate_prose(generator, 5) for _ in range(3)
    ), generate_sentence(generator, 2000)
    # Synthetic navigation menu text.
    menu = " | ".join(generate_sentence(generator, 30).split())
    texts = [
        first_text,
        menu,
        None,
        f"{second_text}\n{first_text}",
        first_text,
        long_line,
        f"{long_line} More.",
    ]
    stored.documents([*texts, f"{third_text} {question}", question], name="documents")
    paths_before = set(glob_paths(spark, f"{get_shared_dir(spark)}/*"))

    result_df = corpus_pipeline.run(spark, folder)

    assert len(set(glob_paths(spark, f"{get_shared_dir(spark)}/*")) - paths_before) == 1
    assert all(collect_ordered_by_id(result_df, "round_trip"))
    decoded_df = decode_tokens(result_df, corpus_pipeline.load_tokenizer()).select(
        "doc_id", "decoded_text"
    )
    assert dict(decoded_df.collect()) == {
        0: first_text,
        3: second_text,
        5: long_line,
        7: f"{third_text} .",
    }


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("quality_rules", [1, 1, 4, 5, None]),
        ("line_dedup", [1, 1, 2, 3, 4, 5, None]),
        ("simhash_near_dedup", [1, 2, 4, 5, None]),
        ("benchmark_decontamination", [1, 1, 2, 3, 4, 5, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, stored, folder, generator, question, name, surviving
):
    duplicate_text = generate_prose(generator, 4)
    texts = [
        duplicate_text,
        duplicate_text,
        None,
        "",
        f"{generate_prose(generator, 9)}\n{duplicate_text}\n{question}",
    ]
    texts += [generate_prose(generator, 2000), generate_prose(generator, 4)]
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in zip([1, 1, 2, 3, 4, 5, None], texts)
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "kept_text", "n_words", "n_hit", "fingerprint", "token_ids"],
        lit("own"),
    )
    documents_df = stored(DOCUMENT_SCHEMA, rows).withColumns(conflicting_columns)

    result_df = STAGES[name](spark, documents_df, folder)

    result_rows = result_df.collect()
    assert sorted((row.doc_id for row in result_rows), key=str) == surviving
    if name != "byte_bpe":
        assert result_df.dtypes == documents_df.dtypes
        assert all(
            row[column] == "own"
            for row in result_rows
            for column in conflicting_columns
        )
        assert all(row.n_chars == len(row.text) for row in result_rows if row.text)


def test_empty_corpus_returns_no_rows(spark, stored, folder):
    stored.documents([], name="documents")
    assert corpus_pipeline.run(spark, folder).collect() == []
