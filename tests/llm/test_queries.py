"""Check corpus reports against their DuckDB reference queries, and verify the digests in the other reports."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_prose,
)
from usage_ledger.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.secret_spans: queries_sql.SECRET_COUNTS,
}


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def odd_tables(stored, generator):
    passage = generate_prose(generator, 4)
    stored.documents(
        [*EDGE_CASE_TEXTS, passage, f"{passage}\n\n{passage.upper()}\n{passage}"],
        name="documents",
    )
    stored(LABEL_SCHEMA, [(0, None, None), (10, 1, 0), (11, 0, 1)], "labels")
    stored(
        BENCHMARK_SCHEMA,
        [(2, passage), (10, "1 2"), (10, passage[:90]), (3, None)],
        "benchmark",
    )
    return str(stored.folder)


@pytest.mark.parametrize("inputs", ["sample_tables", "odd_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_duckdb_reference(spark, request, query, inputs):
    input_dir = request.getfixturevalue(inputs)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
    expected = connection.sql(SQL_BY_QUERY[query])
    assert to_multiset(
        query(spark, input_dir).select(expected.columns).collect()
    ) == to_multiset(expected.fetchall())


def test_digests_match_hand_computed_values(spark, stored):
    # The password is a fake test value.
    stored.documents(["Hello world", None, f"é passwd:{'a' * 201}!"], name="documents")
    input_dir = str(stored.folder)
    assert collect_ordered_by_id(
        queries.token_round_trip(spark, input_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )[:2] == [
        (2, digest(struct.pack("<2I", 15496, 995)), digest(b"Hello world")),
        (0, digest(b""), digest(b"")),
    ]
    assert collect_ordered_by_id(
        queries.repeated_substrings(spark, input_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )[1:] == [
        (0, 0, 0, digest(b"")),
        (212, 201, 1, digest("é passwd:!".encode())),
    ]
    assert collect_ordered_by_id(
        queries.secret_spans(spark, input_dir), "spans", "base_sha256"
    )[1:] == [
        ("", digest(b"")),
        ("assign:2:210,hex:9:210", digest(b"assign:2:210,hex:9:210")),
    ]
    assert collect_ordered_by_id(
        queries.near_duplicate_groups(spark, input_dir), "fingerprint", "component_id"
    )[1] == ("0" * 16, 1)


def test_held_out_rows_do_not_leak_into_training(spark, stored):
    id_hashes = [zlib.crc32(str(doc_id).encode()) for doc_id in range(100)]
    is_toxic = [id_hash % 5 == 0 for id_hash in id_hashes]
    is_non_english = [id_hash % 4 == 2 for id_hash in id_hashes]
    rows = [
        (
            doc_id,
            "zwark " * 3 * is_toxic[doc_id] + "a",
            "xx" if is_non_english[doc_id] else "en",
        )
        for doc_id in range(100)
    ]
    stored(DOCUMENT_SCHEMA, rows, "documents")
    stored(
        LABEL_SCHEMA,
        [(doc_id, 1, int(is_toxic[doc_id])) for doc_id in range(100)],
        "labels",
    )
    input_dir = str(stored.folder)
    assert collect_ordered_by_id(
        queries.toxicity_scores(spark, input_dir), "held_out", "predicted"
    ) == [(held_out, 0) for held_out in is_toxic]
    languages_df = queries.document_languages(spark, input_dir)
    assert collect_ordered_by_id(languages_df, "held_out", "lang_pred") == [
        (held_out, "en") for held_out in is_non_english
    ]
