"""Predefined report queries built on the corpus operators. Each takes a SparkSession and the input table directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from usage_ledger.llm.batches import configure_arrow_batch_size
from usage_ledger.llm.byte_bpe import Decoder, encode_texts, load_tokenizer
from usage_ledger.llm.decontamination import decontaminate
from usage_ledger.llm.documents import in_fold
from usage_ledger.llm.language import identify_languages, train_language_model
from usage_ledger.llm.line_dedup import remove_repeated_lines
from usage_ledger.llm.quality import assess_quality, train_line_model
from usage_ledger.llm.secret_scan import BASE_RULES, scan_secrets
from usage_ledger.llm.simhash import group_near_duplicates
from usage_ledger.llm.suffix_dedup import remove_repeated_substrings
from usage_ledger.llm.toxicity import train_lexicon, score_toxicity


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table from Parquet.

    As a side effect, tunes the session for long texts; see ``configure_arrow_batch_size``.
    """
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, using a lexicon trained with 20% of the documents held out."""
    documents = _read_texts(spark, folder)
    held_out = in_fold(0, 5)
    lexicon = train_lexicon(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_terms",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality checks."""
    documents = _read_texts(spark, folder)
    model = train_line_model(documents, read_table(spark, folder, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(documents, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line passages and return each document's remaining text and removed line spans."""
    return remove_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        "removed_spans",
        col("kept_text").alias("text"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, using a model trained with 25% of the documents held out."""
    held_out = in_fold(2, 4)
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    return identify_languages(_read_texts(spark, folder), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of the matching item ids."""
    return decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets detected in each document, with counts and a digest of the ``BASE_RULES`` matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_secrets(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_secrets(col("secrets")).alias("spans"),
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer()
    encoded = encode_texts(
        _read_texts(spark, folder),
        tokenizer,
        ids_sha256=_hash_token_ids,
        decoded=Decoder(tokenizer),
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )
