"""Pipeline that cleans raw documents and converts them to token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, including extra columns of any name, and update ``n_chars`` when the text changes.
Empty input produces empty output, and nulls in columns other than ``text`` are passed through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from usage_ledger.llm.byte_bpe import Decoder, encode_texts, load_tokenizer
from usage_ledger.llm.decontamination import decontaminate
from usage_ledger.llm.documents import pack_documents, unpack_documents
from usage_ledger.llm.line_dedup import remove_repeated_lines
from usage_ledger.llm.pigeonring import PigeonringConfig
from usage_ledger.llm.quality import assess_quality, train_line_model
from usage_ledger.llm.queries import read_table
from usage_ledger.llm.simhash import drop_near_duplicates
from usage_ledger.session import build_session
from usage_ledger.workspace import materialize, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    model = train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return unpack_documents(assess_quality(pack_documents(docs), model).filter("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first occurrence, and drop documents left blank as a result.

    Null and empty texts pass through unchanged. Rows with the same ID and text count as one document and get the
    same result.
    """
    is_modified = col("n_removed_lines") > 0
    deduped_text = col("kept_text")
    return unpack_documents(
        remove_repeated_lines(pack_documents(docs)).filter(
            ~is_modified | deduped_text.rlike(r"\S")
        ),
        when(is_modified, deduped_text),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID.

    Duplicate rows belong to the same group, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs, shingle_words=4, ring=PigeonringConfig(max_distance=4)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that consist mostly of such passages.

    All other texts, including null and empty ones, pass through unchanged. Duplicate rows get the same result.
    """
    decontaminated_df = decontaminate(
        pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_documents(
        decontaminated_df.filter("kept"), when(col("n_hit") > 0, col("kept_text"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. Null text produces no tokens.
    """
    tokenizer = load_tokenizer()
    return encode_texts(
        docs.select("doc_id", "text"), tokenizer, decoded_bytes=Decoder(tokenizer)
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_bytes") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory.

    Intermediate outputs are deleted at the end; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as scope:
        for stage_name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), stage_name)
        scope.keep_latest()
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
