"""Shared helpers for operators on document DataFrames.

A document DataFrame has an integer ``doc_id``, a string ``text`` and any other columns. Unless documented
otherwise, an operator

- returns one row per input row, including duplicates, so an empty input produces an empty output;
- preserves all input columns, except that an added column replaces any existing column of the same name;
- processes texts of any length without truncation, and treats null text as an empty string.

Operators that compare documents identify them by the combination of id and text. Rows that match on both get the
same result, rows that share only an id are distinct documents, and null ids sort last.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

NULL_ID_SENTINEL = 2**63 - 1


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return a struct of non-null ``id`` and ``version`` fields, used as the document join and sort key."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(doc_id.isNull(), col("text")).alias("version"),
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column, replacing any column of the same name.

    Using a generator makes Spark evaluate the struct once instead of in every filter on one of its fields. The
    generator emits flat columns because, with a struct output, column pruning can drop fields of pass-through structs.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    rename_map = {temp_column_name(): name for name in field_names}
    return (
        df.select("*", inline(array(struct_col)).alias(*rename_map))
        .drop(*field_names)
        .withColumnsRenamed(rename_map)
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join one finding per document key and add the fields of ``build_fields(finding)``, passing null if unmatched."""
    key_col = temp_column_name()
    finding_col = temp_column_name()
    joined = documents.join(
        findings.toDF(key_col, finding_col), document_key() == col(key_col), "left"
    )
    return expand_struct(joined, build_fields(col(finding_col))).drop(
        key_col, finding_col
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so an operator can't overwrite them."""
    return documents.select("doc_id", "text", struct("*").alias("row"))


def unpack_documents(packed: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Reverse ``pack_documents``. A non-null ``new_text`` replaces the text and updates ``n_chars``, if present."""
    row = col("row")
    if new_text is not None:
        row = row.withField("text", coalesce(new_text, "text"))
        if "n_chars" in packed.schema["row"].dataType.names:
            row = row.withField("n_chars", coalesce(length(new_text), "row.n_chars"))
    return packed.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids, sampled by hash.

    Null labels and null ids are ignored, and duplicate ids resolve to their maximum label and text. The sampled ids
    are broadcast to avoid shuffling unsampled text; ``max_examples`` bounds the broadcast size.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
