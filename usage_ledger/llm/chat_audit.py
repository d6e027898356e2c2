"""Round-trip counts and digests for verifying that conversation formatting is lossless."""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from usage_ledger.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from usage_ledger.llm.documents import let, expand_struct

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_messages")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def _parse_samples(samples: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")

    def build_audit_fields(turns: Column) -> Column:
        serialized_turns = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        return struct(
            size(turns).alias("n_turns"),
            array_join(serialized_turns, "").alias("transcript"),
            extract_loss_text(formatted, col("loss_spans"), template).alias("trained"),
            length(formatted).alias("formatted_chars"),
        )

    parsed_df = expand_struct(
        samples, let(parse_turns(formatted, template), build_audit_fields)
    )
    return parsed_df.drop("formatted", "loss_spans").withColumn(
        "loss_chars", length("trained")
    )


def _hash_parts_in_order(parts: DataFrame, schema: StructType) -> DataFrame:
    """Sum the counts and compute the digests across each conversation's parts.

    SHA-256 must be computed sequentially, so the parts are sorted and hashed incrementally, one batch at a time.
    """
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in itertools.groupby(rows, itemgetter("conv_id")):
            counts, hashers = Counter(), {
                name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
            }
            for part in conv_parts:
                counts.update({name: part[name] for name in _COUNT_COLUMNS})
                for name, source in _DIGEST_SOURCE_COLUMNS.items():
                    hashers[name].update(part[source].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], arrow_schema
            )

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_partition, schema)
    )


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations, parse the samples back, and return counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the text in
    the loss spans. Only multi-part conversations need an extra shuffle, and they are streamed rather than loaded
    fully into memory. Nulls, ties and duplicate rows are handled as in ``format_conversations``.
    """
    samples = format_conversations(turns, template, turns_per_part)
    audit_df = _parse_samples(samples.where("whole"), template).select(
        "conv_id",
        *(col(name).cast("long") for name in _COUNT_COLUMNS),
        *(
            sha2(source, 256).alias(name)
            for name, source in _DIGEST_SOURCE_COLUMNS.items()
        ),
    )
    multipart_df = samples.where("NOT whole")
    if not multipart_df.isEmpty():
        audit_df = audit_df.unionByName(
            _hash_parts_in_order(
                _parse_samples(multipart_df, template), audit_df.schema
            )
        )
    return audit_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_messages",
    )
