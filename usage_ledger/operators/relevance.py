"""Retrieval quality metrics. A chunk is relevant if the question mentions its service."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    explode,
    get,
    left,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
)

_PREFIX_LENGTH = 3


def _ascii_lower(column_name: str) -> Column:
    return translate(column_name, string.ascii_uppercase, string.ascii_lowercase).alias(
        column_name
    )


def named_services(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per ``question_id`` and lowercased ``service_name`` it mentions, with the ``chunks`` count.

    The name prefix is used as a blocking key, so a query is only compared with names whose prefix it contains.
    """
    service_chunks = chunks.filter(col("service_name") != "")
    services = service_chunks.groupBy(_ascii_lower("service_name")).agg(
        count("*").alias("chunks")
    )
    queries = questions.select("question_id", _ascii_lower("query"))
    ngrams = [
        regexp_extract_all("query", lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(1, _PREFIX_LENGTH + 1)
    ]
    return (
        queries.select(
            "question_id", explode(array_distinct(concat(*ngrams))).alias("lead")
        )
        .join(
            services.withColumn("lead", left("service_name", lit(_PREFIX_LENGTH))),
            "lead",
        )
        .join(queries, "question_id")
        .filter(contains("query", "service_name"))
        .select("question_id", "service_name", "chunks")
    )


def compute_retrieval_metrics(
    questions: DataFrame, mentions: DataFrame, hits: DataFrame, k: int
) -> DataFrame:
    """Compute ``hit_ids``, ``relevant_chunks``, ``precision_at_k`` and ``reciprocal_rank`` for each question.

    ``mentions`` is the output of ``named_services``. The last two metrics are null if no chunk is relevant.
    """
    hit_struct = struct(
        "hit_rank", "chunk_id", col("chunks").isNotNull().alias("relevant")
    )
    labeled_hits = (
        hits.select("question_id", "hit_rank", "chunk_id", _ascii_lower("service_name"))
        .join(mentions, ["question_id", "service_name"], "left")
        .groupBy("question_id")
        .agg(sort_array(collect_list(hit_struct)).alias("hits"))
    )
    ranked_hits = coalesce("hits", array())
    relevant_hits = F.filter(ranked_hits, lambda hit: hit["relevant"])
    has_relevant_chunks = col("chunks").isNotNull()
    return (
        questions.select("question_id")
        .join(labeled_hits, "question_id", "left")
        .join(
            mentions.groupBy("question_id").agg(F.sum("chunks").alias("chunks")),
            "question_id",
            "left",
        )
        .select(
            "question_id",
            ranked_hits["chunk_id"].alias("hit_ids"),
            coalesce("chunks", lit(0)).alias("relevant_chunks"),
            when(has_relevant_chunks, size(relevant_hits) / k).alias("precision_at_k"),
            when(
                has_relevant_chunks,
                coalesce(1 / get(relevant_hits, 0)["hit_rank"], lit(0.0)),
            ).alias("reciprocal_rank"),
        )
    )
