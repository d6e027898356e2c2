"""Context retrieval and prompt construction for cost questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    format_string,
    get,
    size,
    sort_array,
    struct,
)

from usage_ledger.vectors.approximate import CellIndex
from usage_ledger.vectors.exact import (
    Ranking,
    find_nearest_neighbors,
    select_valid_vectors,
)

# Chunks (from an index or ``select_valid_vectors``) for exact search, or a ``CellIndex`` for approximate search.
Corpus = DataFrame | CellIndex

# Prompt template with placeholders for the question and its context, in that order.
ANALYST_PROMPT = """You are a cloud cost analyst.

User question:
%s

Relevant historical anomaly:
%s

Based on this context, clearly explain:
1) Why the cost likely increased
2) What technical drivers may have caused it
3) What a finance team should investigate"""


def get_corpus_dimension(corpus: Corpus) -> int:
    """Return the embedding dimension from the metadata of the ``vector`` column."""
    return (
        (corpus if isinstance(corpus, DataFrame) else corpus.entries)
        .schema["vector"]
        .metadata["dimension"]
    )


def retrieve_question_hits(
    questions: DataFrame, corpus: Corpus, ranking: Ranking
) -> DataFrame:
    """Return one row per hit for each ``question_id`` whose ``embedding`` is valid for the corpus."""
    dimension = get_corpus_dimension(corpus)
    queries = select_valid_vectors(
        questions, col("question_id").alias("query_id"), dimension=dimension
    )
    is_exact = isinstance(corpus, DataFrame)
    hits = (
        find_nearest_neighbors(queries, corpus, ranking, dimension)
        if is_exact
        else corpus.search(queries, ranking)
    )
    return hits.withColumnsRenamed(
        {"query_id": "question_id", "score": "similarity_score"}
    )


def with_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``contexts`` array with the hits for each ``question_id`` in rank order, empty if there are none."""
    hit_struct = struct(
        "hit_rank",
        *[name for name in hits.columns if name not in ("question_id", "hit_rank")]
    )
    contexts = hits.groupBy("question_id").agg(
        sort_array(collect_list(hit_struct)).alias("contexts")
    )
    return questions.join(contexts, "question_id", "left").withColumn(
        "contexts", coalesce("contexts", array())
    )


def with_contexts(questions: DataFrame, corpus: Corpus, ranking: Ranking) -> DataFrame:
    """Add up to k retrieved ``contexts`` to each question and drop its ``embedding``."""
    return with_hits(
        questions.drop("embedding"), retrieve_question_hits(questions, corpus, ranking)
    )


def best_context(field: str) -> Column:
    """Return ``field`` from a question's top-ranked hit, or null if it has no hits."""
    return get("contexts", 0)[field].alias(field)


def has_context() -> Column:
    return size("contexts") > 0


def with_prompts(questions: DataFrame, template: str = ANALYST_PROMPT) -> DataFrame:
    """Add a ``prompt`` column containing the ``query`` and ``contexts`` texts verbatim, without truncation."""
    return questions.withColumn(
        "prompt", format_string(template, "query", array_join("contexts.text", "\n"))
    )
