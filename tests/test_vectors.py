import dataclasses
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from tests.helpers import (
    to_multiset,
    pairwise_cosine_similarity,
    connect_duckdb,
    make_df,
    collect_multiset,
)
from usage_ledger.errors import ConfigurationError, ConvergenceError
from usage_ledger.operators.chunks import parse_chunk_fields
from usage_ledger.operators.components import connected_components
from usage_ledger.queries import retrieval, retrieval_sql
from usage_ledger.queries.corpora import read_stored_vectors
from usage_ledger.schemas import EMBEDDING, LONG, record
from usage_ledger.session import default_settings
from usage_ledger.sources.inputs import read_input
from usage_ledger.vectors import approximate
from usage_ledger.vectors.analogs import find_archived_analogs, find_earlier_analogs
from usage_ledger.vectors.approximate import CellIndex, find_approximate_neighbors
from usage_ledger.vectors.cells import fit_cells
from usage_ledger.vectors.clustering import cluster_vectors
from usage_ledger.vectors.exact import (
    Ranking,
    find_nearest_neighbors,
    search_groups,
    select_valid_vectors,
)
from usage_ledger.vectors.incidents import group_incidents
from usage_ledger.vectors.tiles import map_tiles

HIT_COLUMNS = ["query_id", "hit_rank", "chunk_id", "score"]


def make_corpus(spark, vectors):
    return make_df(
        spark,
        record(chunk_id=LONG, vector=EMBEDDING),
        enumerate(np.array(vectors, np.float32)),
    )


def generate_near_duplicate_vectors(count):
    """Generate 8-dimensional vectors around two centroids, mixing near-duplicates, border points and outliers."""
    rng = np.random.default_rng(0)
    centroids = np.eye(8)[rng.choice(2, count, p=[0.8, 0.2])]
    return (
        centroids
        + rng.choice([0.01, 0.01, 0.08, 0.2], (count, 1)) * rng.normal(size=(count, 8))
    ).astype(np.float32)


def read_question_vectors(spark, data_dir):
    return select_valid_vectors(
        read_input(spark, data_dir, "cost_questions"),
        col("question_id").alias("query_id"),
    )


def validate_and_compute_recall(hits, queries, corpus, k, others_only=False):
    """Validate hit counts, scores and order, then return recall@k, counting ties with the k-th score as correct."""
    queries, corpus = dict(queries.collect()), dict(corpus.collect())
    hits_by_query = defaultdict(list)
    for query, rank, chunk, score in sorted(hits.collect()):
        hits_by_query[query].append((-score, chunk))
        assert rank == len(hits_by_query[query])
    in_top_k = []
    for query, scores in zip(
        queries,
        pairwise_cosine_similarity(list(queries.values()), list(corpus.values())),
    ):
        exact_scores = {
            chunk: score
            for chunk, score in zip(corpus, scores)
            if not (others_only and chunk == query)
        }
        assert len(hits_by_query[query]) == min(k, len(exact_scores)) and hits_by_query[
            query
        ] == sorted(set(hits_by_query[query]))
        assert all(
            -neg_score == pytest.approx(exact_scores[chunk], abs=1e-9)
            for neg_score, chunk in hits_by_query[query]
        )
        in_top_k += [
            exact_scores[chunk] >= min(sorted(exact_scores.values())[-k:])
            for _, chunk in hits_by_query[query]
        ]
    return np.mean(in_top_k)


def test_tiles_are_bounded_and_cover_each_pair_in_group_once(spark):
    df = spark.range(330).select(
        "id", when(col("id") < 300, 0).otherwise(col("id")).alias("group")
    )
    tiles = map_tiles(
        df.withColumnRenamed("id", "query_id"),
        df.withColumnRenamed("id", "chunk_id"),
        lambda left, right: pa.table({"left": [len(left)], "right": [len(right)]}),
        record(left=LONG, right=LONG),
        block_rows=50,
    ).collect()
    assert sum(left * right for left, right in tiles) == 300 * 300 + 30
    assert max(map(max, tiles)) < 80


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_numbers": 64, "block_rows": 16}],
    ids=["scanned", "tiled"],
)
def test_exact_search_is_independent_of_partitioning_and_tiling(
    spark, awkward_tables, limits
):
    queries = read_question_vectors(spark, awkward_tables)
    corpus = read_stored_vectors(spark, awkward_tables, "text")
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_multiset(
            find_nearest_neighbors(
                queries, corpus.repartition(3), Ranking(3), **limits
            ),
            *HIT_COLUMNS,
            "text",
        )
    assert actual == to_multiset(
        connect_duckdb(awkward_tables).sql(retrieval_sql.RETRIEVE_TOP_K).fetchall()
    )


def test_small_corpus_returns_all_chunks_and_zero_vectors_score_zero(spark):
    queries = make_corpus(spark, [[3, 0]]).withColumnRenamed("chunk_id", "query_id")
    hits = find_nearest_neighbors(
        queries, make_corpus(spark, [[-1, 0], [0, 0], [5, 5]]), Ranking(10), dimension=2
    )
    assert collect_multiset(hits, *HIT_COLUMNS) == to_multiset(
        [(0, 1, 2, 0.707107), (0, 2, 1, 0.0), (0, 3, 0, -1.0)]
    )


def test_analogs_are_exact_for_skewed_accounts(spark, tables):
    chunks = parse_chunk_fields(read_input(spark, tables, "anomaly_chunks"))
    actual = find_earlier_analogs(
        select_valid_vectors(chunks, "chunk_id", "account_id", "usage_date"),
        block_rows=8,
    )
    assert collect_multiset(actual) == to_multiset(
        connect_duckdb(tables).sql(retrieval_sql.FIND_HISTORICAL_ANALOGS).fetchall()
    )


def test_archived_analogs_are_independent_of_tile_size(spark, awkward_tables):
    chunks = read_stored_vectors(spark, awkward_tables, "account_id")
    assert collect_multiset(
        find_archived_analogs(chunks, chunks, k=3, block_rows=16)
    ) == collect_multiset(find_archived_analogs(chunks, chunks, 3))


def test_incidents_are_exact_for_skewed_accounts(spark, tables):
    actual = group_incidents(
        read_stored_vectors(spark, tables, "account_id"), block_rows=8
    )
    assert collect_multiset(actual) == to_multiset(
        connect_duckdb(tables).sql(retrieval_sql.GROUP_RECURRING_ANOMALIES).fetchall()
    )


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_incident_grouping_is_transitive_across_cell_boundaries(spark, block_rows):
    # Adjacent vectors on this arc are just above the similarity threshold; the last vector falls just below it.
    angles = [*np.random.default_rng(0).permutation(28) * 0.2, 27 * 0.2 + 0.201]
    chunks = make_corpus(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    ).withColumn("account_id", lit("a"))
    actual = group_incidents(chunks, dimension=2, block_rows=block_rows)
    assert collect_multiset(actual) == to_multiset(
        [*[(chunk, 0, 28) for chunk in range(28)], (28, 28, 1)]
    )


@pytest.mark.parametrize("block_rows", [1000, 5000], ids=["crowded", "ordinary"])
def test_incidents_are_exact_with_many_near_duplicates(spark, block_rows):
    vectors = generate_near_duplicate_vectors(2400)
    adjacency = pairwise_cosine_similarity(vectors, vectors) >= 0.98
    roots = np.arange(2400)
    while (roots != (min_roots := np.where(adjacency, roots, 2400).min(axis=1))).any():
        roots = min_roots
    chunks = make_corpus(spark, vectors).withColumn("account_id", lit("a"))
    actual = group_incidents(chunks, dimension=8, block_rows=block_rows)
    assert collect_multiset(actual) == to_multiset(
        zip(range(2400), roots, np.bincount(roots)[roots])
    )


def test_analogs_are_exact_with_many_near_duplicates(spark):
    vectors = generate_near_duplicate_vectors(2400)
    days = np.arange(2400) % 30
    scores = np.where(
        days[:, None] > days, pairwise_cosine_similarity(vectors, vectors), -2
    )
    extra_columns = {
        "account_id": lit("a"),
        "usage_date": date_from_unix_date((col("chunk_id") % 30).cast("int")),
    }
    actual = find_earlier_analogs(
        make_corpus(spark, vectors).withColumns(extra_columns),
        k=1,
        dimension=8,
        block_rows=1000,
    )
    assert collect_multiset(actual, "chunk_id", "analog_id") == to_multiset(
        zip(np.flatnonzero(days), scores.argmax(axis=1)[days > 0])
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 600)]]
    actual = connected_components(
        make_df(
            spark,
            record(high=LONG, low=LONG),
            [(max(edge), min(edge)) for edge in edges],
        )
    )
    assert dict(actual.collect()) == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_approximate_retrieval_meets_recall_target(spark, tables):
    hits = retrieval.retrieve_top_k_approximate(spark, tables)
    assert (
        validate_and_compute_recall(
            hits,
            read_question_vectors(spark, tables),
            read_stored_vectors(spark, tables),
            k=10,
        )
        >= 0.95
    )


def test_approximate_analogs_meet_recall_target(spark, tables):
    corpus = read_stored_vectors(spark, tables)
    assert (
        validate_and_compute_recall(
            retrieval.find_analogs_approximate(spark, tables),
            corpus,
            corpus,
            k=5,
            others_only=True,
        )
        >= 0.9
    )


@pytest.mark.parametrize("size", [1, 4, 1500])
def test_recall_holds_for_unclustered_vectors_with_duplicates(spark, tmp_path, size):
    vectors = np.random.default_rng(0).normal(size=(size + 1, 64))
    vectors[::3] = vectors[0]
    corpus = make_corpus(spark, vectors)
    assert (
        validate_and_compute_recall(
            find_approximate_neighbors(corpus, 5, str(tmp_path)).select(HIT_COLUMNS),
            corpus,
            corpus,
            k=5,
            others_only=True,
        )
        >= 0.9
    )


def test_persisted_index_can_be_loaded_and_probes_few_cells(
    spark, sample_tables, tmp_path, monkeypatch
):
    corpus = read_stored_vectors(spark, sample_tables)
    queries = read_question_vectors(spark, sample_tables)
    built_index = CellIndex.build(corpus.repartition(5), str(tmp_path))
    loaded_index = CellIndex.open(spark, str(tmp_path))
    expected = retrieval.retrieve_top_k_approximate(spark, sample_tables)
    probe_counts = []

    def search_groups_spy(probes, entries, ranking):
        probe_counts.append(probes.count())
        return search_groups(probes, entries, ranking)

    monkeypatch.setattr(approximate, "search_groups", search_groups_spy)
    assert collect_multiset(
        loaded_index.search(queries, Ranking(10)), *HIT_COLUMNS
    ) == collect_multiset(expected)
    assert (
        built_index.entries.count() == corpus.count()
        and sum(probe_counts) / queries.count() < len(loaded_index.cells) / 2
    )


def test_approximate_hits_match_for_single_and_batched_queries(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(900, 64))
    index = dataclasses.replace(
        CellIndex.build(make_corpus(spark, vectors[100:]), str(tmp_path)), caution=0.5
    )
    queries = make_corpus(spark, vectors[:100]).withColumnRenamed(
        "chunk_id", "query_id"
    )
    batch_hits = index.search(queries, Ranking(10)).where("query_id = 42")
    assert collect_multiset(
        index.search(queries.where("query_id = 42"), Ranking(10))
    ) == collect_multiset(batch_hits)


def test_raises_on_too_many_cells_or_unconverged_clustering(spark):
    corpus = make_corpus(spark, np.random.default_rng(1).normal(size=(2000, 64)))
    with pytest.raises(ConfigurationError, match="too many"):
        fit_cells(corpus, 100_000, 64)
    with pytest.raises(ConvergenceError):
        cluster_vectors(corpus, max_passes=1)


def test_tiles_include_text_column_only_for_tie_breaking(spark, awkward_tables, capsys):
    queries = read_question_vectors(spark, awkward_tables)
    corpus = read_stored_vectors(spark, awkward_tables, "text")
    for tie_breaker, expect_text in [("chunk_id", False), ("text", True)]:
        find_nearest_neighbors(
            queries,
            corpus,
            Ranking(ties=((tie_breaker, "ascending"),)),
            broadcast_numbers=64,
        ).explain()
        [cogroup_node] = [
            line for line in capsys.readouterr().out.splitlines() if "CoGroups" in line
        ]
        assert ("text#" in cogroup_node) == expect_text


def test_clusters_are_nonempty_converged_and_independent_of_partitioning(spark, tables):
    members = retrieval.cluster_anomaly_chunks(spark, tables)
    actual = members.join(read_stored_vectors(spark, tables), "chunk_id").toPandas()
    unit_vectors = np.stack(actual.vector).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    assert set(actual.cluster_id) == set(range(16))

    centroids = np.array(
        [
            unit_vectors[actual.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(16)
        ]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assert actual.distance.tolist() == pytest.approx(
        distances[actual.index, actual.cluster_id], abs=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95

    repartitioned = (
        read_stored_vectors(spark, tables)
        .join(members, "chunk_id", "semi")
        .repartition(7)
    )
    assert collect_multiset(
        cluster_vectors(repartitioned).members, *members.columns
    ) == collect_multiset(members)


@pytest.mark.parametrize("count", [3, 16])
def test_outliers_form_separate_clusters_in_imbalanced_data(spark, count):
    clustering = cluster_vectors(
        make_corpus(spark, [[0, 1], [-1, 0], *[[1, 0], [3, 0]] * 1500]), count
    )
    assert sorted(center["size"] for center in clustering.centers.collect()) == [
        1,
        1,
        3000,
    ]
