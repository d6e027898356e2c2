"""Detect and remove benchmark contamination from training documents.

Benchmark items are broadcast as a suffix automaton, and each document is scanned once without a shuffle.
A benchmark too large for one automaton is sharded. In that case, an extra Bloom filter pass selects candidate
documents that may contain an n-gram from any item, and every shard but the last scans only those candidates.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.batches import make_row_udf
from usage_ledger.llm.documents import document_key, expand_struct, join_findings
from usage_ledger.llm.spans import (
    SPANS_TYPE,
    Span,
    total_span_length,
    merge_spans,
    replace_spans,
)
from usage_ledger.llm.suffix_automaton import SearchPattern, SuffixAutomaton
from usage_ledger.llm.window_screen import (
    WindowBloomFilter,
    build_bloom_filter,
    window_hashes,
)
from usage_ledger.workspace import materialize, scratch_scope

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")

_WINDOWS_TYPE = pa.struct([("size", pa.int32()), ("hashes", pa.list_(pa.int64()))])
_HITS_TYPE = pa.struct(
    [
        ("hit_spans", SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
        ("longest_match", pa.int64()),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        *_HITS_TYPE,
        ("kept_text", pa.string()),
    ]
)


def _tokenize(data: bytes) -> list[bytes]:
    return data.translate(_NORMALIZATION_TABLE).split()


def _shard_benchmark(
    benchmark: DataFrame,
    get_window_size: Callable[[list[bytes]], int],
    shard_bytes: int,
) -> Iterator[list[SearchPattern]]:
    """Yield normalized benchmark items in size-bounded shards. Always yields at least one shard."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    shard, current_bytes = [], 0
    for item_id, text in (
        benchmark.filter(col("text").isNotNull())
        .select(item_id_col, "text")
        .toLocalIterator()
    ):
        data = text.encode()
        if words := _tokenize(data):
            if shard and current_bytes + len(data) > shard_bytes:
                yield shard
                shard, current_bytes = [], 0
            shard.append(SearchPattern(item_id, words, get_window_size(words)))
            current_bytes += len(data)
    yield shard


def _find_candidate_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    get_window_size: Callable[[list[bytes]], int],
    bloom_filter_bytes: int,
) -> DataFrame:
    """Materialize the ``key`` and ``text`` of all documents with a benchmark n-gram, plus a few false positives."""

    def hash_windows(data: bytes) -> tuple:
        window_size = get_window_size(words := _tokenize(data))
        return window_size, window_hashes(words, [window_size]).view(np.int64)

    text_bytes = col("text").cast("binary")
    hashes_df = expand_struct(
        benchmark.select("text"), make_row_udf(hash_windows, _WINDOWS_TYPE)(text_bytes)
    ).drop("text")
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        tuple(build_bloom_filter(hashes_df, bloom_filter_bytes))
    )
    is_candidate = make_row_udf(
        lambda text: WindowBloomFilter(*bloom_filter.value).admits(_tokenize(text)),
        pa.bool_(),
    )(text_bytes)
    candidates = documents.filter(is_candidate).select(
        document_key().alias("key"), "text"
    )
    materialized_df = materialize(candidates.hint("rebalance"), "suspects")
    bloom_filter.destroy()
    return materialized_df


def _materialize_hits(candidates: DataFrame, automaton: Broadcast) -> DataFrame:
    def find_hits(data: bytes) -> tuple | None:
        spans, item_ids, longest_match = SuffixAutomaton(*automaton.value).scan(
            _tokenize(data)
        )
        return (spans, sorted(item_ids), longest_match) if spans else None

    hits = array_compact(
        array(make_row_udf(find_hits, _HITS_TYPE)(col("text").cast("binary")))
    )
    return materialize(
        candidates.select("key", explode(hits).alias("hits")), "benchmark-hits"
    )


def _remove_word_spans(data: bytes, normalized: bytes, spans: list[Span]) -> str:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(normalized)]
    return replace_spans(
        data,
        [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans],
        b"",
    ).decode()


def _scan_and_remove_hits(automaton: Broadcast, previous_hits_col: Column) -> Column:
    """Scan against the last shard and remove the hits from all shards. ``kept_text`` is null if nothing is removed."""

    def clean_document(data: bytes, previous_hits: list[dict] | None) -> tuple:
        normalized = data.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        spans, item_ids, longest_match = SuffixAutomaton(*automaton.value).scan(words)
        for hits in previous_hits or ():
            spans = merge_spans(
                [*spans, *((span["start"], span["end"]) for span in hits["hit_spans"])]
            )
            item_ids.update(hits["item_ids"])
            longest_match = max(longest_match, hits["longest_match"])
        cleaned_text = _remove_word_spans(data, normalized, spans) if spans else None
        return (
            len(words),
            total_span_length(spans),
            spans,
            sorted(item_ids),
            longest_match,
            cleaned_text,
        )

    return make_row_udf(clean_document, _RESULT_TYPE)(
        col("text").cast("binary"), previous_hits_col
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    shard_bytes: int = 2 << 20,
    bloom_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove passages that match at least ``min_words`` words or a ``min_coverage`` fraction of a benchmark item.

    Words are runs of ASCII alphanumeric and non-ASCII characters; matching is case-insensitive for A-Z only.
    Matches are found in the original text, before any removal. Adds or overwrites ``n_words``, ``n_hit``,
    ``hit_spans`` (word positions), ``item_ids`` (sorted strings), ``longest_match`` (among the hits), ``kept_text``
    and ``kept``, which is false if the fraction of matched words exceeds ``max_hit_share``.

    Text without hits, including null, is unchanged. Items with no words are ignored, items sharing an ``item_id``
    count as one, and a null ID is treated as empty. Duplicate rows get identical results. ``shard_bytes`` limits the
    text per automaton, unless a single item is larger. ``bloom_filter_bytes`` limits the Bloom filter that lets most
    documents skip the additional shards. Neither affects the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ConfigurationError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )

    def get_window_size(words: list[bytes]) -> int:
        return min(min_words, math.ceil(min_coverage * len(words)))

    automaton, shard_hit_dfs = None, []
    with scratch_scope(documents.sparkSession) as scope:
        for shard in _shard_benchmark(benchmark, get_window_size, shard_bytes):
            if automaton is not None:
                if not shard_hit_dfs:
                    candidates = _find_candidate_documents(
                        documents, benchmark, get_window_size, bloom_filter_bytes
                    )
                shard_hit_dfs.append(_materialize_hits(candidates, automaton))
                automaton.destroy()
            automaton = documents.sparkSession.sparkContext.broadcast(
                tuple(SuffixAutomaton.of(shard))
            )
        if shard_hit_dfs:
            hits_by_document = reduce(DataFrame.unionByName, shard_hit_dfs).groupBy(
                "key"
            )
            previous_hits_df = materialize(
                hits_by_document.agg(collect_set("hits").alias("hits")), "earlier-hits"
            )
            scope.keep_latest()

    if shard_hit_dfs:
        scanned_df = join_findings(
            documents,
            previous_hits_df,
            lambda hits: _scan_and_remove_hits(automaton, hits),
        )
    else:
        scanned_df = expand_struct(
            documents, _scan_and_remove_hits(automaton, lit(None))
        )
    is_within_threshold = col("n_hit") <= max_hit_share * col("n_words")
    return expand_struct(
        scanned_df,
        struct(
            coalesce("kept_text", "text").alias("kept_text"),
            is_within_threshold.alias("kept"),
        ),
    )
