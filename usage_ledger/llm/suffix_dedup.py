"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sampled splitters partition the suffixes into sorted ranges of bounded size.
2. Each task sorts the sampled suffixes of its texts (``suffix_blocks``) into runs. Identical blocks within a run are
   already known duplicates and only one is shuffled, so a heavily duplicated passage or document causes no skew.
3. The runs are split at the splitters, front-coded and shuffled, and a loser tree merges the runs of each range
   (``sorted_runs``). This yields the range's part of the sparse suffix array and the common prefixes of adjacent keys.
   If a run would be split into too many chunks, runs are first shuffled and merged by groups of ranges.
4. Only neighboring blocks that share a full core can share a window, so these are compared exactly.

A core shared by too many distinct blocks, such as one from a common footer, is not resolved in a single task. Its
blocks are sorted again with denser anchors and therefore longer cores. Once a core spans a whole window, no
unresolved blocks remain.
"""

import itertools
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.batches import make_row_udf
from usage_ledger.llm.documents import document_key, let, join_findings
from usage_ledger.llm.sorted_runs import Entry, front_code, decode_run, read_run
from usage_ledger.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    replace_spans,
)
from usage_ledger.llm.suffix_blocks import (
    NGRAM_BYTES,
    SuffixSampling,
    block_text,
    iter_sampling_levels,
)
from usage_ledger.workspace import materialize_with_metrics

SAMPLES_PER_RANGE = 32
MAX_RANGES = 1 << 20
WINDOWS_PER_BATCH = 1 << 16

_LOCATION_FIELDS = [("id", pa.int64()), ("version", pa.int64()), ("start", pa.int64())]
# Each row holds either a chunk of a sorted run or the duplicate spans found within a run.
_RUN_CHUNK_SCHEMA = pa.schema(
    [
        ("range", pa.int32()),
        ("numbers", pa.binary()),
        ("tails", pa.binary()),
        ("spans", pa.binary()),
    ]
)
# Each row is a duplicate span or, if data is not null, an unresolved block.
_FINDING_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, ("end", pa.int64()), ("data", pa.binary())]
)
_REMOVAL_TYPE = pa.struct(
    [
        ("spans", SPANS_TYPE),
        ("removed", pa.int64()),
        ("data", pa.binary()),
        ("text", pa.string()),
    ]
)


@dataclass(frozen=True)
class TaskLimits:
    """Per-task workload limits. They do not affect the result.

    A task sorts ``run_bytes`` of suffixes at a time and splits them into at most ``fan_out`` chunks. It merges the
    suffixes of about ``range_bytes`` of text, and compares up to ``most_blocks`` blocks per core. Splitters are
    broadcast, so beyond ``MAX_RANGES`` the ranges grow in size rather than in number.
    """

    run_bytes: int = 48 << 20
    fan_out: int = 8192
    range_bytes: int = 8 << 20
    most_blocks: int = 1024

    def __post_init__(self):
        if self.fan_out < 2 or self.most_blocks < 1:
            raise ConfigurationError(
                "fan_out must be at least 2, and most_blocks at least 1"
            )


def _splitters(
    segments: DataFrame, sampling: SuffixSampling, bytes_per_range: int
) -> list[bytes]:
    """Return keys that partition the blocks evenly, each truncated to its core unless that core fills a whole range."""
    step = max(bytes_per_range // SAMPLES_PER_RANGE, sampling.window)
    first = pmod(xxhash64("id", "version", "start"), lit(step))
    last = length("data") - sampling.window
    positions = when(first <= last, sequence(first, last, lit(step)))
    windows = transform(
        positions, lambda pos: substring("data", pos + 1, sampling.window)
    )
    sort_key_udf = make_row_udf(
        lambda window: sampling.blocks(window)[0][0], pa.binary()
    )
    sample_df = segments.select(explode(windows).alias("window")).select(
        sort_key_udf("window").alias("key")
    )
    splitters_df = (
        sample_df.distinct()
        .orderBy("key")
        .where(monotonically_increasing_id() % SAMPLES_PER_RANGE == 0)
    )
    keys = splitters_df.toArrow()["key"].to_pylist()
    core_counts = Counter(key[: sampling.core] for key in keys)
    return sorted(
        key if core_counts[key[: sampling.core]] > 1 else key[: sampling.core]
        for key in keys
    )


def _merge_adjacent_blocks(places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge consecutive blocks that overlap or are adjacent in the same text into (id, version, start, end) rows."""
    starts = places[:, 2]
    ends = places[:, 2] + lengths
    is_contiguous = (
        (places[1:, :2] == places[:-1, :2]).all(axis=1)
        & (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
    )
    group_starts = np.flatnonzero(np.concatenate(([True], ~is_contiguous)))
    return np.column_stack(
        [places[group_starts], np.maximum.reduceat(ends, group_starts)]
    )


def _sort_and_partition_run(
    keys: list[bytes], places: np.ndarray, splitters: list[bytes], stride: int
) -> pa.RecordBatch:
    """Deduplicate and sort blocks, then emit one front-coded chunk per ``stride`` ranges plus the duplicate spans.

    Each chunk is assigned to one of its ranges by hash, which balances the runs across those ranges' tasks.
    """
    first_index_by_key = {}
    first_indices = np.fromiter(
        map(first_index_by_key.setdefault, keys, itertools.count()), np.int64, len(keys)
    )
    sorted_keys = sorted(first_index_by_key)
    sorted_locations = places[[first_index_by_key[key] for key in sorted_keys]]

    chunks, start = [], 0
    while start < len(sorted_keys):
        first = bisect_right(splitters, sorted_keys[start]) // stride * stride
        last = min(first + stride - 1, len(splitters))
        end = (
            bisect_left(sorted_keys, splitters[last], start)
            if last < len(splitters)
            else len(sorted_keys)
        )
        numbers, tails = front_code(sorted_keys[start:end], sorted_locations[start:end])
        chunks.append(
            {
                "range": first + zlib.crc32(numbers) % (last - first + 1),
                "numbers": numbers,
                "tails": tails,
            }
        )
        start = end

    duplicate_indices = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    if len(duplicate_indices):
        spans = _merge_adjacent_blocks(
            places[duplicate_indices],
            np.array([len(keys[i]) - 1 for i in duplicate_indices]),
        ).tobytes()
        chunks.append(
            {"range": zlib.crc32(spans) % (len(splitters) + 1), "spans": spans}
        )
    return pa.RecordBatch.from_pylist(chunks, _RUN_CHUNK_SCHEMA)


def _sort_runs(
    batches: Iterator[pa.RecordBatch],
    sampling: SuffixSampling,
    splitters: Broadcast,
    stride: int,
    run_bytes: int,
) -> Iterator[pa.RecordBatch]:
    keys, locations, buffered_bytes = [], [], 0
    for batch in batches:
        for location, value in zip(
            np.column_stack([batch[name] for name, _ in _LOCATION_FIELDS]),
            batch["data"],
        ):
            data = value.as_py()
            for offset in range(0, len(data) - sampling.window + 1, WINDOWS_PER_BATCH):
                block_keys, starts = sampling.blocks(
                    data[offset : offset + WINDOWS_PER_BATCH + sampling.window - 1]
                )
                keys += block_keys
                locations.append(location + np.outer(starts + offset, (0, 0, 1)))
                buffered_bytes += sum(map(len, block_keys))
                if buffered_bytes >= run_bytes:
                    yield _sort_and_partition_run(
                        keys, np.concatenate(locations), splitters.value, stride
                    )
                    keys, locations, buffered_bytes = [], [], 0
    if keys:
        yield _sort_and_partition_run(
            keys, np.concatenate(locations), splitters.value, stride
        )


def _merge_run_chunks(chunks: list[dict]) -> tuple[Iterator[Entry], np.ndarray]:
    """Merge run chunks, returning the sorted entries and the locations their row indices refer to.

    The chunks themselves are sorted first so that the output is deterministic across task retries.
    """
    runs = []
    locations = [np.zeros((0, len(_LOCATION_FIELDS)), np.int64)]
    row_count = 0
    for numbers, tails in sorted(
        (chunk["numbers"], chunk["tails"]) for chunk in chunks if chunk["numbers"]
    ):
        entries, values = read_run(numbers, tails, len(_LOCATION_FIELDS), row_count)
        runs.append(entries)
        locations.append(values)
        row_count += len(values)
    return decode_run(runs), np.concatenate(locations)


def _merge_and_repartition(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, stride: int
) -> Iterator[pa.RecordBatch]:
    chunks = [chunk for batch in batches for chunk in batch.to_pylist()]
    yield pa.RecordBatch.from_pylist(
        [chunk for chunk in chunks if chunk["spans"]], _RUN_CHUNK_SCHEMA
    )
    entries, locations = _merge_run_chunks(chunks)
    if len(locations):
        keys, _, row_indices = map(list, zip(*entries))
        yield _sort_and_partition_run(
            keys, locations[row_indices], splitters.value, stride
        )


def _group_by_core(entries: Iterator[Entry], core_bytes: int) -> Iterator[list[Entry]]:
    """Group consecutive sorted entries whose keys share a prefix of ``core_bytes`` bytes."""
    group = []
    for entry in entries:
        if entry[1] < core_bytes and group:
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _resolve_group(
    group: list[Entry], sampling: SuffixSampling, most_blocks: int
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Yield findings for blocks that share a core: row index, span within the block, and block text if unresolved."""
    indices_by_key = {}
    for key, _, row_index in group:
        indices_by_key.setdefault(key, []).append(row_index)
    for key, row_indices in indices_by_key.items():
        if len(row_indices) > 1:
            yield from ((row_index, 0, len(key) - 1, None) for row_index in row_indices)
    if len(indices_by_key) > most_blocks:
        yield from (
            (row_indices[0], 0, len(key) - 1, block_text(key))
            for key, row_indices in indices_by_key.items()
        )
    elif len(indices_by_key) > 1:
        for row_indices, spans in zip(
            indices_by_key.values(), sampling.shared_windows(list(indices_by_key))
        ):
            yield from ((row_indices[0], start, end, None) for start, end in spans)


def _merge_range(
    batches: Iterator[pa.RecordBatch],
    sampling: SuffixSampling,
    divided_cores: set[bytes],
    most_blocks: int,
) -> Iterator[pa.RecordBatch]:
    chunks = [chunk for batch in batches for chunk in batch.to_pylist()]
    spans = np.frombuffer(
        b"".join(chunk["spans"] or b"" for chunk in chunks), np.int64
    ).reshape(-1, 4)
    yield pa.record_batch(
        [*spans.T, pa.nulls(len(spans), pa.binary())], _FINDING_SCHEMA
    )

    entries, locations = _merge_run_chunks(chunks)
    findings = []
    for group in _group_by_core(entries, sampling.core):
        if divided_cores and group[0][0][: sampling.core] in divided_cores:
            findings += _resolve_group(group, sampling, most_blocks=0)
        elif len(group) > 1:
            findings += _resolve_group(group, sampling, most_blocks)
    if findings:
        row_indices, starts, ends, texts = map(list, zip(*findings))
        ids, versions, offsets = locations[row_indices].T
        yield pa.record_batch(
            [
                ids,
                versions,
                offsets + starts,
                offsets + ends,
                pa.array(texts, pa.binary()),
            ],
            _FINDING_SCHEMA,
        )


def _sort_and_resolve(
    segments: DataFrame, total_bytes: int, sampling: SuffixSampling, limits: TaskLimits
) -> DataFrame:
    """Run one distributed sort of the sampled suffixes and return the duplicate spans and unresolved blocks."""
    sc = segments.sparkSession.sparkContext
    range_bytes = max(
        min(limits.range_bytes, total_bytes // sc.defaultParallelism),
        total_bytes // MAX_RANGES,
    )
    splitters = _splitters(segments, sampling, range_bytes)
    num_ranges = len(splitters) + 1
    splitters_bc = sc.broadcast(splitters)
    chunk_schema = from_arrow_schema(_RUN_CHUNK_SCHEMA)

    stride = 1
    while stride * limits.fan_out < num_ranges:
        stride *= limits.fan_out
    sort = partial(
        _sort_runs,
        sampling=sampling,
        splitters=splitters_bc,
        stride=stride,
        run_bytes=limits.run_bytes,
    )
    chunks_df = segments.mapInArrow(sort, chunk_schema).repartitionById(
        num_ranges, "range"
    )
    while stride := stride // limits.fan_out:
        refine = partial(_merge_and_repartition, splitters=splitters_bc, stride=stride)
        chunks_df = chunks_df.mapInArrow(refine, chunk_schema).repartitionById(
            num_ranges, "range"
        )

    divided_cores = {
        key[: sampling.core] for key in splitters if len(key) > sampling.core
    }
    merge = partial(
        _merge_range,
        sampling=sampling,
        divided_cores=divided_cores,
        most_blocks=limits.most_blocks,
    )
    return chunks_df.mapInArrow(merge, from_arrow_schema(_FINDING_SCHEMA))


def _find_repeated_spans(
    segments: DataFrame, window: int, limits: TaskLimits
) -> DataFrame:
    """Return (id, version, start, end) spans that together cover exactly the repeated windows in ``segments``."""
    remaining_bytes = segments.agg(F.sum(length("data"))).first()[0] or 0
    resolved_dfs = []
    for sampling in iter_sampling_levels(window):
        findings_df, metrics = materialize_with_metrics(
            _sort_and_resolve(segments, remaining_bytes, sampling, limits),
            "suffix-findings",
            F.sum(length("data")).alias("open_bytes"),
        )
        resolved_dfs.append(findings_df.where(col("data").isNull()).drop("data"))
        segments = findings_df.where(col("data").isNotNull()).drop("end")
        remaining_bytes = metrics["open_bytes"]
        if not remaining_bytes:
            break
    return reduce(DataFrame.unionByName, resolved_dfs)


def _remove_spans(data: bytes, spans: list[list[int]] | None) -> tuple | None:
    if spans is None:
        return None
    merged_spans = merge_spans(spans)
    kept_bytes = replace_spans(data, merged_spans, b"")
    return (
        merged_spans,
        total_span_length(merged_spans),
        kept_bytes,
        kept_bytes.decode(errors="ignore"),
    )


def _deduplicate_document(spans: Column) -> Column:
    """Remove ``spans`` from a document's text. Only texts with spans to remove are passed to the Python UDF."""
    text = coalesce("text", lit(""))
    return struct(
        make_row_udf(_remove_spans, _REMOVAL_TYPE)(
            when(spans.isNotNull(), text.cast("binary")), spans
        ).alias("cut"),
        text.alias("text"),
    )


def _build_result_struct(remains: Column) -> Column:
    removal, text = remains["cut"], remains["text"]
    return struct(
        octet_length(text).cast("long").alias("n_bytes"),
        coalesce(removal["removed"], lit(0)).alias("n_removed"),
        coalesce(removal["spans"], array()).alias("removed_spans"),
        coalesce(removal["data"], text.cast("binary")).alias("kept_bytes"),
        coalesce(removal["text"], text).alias("kept_text"),
    )


def remove_repeated_substrings(
    documents: DataFrame, window: int = 200, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the input.

    All occurrences are removed, including overlapping ones and those within a single document; matches never cross
    document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged UTF-8 byte ranges), ``kept_bytes``
    and ``kept_text``, which also drops any partially removed character. Existing columns with these names are
    overwritten. Nothing is removed from null, empty or short texts, duplicate rows count as repeats of each other,
    and null IDs are allowed.
    """
    if window < NGRAM_BYTES:
        raise ConfigurationError(f"a window needs at least {NGRAM_BYTES} bytes")
    segments = (
        documents.where(octet_length("text") >= window)
        .select(document_key().alias("key"), col("text").cast("binary").alias("data"))
        .select("key.*", lit(0).cast("long").alias("start"), "data")
    )
    spans_df = (
        _find_repeated_spans(segments, window, limits)
        .groupBy(struct("id", "version"))
        .agg(collect_set(array("start", "end")))
    )
    return join_findings(
        documents,
        spans_df,
        lambda doc_spans: let(_deduplicate_document(doc_spans), _build_result_struct),
    )
