"""Corpus-wide deduplication of multi-line passages, using only native Spark expressions.

Each sliding window of lines is hashed, and a single aggregation finds the first occurrence of each hash. These
positions are joined back to their documents, and all other windows are duplicates. The hash is never a join key,
so a window that appears in every document adds only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.documents import document_key, let, join_findings

WHITESPACE_CHARS = " \t\r\x0b\x0c"


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE_CHARS))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE_CHARS}]")


def _index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _window_hashes(window_lines: int) -> Column:
    """Return a 128-bit hash per window, wide enough to avoid collisions across trillions of windows."""

    def hash_windows(line_hashes: Column) -> Column:
        starts = _index_range(size(line_hashes) - window_lines + 1)
        return transform(
            starts,
            lambda start: unhex(
                md5(array_join(F.slice(line_hashes, start + 1, window_lines), ""))
            ),
        )

    return let(
        transform(
            F.filter(_lines(), _is_non_blank), lambda line: md5(_trim_line(line))
        ),
        hash_windows,
    )


def _duplicate_line_indices(
    lines: Column, first_positions: Column, window_lines: int
) -> Column:
    """Return the sorted indices of lines covered by any window that is not a first occurrence."""

    def find_duplicates(non_blank_indices: Column) -> Column:
        duplicate_starts = array_except(
            _index_range(size(non_blank_indices) - window_lines + 1), first_positions
        )
        ranges = transform(
            duplicate_starts,
            lambda i: sequence(
                non_blank_indices[i], non_blank_indices[i + window_lines - 1]
            ),
        )
        return array_distinct(flatten(ranges))

    return let(
        F.filter(_index_range(size(lines)), lambda index: _is_non_blank(lines[index])),
        find_duplicates,
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    next_indices = transform(removed_indices, lambda index: index + 1)
    starts = array_except(removed_indices, next_indices)
    ends = array_except(next_indices, removed_indices)
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    kept_lines = transform(
        array_except(_index_range(size(lines)), removed_indices),
        lambda index: lines[index],
    )
    return struct(
        when(col("text") != "", size(lines)).otherwise(0).cast("long").alias("n_lines"),
        size(removed_indices).cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
        array_join(kept_lines, "\n").alias("kept_text"),
    )


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of ``window_lines`` lines that duplicates an earlier one, ordered by document and position.

    Windows overlap and are evaluated against the original input. Comparison ignores leading and trailing whitespace.
    Blank lines don't count toward the window size and are removed only if they fall inside a removed window.

    Adds ``n_lines``, ``n_removed_lines``, ``removed_spans`` (merged, zero-based line ranges) and ``kept_text``,
    replacing any columns of the same name. A null or empty text has no lines. Rows with the same id and text are
    treated as one document and get the same result; other ties on id are broken by text hash, and null ids sort last.
    """
    if window_lines < 1:
        raise ConfigurationError("a window needs at least one line")
    first_occurrences = (
        documents.select(document_key().alias("key"), "text")
        .select(
            "key", posexplode(_window_hashes(window_lines)).alias("position", "hash")
        )
        .groupBy("hash")
        .agg(F.min(struct("key", "position")).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.position"))
    )

    def build_fields(first_positions: Column) -> Column:
        def deduplicate_lines(lines: Column) -> Column:
            removed_indices = _duplicate_line_indices(
                lines, coalesce(first_positions, array()), window_lines
            )
            return let(removed_indices, lambda indices: _remove_lines(lines, indices))

        return let(_lines(), deduplicate_lines)

    return join_findings(documents, first_occurrences, build_fields)
