"""Utilities for text spans, represented as half-open intervals."""

from collections.abc import Iterable
from typing import AnyStr

import pyarrow as pa

Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def total_span_length(spans: list[Span]) -> int:
    """Return the total length of disjoint spans."""
    return sum(end - start for start, end in spans)


def replace_spans(text: AnyStr, spans: list[Span], replacement: AnyStr) -> AnyStr:
    """Replace each span of ``text`` with ``replacement``. Spans must be sorted and disjoint."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return replacement.join(text[start:end] for start, end in zip(starts, ends))
