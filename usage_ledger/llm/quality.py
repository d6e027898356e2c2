"""Document quality rules based on word count, repetition and the share of non-boilerplate content."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, struct, xxhash64

from usage_ledger.llm.batches import lengths_to_offsets, make_sliced_udf, make_row_udf
from usage_ledger.llm.documents import sample_labelled_documents, expand_struct
from usage_ledger.llm.line_crf import (
    FEATURES,
    DEFAULT_LINE_MODEL,
    LineModel,
    fit_line_model,
    extract_line_features,
)
from usage_ledger.llm.spans import total_span_length, merge_spans

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
PASSAGE_LINES = 3

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("boilerplate_lines", pa.list_(pa.int32())),
        ("content_share", "f8"),
    ]
)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_NGRAM_SIZE))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    return total_span_length(
        merge_spans(
            (start, start + REPEAT_NGRAM_SIZE)
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
        )
    )


def _compute_text_counts(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(encoded) + sum(map(len, words)),
        len(encoded) - len(encoded.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _get_non_blank_lines(text: str) -> dict[int, str]:
    return {index: line for index, line in enumerate(text.split("\n")) if line.strip()}


def _compute_metrics(texts: list[str], model: LineModel) -> pa.Array:
    lines_per_text = [_get_non_blank_lines(text) for text in texts]
    features = np.array(
        [
            row
            for lines in lines_per_text
            for row in extract_line_features(lines.values())
        ]
    ).reshape(-1, len(FEATURES))
    line_counts = np.array([len(lines) for lines in lines_per_text], np.int64)
    content_mask = model.content_lines(features, line_counts).tolist()
    rows = []
    for text, lines, (start, end) in zip(
        texts, lines_per_text, itertools.pairwise(lengths_to_offsets(line_counts))
    ):
        boilerplate_indices = [
            index
            for index, is_content in zip(lines, content_mask[start:end])
            if not is_content
        ]
        content_share = (
            1
            - sum(len(lines[index]) for index in boilerplate_indices)
            / sum(map(len, lines.values()))
            if lines
            else 0.0
        )
        rows.append((*_compute_text_counts(text), boilerplate_indices, content_share))
    return pa.array(rows, _METRICS_TYPE)


def assess_quality(
    documents: DataFrame,
    model: LineModel = DEFAULT_LINE_MODEL,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document, in one pass without a shuffle.

    Words are split on ASCII whitespace. Adds the following columns, replacing any of the same name:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, characters in words, and ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``boilerplate_lines``: zero-based indices of the lines labelled boilerplate by Viterbi decoding of ``model``;
    - ``content_share``: the fraction of characters in non-blank lines that belong to content lines;
    - ``kept``: whether the base rules pass and the content share is at least ``min_content_share``.

    A null or empty text scores 0 on every metric and isn't kept. Each row, including duplicates, is evaluated on its
    text alone.
    """
    with_metrics = expand_struct(
        documents,
        make_sliced_udf(
            lambda texts: _compute_metrics(texts.to_pylist(), model), _METRICS_TYPE
        )("text"),
    )
    num_words = col("n_words")
    base_failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    passes_checks = ~base_failed & (col("content_share") >= min_content_share)
    return expand_struct(
        with_metrics,
        struct(base_failed.alias("base_failed"), passes_checks.alias("kept")),
    )


def _extract_passage_features(text: str) -> list[np.ndarray]:
    features = np.array(
        extract_line_features(_get_non_blank_lines(text).values()), np.float32
    )
    return [
        features[start : start + PASSAGE_LINES].ravel()
        for start in range(0, len(features), PASSAGE_LINES)
    ]


def train_line_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> LineModel:
    """Train the line model from the document-level labels in ``labels.quality``.

    Lines inherit their document's label. Three-line passages are shuffled into one sequence so that the model also
    sees transitions between content and boilerplate. ``max_examples`` caps both the sampled documents and the
    passages used. Returns ``DEFAULT_LINE_MODEL`` unless both classes are present.
    """
    passage_features = make_row_udf(
        _extract_passage_features, pa.list_(pa.list_(pa.float32()))
    )("text")
    examples = (
        sample_labelled_documents(documents, labels, "quality", max_examples)
        .select(
            "doc_id",
            "label",
            posexplode(passage_features).alias("position", "features"),
        )
        .orderBy(xxhash64("doc_id", "position"))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    line_counts = pc.list_value_length(examples["features"]).to_numpy() // len(FEATURES)
    return fit_line_model(
        features.astype(float), np.repeat(examples["label"].to_numpy(), line_counts)
    )
