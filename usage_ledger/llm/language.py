"""Language identification with span-level labels for multilingual text.

Each word's script restricts its candidates to the languages that use that script. Naive Bayes over character
n-grams scores the candidates, and Viterbi decoding with a language switch penalty converts the scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    make_sliced_udf,
    slice_by_size,
)
from usage_ledger.llm.documents import expand_struct
from usage_ledger.llm.scripts import (
    SCRIPT_COUNT,
    Words,
    build_script_table,
    split_words,
)
from usage_ledger.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.02
BACKGROUND_WEIGHT = 0.01
EXCLUDED_LOG_PROB = -1000.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams and a per-script candidate mask, each with one column per language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash bucket and word index of every n-gram in the distinct words, including word boundaries."""
    padded = np.insert(words.letters, np.repeat(words.offsets, 2)[1:-1], 0).astype(
        np.uint64
    )
    word_ids = np.repeat(np.arange(len(words.script)), np.diff(words.offsets) + 2)
    hashes = np.zeros(len(padded) + 1, np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + padded[offset:] + np.uint64(1)) * _HASH_MULTIPLIER
        in_word = word_ids[offset:] == word_ids[: len(hashes)]
        yield (hashes[in_word] >> np.uint64(64 - BUCKET_BITS)).astype(
            np.int64
        ), word_ids[offset:][in_word]


def _count_features(examples: DataFrame, languages: list[str]) -> np.ndarray:
    """Return one row per language: n-gram counts per hash bucket, followed by letter counts per script."""
    script_table = build_script_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), NUM_BUCKETS + SCRIPT_COUNT))
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(pc.binary_length(batch["text"]))
        ):
            words = split_words(chunk["text"], script_table)
            buckets, word_ids = map(np.concatenate, zip(*_hash_ngrams(words)))
            language_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()[
                words.text
            ]
            for language_id in np.unique(language_ids):
                word_counts = np.bincount(
                    words.spelling[language_ids == language_id],
                    minlength=len(words.script),
                )
                counts[language_id, :NUM_BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], NUM_BUCKETS
                )
                counts[language_id, NUM_BUCKETS:] += np.bincount(
                    words.script, word_counts * np.diff(words.offsets), SCRIPT_COUNT
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
        )

    totals = (
        examples.mapInArrow(count_partition, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros((len(languages), NUM_BUCKETS + SCRIPT_COUNT))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of all documents with non-null ``text`` and ``lang``.

    The model has a fixed size per language, and exceeding ``MAX_LANGUAGES`` raises ``ConfigurationError``. A model
    trained on no documents labels every text as undetermined.
    """
    examples = documents.select("lang", "text").filter(col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ConfigurationError(f"a model holds at most {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel(
            (),
            np.zeros((NUM_BUCKETS, 0), np.float32),
            np.zeros((SCRIPT_COUNT, 0), bool),
        )

    ngram_counts, letter_counts = np.split(
        _count_features(examples.dropna(), languages).T, [NUM_BUCKETS]
    )
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    background_probs = ngram_probs.mean(axis=1, keepdims=True) + 1 / NUM_BUCKETS
    candidates = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    # If no language uses a script, keep all languages as candidates for it.
    candidates |= ~candidates.any(axis=1, keepdims=True)
    gram_scores = np.log(ngram_probs + BACKGROUND_WEIGHT * background_probs).astype(
        np.float32, order="C"
    )
    return LanguageModel(tuple(languages), gram_scores, candidates)


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return a row of log likelihoods per word occurrence, scoring each distinct word only once."""
    scores = np.zeros((len(words.script), len(model.languages)), np.float32)
    for buckets, word_ids in _hash_ngrams(words):
        word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        scores[word_ids[word_starts]] += (
            np.add.reduceat(model.gram_scores.take(buckets, axis=0), word_starts)
            / MAX_NGRAM_LENGTH
        )
    scores[~model.candidates[words.script]] = -np.inf
    return np.maximum(
        scores - scores.max(axis=1, keepdims=True), EXCLUDED_LOG_PROB
    ).take(words.spelling, axis=0)


def _build_language_spans(
    words: Words, labels: np.ndarray, language_codes: pa.Array, num_texts: int
) -> pa.Array:
    span_keys = words.text * len(language_codes) + labels
    first_indices = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(span_keys, append=-1))
    columns = [
        words.start[first_indices],
        words.end[last_indices],
        language_codes.take(labels[first_indices]),
    ]
    offsets = lengths_to_offsets(
        np.bincount(words.text[first_indices], minlength=num_texts)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    )


def _identify_batch(
    texts: pa.Array,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.Array:
    num_texts = len(texts)
    num_langs = len(model.languages)
    words = split_words(texts, script_table)
    scores = _score_words(words, model)
    labels = viterbi_decode(
        scores, np.bincount(words.text, minlength=num_texts), switch_penalty
    )

    letter_counts = np.bincount(
        words.text * num_langs + labels, words.end - words.start, num_texts * num_langs
    ).reshape(num_texts, num_langs)
    predicted = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    matches_prediction = labels == predicted[words.text]
    log_likelihoods = np.column_stack(
        [
            np.bincount(words.text, column * matches_prediction, num_texts)
            for column in scores.T
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(num_texts), predicted] / likelihoods.sum(axis=1)

    language_codes = pa.array([*model.languages, UNDETERMINED])
    columns = [
        language_codes.take(np.where(total_letters > 0, predicted, num_langs)),
        confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        _build_language_spans(words, labels, language_codes, num_texts),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``lang_spans`` (code point offsets), ``lang_pred`` and ``score`` to each document without a shuffle.

    The predicted language is the one with the most letters, with ties broken by sort order. The score is its share of
    the letters times its probability given the words in its spans. A null text or one without letters is labelled
    ``und`` with score 0 and no spans. Results depend only on the text, so duplicate rows get identical results.
    The added columns replace any existing columns of the same name.
    """
    if not model.languages:
        undetermined_udf = make_sliced_udf(
            lambda texts: pa.array(
                [(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE
            ),
            _PREDICTION_TYPE,
        )
        return expand_struct(documents, undetermined_udf("text"))
    script_table = build_script_table()
    slice_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.languages))
    identify_udf = make_sliced_udf(
        lambda texts: _identify_batch(texts, model, script_table, switch_penalty),
        _PREDICTION_TYPE,
        slice_bytes,
    )
    return expand_struct(documents, identify_udf("text"))
