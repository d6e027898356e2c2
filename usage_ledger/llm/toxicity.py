"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log

from usage_ledger.llm.batches import make_row_udf, slice_by_size
from usage_ledger.llm.documents import sample_labelled_documents, expand_struct
from usage_ledger.llm.fitting import minimize, sigmoid
from usage_ledger.llm.folding import TextNormalizer
from usage_ledger.workspace import materialize_with_metrics, scratch_scope

PIVOT_WORDS = 100
STEM_LENGTHS = range(3, 11)
MIN_TOXIC_DOCUMENTS = 3
MIN_RATE_RATIO = 4
SPARSITY, PULL_TO_START = 0.8, 0.01

_MATCHES_TYPE = pa.struct(
    [("entries", pa.list_(pa.int32())), ("amounts", pa.list_(pa.float64()))]
)
_SCORE_TYPE = pa.struct(
    [("score", pa.float64()), ("toxic_terms", pa.list_(pa.string()))]
)


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems (``idiot*``), weighted by the log odds each adds to ``bias`` in a short text.

    Matches contained in one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


# Common abusive English terms, with exceptions for harmless phrases that contain them.
ENGLISH_ABUSE_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "fuck*", "go to hell", "kill yourself"],
            8.0,
        ),
        **dict.fromkeys(
            [
                "idiot*",
                "imbecile*",
                "loser",
                "losers",
                "moron*",
                "scum",
                "scumbag*",
                "stupid",
            ],
            6.0,
        ),
        **dict.fromkeys(
            [
                "disgusting",
                "dumb",
                "hate you",
                "jerk",
                "pathetic",
                "shut up",
                "trash",
                "worthless",
            ],
            3.0,
        ),
    },
    exceptions=(
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag*",
        "trash can*",
    ),
)


class _LexiconMatcher:
    """Finds lexicon entries in a text. If several entries normalize to the same pattern, the first is reported."""

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer):
        self._fold = normalizer
        self._automaton = ahocorasick.Automaton()
        for index, entry in [
            *((None, phrase) for phrase in lexicon.exceptions),
            *enumerate(lexicon.weights),
        ]:
            pattern = (
                normalizer(entry).rstrip() if entry.endswith("*") else normalizer(entry)
            )
            if pattern.strip() and pattern not in self._automaton:
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[list[int], list[float]]:
        """Return the indices of the matched entries and their length-normalized counts."""
        normalized = self._fold(text)
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        counts, exception_end = Counter(), -1
        for _, is_entry, end, index in sorted(
            (end - size, i is not None, end, i) for end, (i, size) in matches
        ):
            if not is_entry:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[index] += 1
        length_norm = math.sqrt(1 + (normalized.count(" ") - 1) / PIVOT_WORDS)
        return list(counts), [count / length_norm for count in counts.values()]


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE_LEXICON
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``toxic_terms``, in one pass without a shuffle.

    Match weights are summed and divided by ``sqrt(1 + word_count / PIVOT_WORDS)``. A text with no matches,
    including a null or empty one, is scored from the lexicon's bias alone. Rows are scored independently, so
    duplicates and nulls in other columns have no effect. Existing ``score`` and ``toxic_terms`` columns are replaced.
    """
    matcher = _LexiconMatcher(lexicon, TextNormalizer())
    entries = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_text(text: str) -> tuple[float, list[str]]:
        indices, frequencies = matcher(text)
        log_odds = lexicon.bias + sum(
            weights[index] * frequency for index, frequency in zip(indices, frequencies)
        )
        return sigmoid(log_odds), [entries[index] for index in indices]

    return expand_struct(documents, make_row_udf(score_text, _SCORE_TYPE)("text"))


def _select_discriminative_terms(
    sample: DataFrame, normalizer: TextNormalizer, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems most strongly associated with toxic documents, ranked by log-likelihood ratio."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                doc_freq, toxic_freq = Counter(), Counter()
                for text, label in zip(*batch[row_slice].to_pydict().values()):
                    words = set(normalizer(text).split())
                    terms = words | {
                        word[:size] + "*"
                        for size in STEM_LENGTHS
                        for word in words
                        if len(word) >= size
                    }
                    doc_freq.update(terms)
                    toxic_freq.update(terms if label else ())
                if doc_freq:
                    counts = {
                        "term": list(doc_freq),
                        "seen": list(doc_freq.values()),
                        "toxic": [toxic_freq[term] for term in doc_freq],
                    }
                    yield pa.record_batch(counts)

    n_docs, n_toxic = col("seen"), col("toxic")
    n_clean = n_docs - n_toxic
    llr = n_toxic * log(n_toxic / n_docs / toxic_rate) + n_clean * log(
        (n_clean + 1e-9) / n_docs / (1 - toxic_rate)
    )
    top_terms = (
        sample.select("text", "label")
        .mapInArrow(count_document_frequencies, "term string, seen long, toxic long")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter(n_toxic >= MIN_TOXIC_DOCUMENTS)
        .filter(n_toxic / toxic_rate >= MIN_RATE_RATIO * n_clean / (1 - toxic_rate))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _fit_lexicon_weights(lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit a logistic regression with non-negative weights and an L1 penalty on those initialized to zero."""
    labels = examples["label"].to_numpy()
    row_idx = pc.list_parent_indices(examples["entries"].combine_chunks()).to_numpy()
    entry_idx, frequencies = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("entries", "amounts")
    )
    initial_weights = np.array([*lexicon.weights.values(), lexicon.bias])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(row_idx, weights[entry_idx] * frequencies, len(labels))
            )
            - labels
        )
        grad = np.append(
            np.bincount(
                entry_idx, errors[row_idx] * frequencies, len(initial_weights) - 1
            ),
            errors.sum(),
        )
        return (
            grad
            + PULL_TO_START * (weights - initial_weights)
            + SPARSITY * (initial_weights == 0)
        )

    *weights, bias = (
        minimize(
            compute_gradient,
            initial_weights,
            np.append(np.zeros(len(initial_weights) - 1), -np.inf),
        )
        .round(3)
        .tolist()
    )
    return Lexicon(
        {term: weight for term, weight in zip(lexicon.weights, weights) if weight},
        lexicon.exceptions,
        bias,
    )


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_ABUSE_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
) -> Lexicon:
    """Extend a lexicon with up to ``max_terms`` words and stems, and fit all its weights to ``labels.toxic``.

    Uses at most ``max_examples`` labelled documents. Returns ``base_lexicon`` unless the sample has both classes.
    """
    with scratch_scope(documents.sparkSession):
        sample, metrics = materialize_with_metrics(
            sample_labelled_documents(documents, labels, "toxic", max_examples),
            "labelled-texts",
            avg(col("label").cast("int")).alias("toxic_share"),
        )
        if metrics["toxic_share"] in (None, 0, 1):
            return base_lexicon
        normalizer = TextNormalizer()
        terms = _select_discriminative_terms(
            sample, normalizer, metrics["toxic_share"], max_terms
        )
        extended = replace(
            base_lexicon,
            weights={
                **base_lexicon.weights,
                **{term: base_lexicon.weights.get(term, 0.0) for term in terms},
            },
        )
        examples = expand_struct(
            sample,
            make_row_udf(_LexiconMatcher(extended, normalizer), _MATCHES_TYPE)("text"),
        ).drop("text")
        return _fit_lexicon_weights(extended, examples.toArrow().sort_by("doc_id"))
