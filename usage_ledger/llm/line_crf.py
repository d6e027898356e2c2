"""A linear-chain conditional random field (CRF) that labels the lines of a text as content or boilerplate.

With two labels, the transition weights reduce to a single label switch penalty plus a bias and weights for the
first and last lines, so the model is parameterized that way.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from usage_ledger.llm.fitting import minimize, sigmoid
from usage_ledger.llm.viterbi import viterbi_decode

LINES_PER_CHAIN = 16
PRIOR_STRENGTH = 2.0
MAX_NOTICE_WORDS = 40

# Common phrases in legal notices and website boilerplate.
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|copyright|cookies|licen[cs]e|log in|privacy policy|read more|sign (in|up)|subscribe"
    "|terms of (service|use)"
)
_SENTENCE_TERMINATORS = tuple('.?!…。？！"”»')
_MARKUP_CHARS = b"#$%&*+<=>[\\]^_`{}~"
_DIGITS = b"0123456789"


@dataclass(frozen=True)
class LineModel:
    """Feature weights for the log odds that a line is content, and the penalty for switching labels."""

    weights: Mapping[str, float]
    switch_penalty: float

    def content_lines(
        self, features: np.ndarray, line_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of content lines from Viterbi decoding. ``line_counts`` gives the number of lines per text."""
        logits = features @ np.array([self.weights[name] for name in FEATURES])
        return (
            viterbi_decode(
                np.column_stack([logits, np.zeros_like(logits)]),
                line_counts,
                self.switch_penalty,
            )
            == 0
        )


# The fallback when there are no labels, and the prior for features the training data doesn't constrain.
DEFAULT_LINE_MODEL = LineModel(
    weights={
        "bias": 0.0,
        "length": 2.0,
        "ends_sentence": 1.5,
        "capitals": -4.0,
        "markup": -6.0,
        "digits": -3.0,
        "bars": -10.0,
        "exclamations": -4.0,
        "repeated_words": -6.0,
        "repeated_line": -3.0,
        "notice": -5.0,
        "header": -0.3,
        "footer": -0.3,
    },
    switch_penalty=1.0,
)
FEATURES = tuple(DEFAULT_LINE_MODEL.weights)


def extract_line_features(lines: Sequence[str]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES``, each in [0, 1], for the lines of one text. Lines must be non-blank."""
    rows, seen, has_body = [], set(), len(lines) > 2
    for index, line in enumerate(map(str.strip, lines)):
        words, encoded = line.split(), line.encode()
        num_words = len(words)
        rows.append(
            (
                1.0,
                min(1.0, math.log(num_words) / 4),
                line.endswith(_SENTENCE_TERMINATORS),
                sum(map(str.isupper, words)) / (num_words + 1),
                min(
                    1.0,
                    (len(encoded) - len(encoded.translate(None, _MARKUP_CHARS)))
                    / (num_words + 1),
                ),
                1 - len(encoded.translate(None, _DIGITS)) / len(encoded),
                min(1.0, line.count("|") / num_words),
                min(1.0, line.count("!") / (num_words + 1)),
                (1 - len(set(words)) / num_words) ** 2,
                line in seen,
                num_words <= MAX_NOTICE_WORDS
                and _NOTICE_PATTERN.search(line.lower()) is not None,
                has_body and index == 0,
                has_body and index == len(lines) - 1,
            )
        )
        seen.add(line)
    return rows


def _forward_messages(logits: np.ndarray, switch_penalty: float) -> np.ndarray:
    """Compute the contribution of all preceding lines to each line's log odds. Each column is one chain."""
    messages = np.zeros_like(logits)
    for index in range(1, len(logits)):
        prev_logits = logits[index - 1] + messages[index - 1]
        messages[index] = np.logaddexp(prev_logits, -switch_penalty) - np.logaddexp(
            prev_logits - switch_penalty, 0
        )
    return messages


def compute_marginals(
    logits: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probabilities that each line is content and that the label switches after it."""
    forward = logits + _forward_messages(logits, switch_penalty)
    backward = logits + _forward_messages(logits[::-1], switch_penalty)[::-1]
    switch_scores = np.logaddexp(forward[:-1], backward[1:]) - switch_penalty
    same_label_scores = np.logaddexp(forward[:-1] + backward[1:], 0)
    return sigmoid(forward + backward - logits), sigmoid(
        switch_scores - same_label_scores
    )


def fit_line_model(
    features: np.ndarray,
    is_content: np.ndarray,
    prior_model: LineModel = DEFAULT_LINE_MODEL,
) -> LineModel:
    """Fit a MAP estimate to a sequence of labelled lines, with a Gaussian prior centered on ``prior_model``."""
    num_chains = len(is_content) // LINES_PER_CHAIN
    if not num_chains or is_content.all() or not is_content.any():
        return prior_model
    line_indices = (
        np.arange(num_chains * LINES_PER_CHAIN).reshape(num_chains, LINES_PER_CHAIN).T
    )
    features, is_content = features[line_indices.ravel()], is_content[line_indices]
    num_switches = np.count_nonzero(is_content[1:] != is_content[:-1])
    prior = np.array(
        [*(prior_model.weights[name] for name in FEATURES), prior_model.switch_penalty]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        content_probs, switch_probs = compute_marginals(
            (features @ weights[:-1]).reshape(is_content.shape), weights[-1]
        )
        gradient = np.append(
            (content_probs - is_content).ravel() @ features,
            num_switches - switch_probs.sum(),
        )
        return gradient + PRIOR_STRENGTH * (weights - prior)

    *weights, penalty = (
        minimize(compute_gradient, prior, np.append(np.full(len(FEATURES), -np.inf), 0))
        .round(3)
        .tolist()
    )
    return LineModel(dict(zip(FEATURES, weights)), penalty)
