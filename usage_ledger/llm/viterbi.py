"""Batched Viterbi decoding."""

import numpy as np

from usage_ledger.llm.batches import lengths_to_offsets


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each item's label on the highest-scoring path, subtracting ``switch_penalty`` for each label change.

    ``scores`` has one row per item and one column per label, and holds the concatenated sequences of the given
    ``lengths``. Ties are broken by keeping the same label, then by choosing the lower label.
    """
    # Pack items in time-major order, longest sequence first, so each time step is one contiguous slice.
    longest_first = np.argsort(-lengths, kind="stable")
    positions = np.arange(lengths.max(initial=0))
    batch_sizes = np.searchsorted(-lengths[longest_first], -positions)
    offsets = lengths_to_offsets(batch_sizes)
    packed_idx = np.arange(len(scores))
    source_idx = lengths_to_offsets(lengths)[longest_first][
        packed_idx - np.repeat(offsets[:-1], batch_sizes)
    ] + np.repeat(positions, batch_sizes)
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()))

    path_scores = scores[source_idx]
    for prev_start, start, count in steps:
        prev_scores = path_scores[prev_start : prev_start + count]
        prev_scores -= prev_scores.max(axis=1, keepdims=True)
        path_scores[start : start + count] += np.maximum(prev_scores, -switch_penalty)

    path = path_scores.argmax(axis=1)
    keep_label = path_scores >= -switch_penalty
    for prev_start, start, count in reversed(steps):
        next_labels = path[start : start + count]
        np.copyto(
            path[prev_start : prev_start + count],
            next_labels,
            where=keep_label[packed_idx[prev_start : prev_start + count], next_labels],
        )

    labels = np.empty_like(path)
    labels[source_idx] = path
    return labels
