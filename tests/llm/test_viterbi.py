import itertools

import numpy as np
import pytest

from usage_ledger.llm.batches import lengths_to_offsets
from usage_ledger.llm.viterbi import viterbi_decode


def path_score(scores, path, penalty):
    return sum(
        row[label] for row, label in zip(scores, path)
    ) - penalty * np.count_nonzero(np.diff(path))


@pytest.mark.parametrize("penalty", [0, 0.7, 2, 50])
def test_decoded_path_is_optimal(penalty):
    rng = np.random.default_rng(3)
    lengths = rng.integers(0, 6, 40)
    scores = rng.normal(size=(lengths.sum(), 3))
    labels = viterbi_decode(scores, lengths, penalty)
    for start, end in itertools.pairwise(lengths_to_offsets(lengths)):
        sequence_scores = scores[start:end]
        best_score = max(
            path_score(sequence_scores, path, penalty)
            for path in itertools.product(range(3), repeat=len(sequence_scores))
        )
        assert path_score(sequence_scores, labels[start:end], penalty) == pytest.approx(
            best_score
        )


def test_ties_do_not_switch_labels_and_empty_input_returns_empty_path():
    assert viterbi_decode(np.array([[1.0, 0], [0, 5]]), np.array([2]), 1).tolist() == [
        1,
        1,
    ]
    assert viterbi_decode(np.zeros((3, 2)), np.array([3]), 0).tolist() == [0, 0, 0]
    assert viterbi_decode(np.zeros((0, 2)), np.array([0, 0]), 1).tolist() == []
