from collections import Counter

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_ordered_by_id
from usage_ledger.llm.line_dedup import WHITESPACE_CHARS, remove_repeated_lines


def brute_force_line_dedup(texts, window_size):
    seen_windows = set()
    for text in texts:
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITESPACE_CHARS)
        ]
        for start in range(len(non_blank_indices) - window_size + 1):
            window = tuple(
                lines[i].strip(WHITESPACE_CHARS)
                for i in non_blank_indices[start : start + window_size]
            )
            if window in seen_windows:
                removed_indices.update(
                    range(
                        non_blank_indices[start],
                        non_blank_indices[start + window_size - 1] + 1,
                    )
                )
            seen_windows.add(window)
        yield len(lines), len(removed_indices), "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def test_removes_later_occurrences_and_merges_removed_spans(stored):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\n a\r\n\nb\nc\n",
        "a\nb",
        "ab\n\nc\nd\ne",
        "r\nr\nr\nr\nr",
    ]
    assert collect_ordered_by_id(
        remove_repeated_lines(stored.documents(texts)), "kept_text", "removed_spans"
    ) == [
        ("a\nb\nc\nd", []),
        ("x\ny\n", [(1, 5), (6, 10)]),
        ("a\nb", []),
        ("ab\n\nc\nd\ne", []),
        ("r", [(1, 5)]),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force_on_random_texts(stored, generator, size):
    lines = ["a", "b", "c", "ab", " a", "é", "", "\t", "\xa0"]
    texts = [
        "\n".join(generator.choices(lines, k=generator.randint(0, 12)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(generator.randrange(40)) for _ in range(30_000)),
    ]
    result_df = remove_repeated_lines(stored.documents(texts), size)
    assert collect_ordered_by_id(
        result_df, "n_lines", "n_removed_lines", "kept_text"
    ) == list(brute_force_line_dedup(texts, size))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(stored):
    rows = [
        (None, "a\nb\nc"),
        (9, "a\nb\nc"),
        (9, "a\nb\nc"),
        (5, "x\ny\nz\n1"),
        (5, "x\ny\nz\n2"),
    ]
    result_df = remove_repeated_lines(stored(DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "n_removed_lines"
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (None, 3): 1,
        (9, 0): 2,
        (5, 0): 1,
        (5, 3): 1,
    }
