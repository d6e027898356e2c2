import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_prose,
    generate_sentence,
)
from usage_ledger.errors import ConfigurationError
from usage_ledger.llm import sorted_runs, suffix_dedup
from usage_ledger.llm.sorted_runs import common_prefix, front_code, decode_run, read_run
from usage_ledger.llm.suffix_blocks import SuffixSampling, block_text
from usage_ledger.llm.suffix_dedup import TaskLimits, remove_repeated_substrings

KEY_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"a" * 15, b"b" * 16]), max_size=6
).map(b"".join)


def brute_force_substring_dedup(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                removed_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield len(data), removed_mask.sum(), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_matches_brute_force(stored, texts, window, **limits):
    result_df = remove_repeated_substrings(
        stored.documents(texts), window, TaskLimits(**limits)
    )
    assert collect_ordered_by_id(
        result_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ) == list(brute_force_substring_dedup(texts, window))


def build_front_coded_runs(runs):
    return [
        read_run(*front_code(sorted(run), np.zeros((len(run), 1))), 1, 0)[0]
        for run in runs
    ]


@given(KEY_STRATEGY, KEY_STRATEGY)
def test_common_prefix_is_correct_for_any_known_length(left, right):
    length = len(os.path.commonprefix([left, right]))
    assert {
        common_prefix(left, right, known_length) for known_length in range(length + 1)
    } == {length}


@given(st.lists(st.lists(KEY_STRATEGY, min_size=1), max_size=9))
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(runs):
    keys = sorted(key for run in runs for key in run)
    expected = [
        (key, len(os.path.commonprefix([previous_key, key])))
        for previous_key, key in zip([b"", *keys], keys)
    ]
    assert [entry[:2] for entry in decode_run(build_front_coded_runs(runs))] == expected


def test_merge_does_not_recompare_known_prefixes(generator, monkeypatch):
    runs = build_front_coded_runs(
        [[b"p" * 100 + generator.randbytes(4) for _ in range(50)] for _ in range(8)]
    )
    compared_lengths = []

    def common_prefix_spy(left, right, known_length):
        compared_lengths.append(common_prefix(left, right, known_length) - known_length)
        return known_length + compared_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(decode_run(runs))) == 400
    assert sum(length >= 100 for length in compared_lengths) == 7


@pytest.mark.parametrize("reach", [1, 2, 14, 169])
def test_every_window_lies_in_exactly_one_block(generator, reach):
    data = (generate_prose(generator, 10) + "ab" * 300).encode()
    keys, starts = SuffixSampling(200, reach).blocks(data)
    assert all(
        data[start:].startswith(block_text(key)) for key, start in zip(keys, starts)
    )
    window_starts = [
        start + offset
        for key, start in zip(keys, starts)
        for offset in range(len(block_text(key)) - 199)
    ]
    assert window_starts == list(range(len(data) - 199))


def test_repeats_at_length_threshold_within_and_across_documents(stored, generator):
    passages = [
        generate_prose(generator, 8)[:length] for length in (199, 200, 201, 260, 390)
    ]
    texts = [
        f"{generate_sentence(generator, n)}{n}{passage}{n}{generate_sentence(generator, n)}"
        for passage in passages
        for n in (1, 7, 30)
    ]
    repeated_passage = generate_prose(generator, 3)
    duplicate_text = generate_prose(generator, 6)
    split_text = generate_prose(generator, 8)[:300]
    texts += [
        f"{repeated_passage} and {repeated_passage}",
        duplicate_text,
        duplicate_text,
        duplicate_text.replace("th", "TH", 1),
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    assert_matches_brute_force(
        stored,
        [*texts, "a" * 200, "b" * 201, "é" * 150, "xy" * 5000, *EDGE_CASE_TEXTS],
        200,
    )


@pytest.mark.parametrize(("window", "fan_out"), [(8, 3), (40, 2), (90, 8192)])
def test_small_task_limits_do_not_affect_results(stored, generator, window, fan_out):
    phrases = [
        generate_sentence(generator, generator.randint(1, 12)) for _ in range(12)
    ]
    texts = [
        "".join(generator.choices(phrases, k=generator.randint(0, 12)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        stored,
        texts,
        window,
        range_bytes=1000,
        run_bytes=4000,
        most_blocks=3,
        fan_out=fan_out,
    )


def test_merge_retry_is_deterministic_regardless_of_input_order(generator):
    keys, starts = SuffixSampling(200, 14).blocks(
        generate_prose(generator, 10).encode()
    )
    splitters = SimpleNamespace(value=sorted(keys)[10::10])
    runs = [
        suffix_dedup._sort_and_partition_run(
            keys,
            np.outer(starts, (0, 0, 1)) + (doc_id, 0, 0),
            splitters.value,
            len(keys),
        )
        for doc_id in range(4)
    ]
    first_result, retry_result = (
        list(suffix_dedup._merge_and_repartition(input_runs, splitters, 1))
        for input_runs in (runs, runs[::-1])
    )
    assert (
        first_result == retry_result
        and len(first_result[-1]) == len(splitters.value) + 2
    )


def test_shared_footer_is_spread_across_range_partitions(
    stored, generator, monkeypatch
):
    footer = generate_sentence(generator, 60)[:198]
    texts = [
        f"{generate_sentence(generator, 3)}{footer}{generate_sentence(generator, 3)}"
        for _ in range(1500)
    ]
    max_lengths_beyond_core = []
    original_splitters_fn = suffix_dedup._splitters

    def splitters_spy(segments, sampling, size):
        splitters = original_splitters_fn(segments, sampling, size)
        max_lengths_beyond_core.append(max(map(len, splitters)) - sampling.core)
        return splitters

    monkeypatch.setattr(suffix_dedup, "_splitters", splitters_spy)
    assert_matches_brute_force(stored, texts, 200, range_bytes=8000)
    assert max_lengths_beyond_core[0] > 0 and len(max_lengths_beyond_core) > 1


def test_detects_repeats_across_batch_boundaries(stored, generator):
    long_text = generate_prose(generator, 1500)
    boundary_text = long_text[suffix_dedup.WINDOWS_PER_BATCH - 100 :][:230]
    assert_matches_brute_force(
        stored, [long_text, boundary_text, long_text[-200:]], 200
    )


def test_duplicate_rows_count_as_repeats_and_text_drops_partial_characters(
    stored, generator
):
    duplicate_text = generate_prose(generator, 5)
    shared_text = generate_prose(generator, 5)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "only the id is shared"),
        (None, f"a{shared_text}é!"),
        (2, f"b{shared_text}è?"),
    ]
    result_df = remove_repeated_substrings(stored(DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "kept_text", "kept_bytes"
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (1, "", b""): 2,
        (1, "only the id is shared", b"only the id is shared"): 1,
        (None, "a!", b"a\xa9!"): 1,
        (2, "b?", b"b\xa8?"): 1,
    }


def test_rejects_invalid_limits(stored):
    with pytest.raises(ConfigurationError, match="window"):
        remove_repeated_substrings(stored.documents([]), window=7)
    with pytest.raises(ConfigurationError, match="fan_out"):
        TaskLimits(fan_out=1)
