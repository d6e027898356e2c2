import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_sentence,
)
from usage_ledger.llm.decontamination import decontaminate
from usage_ledger.llm.suffix_automaton import SearchPattern, SuffixAutomaton
from usage_ledger.llm.window_screen import build_bloom_filter, window_hashes

WORD_LIST_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=14
)
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_matches(words, patterns):
    matched_positions, matched_ids = set(), set()
    for item_id, item_words, window_size in patterns:
        windows = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        }
        for start in range(len(words) - window_size + 1):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


@given(
    st.lists(st.tuples(WORD_LIST_STRATEGY, st.integers(1, 5)), max_size=5),
    WORD_LIST_STRATEGY,
)
def test_suffix_automaton_matches_brute_force(pattern_specs, words):
    patterns = [
        SearchPattern(str(item_id), item_words, min(size, len(item_words)))
        for item_id, (item_words, size) in enumerate(pattern_specs)
    ]
    automaton = SuffixAutomaton.of(patterns)
    spans, matched_ids, _ = automaton.scan(words)
    assert (
        {position for span in spans for position in range(*span)},
        matched_ids,
    ) == brute_force_matches(words, patterns)
    assert len(automaton.edges) <= 1 + 2 * sum(
        len(pattern.words) for pattern in patterns
    )


def test_removes_matches_meeting_length_or_coverage_threshold(stored):
    benchmark_df = stored(
        BENCHMARK_SCHEMA,
        [
            (9, TWELVE_WORDS),
            (10, "Short, item!"),
            (11, "..."),
            (12, None),
            (None, "nameless"),
        ],
    )
    filler = " keep" * 20
    nine_words = TWELVE_WORDS.rsplit(" ", 3)[0]
    ten_words = TWELVE_WORDS.rsplit(" ", 2)[0]
    texts = [
        nine_words,
        f"é {ten_words.upper().replace(' ', '-')}!{filler}",
        f"{TWELVE_WORDS} short item é",
        f"nameless{filler}",
        None,
    ]
    result_df = decontaminate(stored.documents(texts), benchmark_df)
    assert collect_ordered_by_id(
        result_df, "kept_text", "item_ids", "longest_match", "kept"
    ) == [
        (nine_words, [], 0, True),
        (f"é !{filler}", ["9"], 10, True),
        (" é", ["10", "9"], 12, False),
        (filler, [""], 1, True),
        (None, [], 0, True),
    ]
    assert collect_ordered_by_id(
        decontaminate(stored.documents([nine_words]), benchmark_df, min_coverage=0.75),
        "hit_spans",
    ) == [[(0, 9)]]


@pytest.mark.parametrize("shard_bytes", [150, 1 << 20])
def test_matches_brute_force_with_single_or_multiple_shards(
    stored, generator, shard_bytes
):
    def generate_text(min_words, max_words):
        n_words = generator.randint(min_words, max_words)
        return "".join(
            generator.choice("abAé") + generator.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    benchmark_rows = [(i % 11, generate_text(3, 20)) for i in range(14)]
    texts = [*(generate_text(0, 90) for _ in range(60)), *EDGE_CASE_TEXTS]
    patterns = [
        (
            str(item_id),
            words_of(item_text),
            min(6, math.ceil(0.9 * len(words_of(item_text)))),
        )
        for item_id, item_text in benchmark_rows
    ]
    result_df = decontaminate(
        stored.documents(texts),
        stored(BENCHMARK_SCHEMA, benchmark_rows),
        6,
        0.9,
        shard_bytes=shard_bytes,
    )
    expected = [
        (len(words), *brute_force_matches(words, patterns))
        for words in map(words_of, texts)
    ]
    assert collect_ordered_by_id(result_df, "n_words", "n_hit", "item_ids") == [
        (n, len(matched_positions), sorted(matched_ids))
        for n, matched_positions, matched_ids in expected
    ]


@pytest.mark.parametrize("most_bytes, others_admitted", [(8, True), (1 << 20, False)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, generator, most_bytes, others_admitted
):
    def generate_words(n_words):
        return [b"%d" % generator.getrandbits(40) for _ in range(n_words)]

    items = [
        (generate_words(size + n_extra), size)
        for size in (1, 4, 10)
        for n_extra in range(20)
    ]
    rows = [
        (size, window_hashes(item_words, [size]).view("i8").tolist())
        for item_words, size in items
    ]
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(rows, "size int, hashes array<long>"), most_bytes
    )
    assert bloom_filter.cells.nbytes <= most_bytes
    assert all(
        bloom_filter.admits(item_words[:size])
        and bloom_filter.admits(
            generate_words(3) + item_words[-size:] + generate_words(2)
        )
        for item_words, size in items
    )
    assert {bloom_filter.admits(generate_words(50)) for _ in range(200)} == {
        others_admitted
    }
    assert not bloom_filter.admits([])


def test_corpus_is_not_rescanned_per_shard(spark, stored, generator):
    items = [(item_id, generate_sentence(generator, 15)) for item_id in range(8)]
    texts = [
        *(f"{generate_sentence(generator, 30)} {item_text}" for _, item_text in items),
        *(generate_sentence(generator, 30) for _ in range(40)),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = stored.documents(texts).withColumns(
        dict.fromkeys(["key", "hits", "size"], lit("x"))
    )
    result_df = decontaminate(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        stored(BENCHMARK_SCHEMA, items),
        shard_bytes=1,
    )
    assert sorted(
        (row.doc_id, row.item_ids) for row in result_df.collect() if row.n_hit
    ) == [(item_id, [str(item_id)]) for item_id, _ in items]
    assert rows_read.value == 2 * len(texts)


def test_empty_benchmark_leaves_texts_unchanged(stored):
    assert (
        collect_ordered_by_id(
            decontaminate(
                stored.documents(EDGE_CASE_TEXTS), stored(BENCHMARK_SCHEMA, [])
            ),
            "kept_text",
        )
        == EDGE_CASE_TEXTS
    )
