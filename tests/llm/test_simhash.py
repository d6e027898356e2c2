import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_prose,
)
from usage_ledger.llm.pigeonring import PigeonringConfig, near_links
from usage_ledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from usage_ledger.session import default_settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    """Return the smallest node index in each node's connected component."""
    component_ids = np.arange(num_nodes)
    for left, right in edges:
        if component_ids[left] != component_ids[right]:
            component_ids[
                component_ids == max(component_ids[left], component_ids[right])
            ] = min(component_ids[left], component_ids[right])
    return component_ids.tolist()


def brute_force_near_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(4, 5),
        PigeonringConfig(4, 9),
        PigeonringConfig(3, 6),
        PigeonringConfig(0, 1),
    ],
)
def test_probes_and_chain_checks_have_no_false_negatives(ring):
    probes = list(ring.probes())
    checks = ring.chain_checks()
    lowest_bits = [
        mask & -mask
        for mask in (int(ring.mask(start, (0,))) for start in range(ring.segments))
    ]
    for distance in range(ring.max_distance + 1):
        for segments in itertools.combinations_with_replacement(
            range(ring.segments), distance
        ):
            diff_bits = sum(
                lowest_bits[segment] << shift for shift, segment in enumerate(segments)
            )
            starts = {start for start, mask in probes if not diff_bits & int(mask)}
            assert any(
                all(
                    (diff_bits & int(masks[s])).bit_count() <= threshold
                    for masks, threshold in checks
                )
                for s in starts
            )


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_near_links_yield_same_components_as_brute_force(stored, generator, block_rows):
    def flip_random_bits(center, bit_positions):
        return center ^ sum(
            1 << bit for bit in generator.sample(bit_positions, generator.randint(0, 6))
        )

    values = {
        flip_random_bits(center, range(64))
        for center in map(generator.getrandbits, [64] * 100)
        for _ in range(6)
    }
    values = sorted(
        value - 2**63
        for value in values | {flip_random_bits(0, range(20, 44)) for _ in range(200)}
    )
    fingerprints_df = stored(pa.schema({"fingerprint": "int64"}), zip(values))
    edges = (
        near_links(fingerprints_df, PigeonringConfig(), block_rows).distinct().collect()
    )
    indexed_edges = [(values.index(high), values.index(low)) for high, low in edges]
    assert reference_connected_components(
        len(values), indexed_edges
    ) == reference_connected_components(len(values), brute_force_near_pairs(values, 4))


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 200_000, 4) % 2**64 == xxhash.xxh64_intdigest(
        b"a a a a", 42
    )


def test_near_duplicate_groups_match_brute_force(stored, generator):
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB", "É", "é", "a b c d e"]
    for _ in range(12):
        words = generate_prose(generator, 20).split(" ")
        for _ in range(8):
            words[generator.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 50
    generator.shuffle(texts)
    expected_fingerprints = [reference_simhash(text) for text in texts]
    actual = collect_ordered_by_id(
        group_near_duplicates(stored.documents(texts)), "fingerprint", "component_id"
    )
    assert [value % 2**64 for value, _ in actual] == expected_fingerprints
    assert [component for _, component in actual] == reference_connected_components(
        len(texts), brute_force_near_pairs(expected_fingerprints, 4)
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(stored):
    rows = [
        (3, "a b c", "fr"),
        (3, "a b c", "de"),
        (3, "a b c", "de"),
        (4, "A B C"),
        (None, "a b c"),
        (3, "other"),
    ]
    documents_df = stored(
        DOCUMENT_SCHEMA, [*rows, (None, "no id"), (None, "no id"), (8, None), (7, " ")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == DOCUMENT_SCHEMA.names
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=str) == [
        (3, "a b c", "de"),
        (3, "other", None),
        (7, " ", None),
        (None, "no id", None),
    ]
    groups = (
        group_near_duplicates(documents_df).select("doc_id", "component_id").collect()
    )
    assert len(groups) == 10 and set(groups) == {
        (3, 3),
        (4, 3),
        (None, 3),
        (None, None),
        (8, 7),
        (7, 7),
    }


def test_deduplication_shuffles_texts_and_keys_once_each(spark, stored, capsys):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(stored.documents(["a", "b"])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
