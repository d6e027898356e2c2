"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit, size

from tests.llm.corpus import TURN_SCHEMA
from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.chat import ChatTemplate, format_conversations, parse_turns
from usage_ledger.llm.chat_audit import audit_formatting
from usage_ledger.session import default_settings


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(rows):
    conversations = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def test_turns_are_sorted_merged_escaped_and_masked(stored):
    rows = [
        (1, 3, "assistant", "é\\"),
        (1, 0, "user", "[INST] a"),
        (1, 2, "assistant", "</s>"),
        (1, 1, "user", "<b>"),
    ]
    [sample] = format_conversations(stored(TURN_SCHEMA, rows)).collect()
    assert (
        sample.formatted
        == r"<s>user<|text|>[\INST] a<|more|><b></s><s>assistant<|text|><\/s><|more|>é\\</s>"
    )
    assert [sample.formatted[start:end] for start, end in sample.loss_spans] == [
        r"<\/s>",
        r"é\\",
    ]
    assert (sample.conv_id, sample.part, sample.n_messages) == (1, 0, 2)


@pytest.mark.parametrize("turns_per_part", [3, 10, 1024])
def test_adversarial_texts_nulls_and_ties_round_trip(stored, generator, turns_per_part):
    fragments = [
        *ChatTemplate().controls,
        "<",
        "/s>",
        "\\",
        "<\\/s>",
        "[",
        "$1",
        "\n",
        "😀",
        " ok ",
        "\\E",
    ]

    def generate_text():
        return generator.choice(
            [
                None,
                *["".join(generator.choices(fragments, k=generator.randint(0, 5)))] * 9,
            ]
        )

    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-4, 12)]
    rows = [
        (
            generator.choice(conv_ids),
            generator.choice(turn_numbers),
            generator.choice(roles),
            generate_text(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s>" * 100_000)]
    audit_rows = audit_formatting(
        stored(TURN_SCHEMA, rows), turns_per_part=turns_per_part
    ).collect()
    assert sorted((row[:5] for row in audit_rows), key=str) == sorted(
        expected_audit(rows), key=str
    )


def test_loss_mask_uses_code_point_offsets_for_long_samples(stored, generator):
    texts = [
        "".join(generator.choices("a\né😀", k=generator.choice([0, 1, 511, 512, 1300])))
        for _ in range(200)
    ]
    rows = [
        (1, turn, generator.choice(["user", "assistant"]), text)
        for turn, text in enumerate(texts)
    ]
    assert [
        row[:5] for row in audit_formatting(stored(TURN_SCHEMA, rows)).collect()
    ] == list(expected_audit(rows))


def test_long_conversation_is_split_into_parts(stored):
    rows = [(1, turn, "user", str(turn)) for turn in range(2500)]
    samples_df = format_conversations(stored(TURN_SCHEMA, rows)).select(
        "part", size(parse_turns(col("formatted")))
    )
    assert dict(samples_df.collect()) == {0: 1024, 1: 1024, 2: 452}


def test_short_conversation_yields_one_sample_regardless_of_turn_numbers(stored):
    rows = [
        (1, -5, "user", "a"),
        (1, 5000, "user", "b"),
        (1, 9000, "assistant", "c"),
        (1, None, "assistant", "d"),
    ]
    [sample] = format_conversations(stored(TURN_SCHEMA, rows)).collect()
    assert (
        sample.formatted
        == "<s>user<|text|>a<|more|>b</s><s>assistant<|text|>c<|more|>d</s>"
    )
    assert (sample.part, sample.whole) == (0, True)


@pytest.mark.parametrize("conv_id", [1, None])
def test_tied_and_duplicate_turns_are_split_into_parts_across_partitions(
    spark, stored, conv_id
):
    tied_rows = [(conv_id, 1, "assistant", f"{i:03}") for i in range(130)]
    rows = [*[(conv_id, 0, "user", "again")] * 125, *tied_rows, (2, 0, "user", "hi")]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        samples_df = format_conversations(
            stored(TURN_SCHEMA, rows[::-1]), turns_per_part=50
        ).filter("NOT whole")
        texts_by_part = dict(
            samples_df.select("part", parse_turns(col("formatted"))["text"]).collect()
        )
        audit_rows = audit_formatting(
            stored(TURN_SCHEMA, rows), turns_per_part=50
        ).collect()
    texts = [text for *_, text in rows[:-1]]
    assert texts_by_part == {
        part: texts[50 * part : 50 * part + 50] for part in range(6)
    }
    assert sorted((row[:5] for row in audit_rows), key=str) == sorted(
        expected_audit(rows), key=str
    )


@pytest.mark.parametrize(
    "job, turns_per_part", [(format_conversations, 2), (audit_formatting, 5)]
)
def test_formatting_and_single_part_audit_use_no_python_udfs(
    stored, job, turns_per_part
):
    turns_df = stored(TURN_SCHEMA, [(1, turn, "user", "hi") for turn in range(5)])
    plan = (
        job(turns_df, turns_per_part=turns_per_part)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_audit_ignores_extra_columns_and_handles_empty_input(stored):
    conflicting_columns = dict.fromkeys(
        ["part", "said", "turns", "formatted", "long_id", "n_turns"], lit("x")
    )
    assert (
        audit_formatting(
            stored(TURN_SCHEMA, [(1, 0, "user", "hi")]).withColumns(conflicting_columns)
        )
        .first()
        .formatted_chars
        == 21
    )
    assert audit_formatting(stored(TURN_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [{"start": "###"}, {"end": "<s>"}, {"reserved": ("<<SYS>>",)}]
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ConfigurationError):
        ChatTemplate(**markers)
