"""The boilerplate lines and notices in these texts are synthetic test data."""

import itertools
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_ordered_by_id,
    generate_prose,
    generate_sentence,
)
from usage_ledger.llm import queries
from usage_ledger.llm.line_crf import DEFAULT_LINE_MODEL, compute_marginals
from usage_ledger.llm.quality import assess_quality, train_line_model

NAV_MENU_LINE = "Home | Shop | News | About | Contact"


def test_quality_counts_match_hand_computed_values(stored):
    texts = [
        "a b c d e é\n \n#x <y>\n \na b c d e é\n#x <y> ",
        "a a a a a a",
        "x\xa0y\x0bz",
        None,
        "",
    ]
    counts = collect_ordered_by_id(
        assess_quality(stored.documents(texts)),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == [
        (16, 22, 6, 1, 16),
        (6, 6, 0, 0, 6),
        (2, 4, 0, 0, 0),
        (0,) * 5,
        (0,) * 5,
    ]


def test_base_rules_at_threshold_boundaries(stored):
    def make_text(word_count, repeated=0):
        vocabulary = [
            "".join(letters) for letters in itertools.product("abcd", repeat=3)
        ]
        return (
            " ".join([*vocabulary[:repeated], *vocabulary[: word_count - repeated]])
            + "."
        )

    texts = [
        make_text(9),
        make_text(10),
        make_text(50, repeated=5),
        make_text(49, repeated=5),
        None,
    ]
    verdicts = collect_ordered_by_id(
        assess_quality(stored.documents(texts)), "base_failed", "kept"
    )
    assert verdicts == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (True, False),
    ]


def test_filters_documents_by_content_share(stored, generator):
    article = f"{NAV_MENU_LINE}\n\n{generate_prose(generator, 3)}\nCopyright 2020. All rights reserved"
    menus = "\n".join(f"{NAV_MENU_LINE} | Page {page}"[6 * page :] for page in range(3))
    result_df = assess_quality(
        stored.documents([article, f"{menus}\n{generate_sentence(generator, 6)}"]),
        max_repeat_percent=100,
    )
    assert collect_ordered_by_id(result_df, "boilerplate_lines", "kept") == [
        ([0, 5], True),
        ([0, 1, 2], False),
    ]
    assert collect_ordered_by_id(result_df, "content_share")[0] == pytest.approx(
        1 - (len(NAV_MENU_LINE) + 35) / (len(article) - 5)
    )


def test_ambiguous_line_takes_label_of_neighbors(stored, generator):
    texts = [
        f"{NAV_MENU_LINE}\nOur story\nLog in | Cart",
        f"{generate_prose(generator, 1)}\nUSA\n{generate_prose(generator, 1)}",
    ]
    documents_df = stored.documents(texts)
    assert collect_ordered_by_id(assess_quality(documents_df), "boilerplate_lines") == [
        [0, 1, 2],
        [],
    ]
    assert collect_ordered_by_id(
        assess_quality(documents_df, replace(DEFAULT_LINE_MODEL, switch_penalty=0)),
        "boilerplate_lines",
    ) == [[0, 2], [1]]


def test_forward_backward_matches_brute_force_marginals():
    log_odds = np.array([0.3, -1.2, 2.0, 0.1])
    penalty = 0.8
    paths = np.array(list(itertools.product((0, 1), repeat=4)))
    switches = np.diff(paths) != 0
    weights = np.exp(paths @ log_odds - penalty * switches.sum(axis=1))
    content_probs, switch_probs = compute_marginals(log_odds[:, None], penalty)
    assert content_probs.ravel() == pytest.approx(weights @ paths / weights.sum())
    assert switch_probs.ravel() == pytest.approx(weights @ switches / weights.sum())


def test_trained_model_rejects_low_quality_text_missed_by_default_model(
    stored, generator
):
    def make_text(is_good):
        return (
            generate_prose(generator, 6)
            if is_good
            else generate_prose(generator, 6).replace(".", "")
        )

    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    model = train_line_model(
        stored.documents(make_text(is_good) for _, is_good in labels),
        stored(LABEL_SCHEMA, labels),
    )
    unseen_df = stored.documents([make_text(True), make_text(False)])
    assert collect_ordered_by_id(assess_quality(unseen_df), "kept") == [True, True]
    assert collect_ordered_by_id(assess_quality(unseen_df, model), "kept") == [
        True,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0)]])
def test_training_falls_back_to_default_model_without_both_classes(
    stored, generator, labels
):
    assert (
        train_line_model(
            stored.documents([generate_prose(generator, 40), None]),
            stored(LABEL_SCHEMA, labels),
        )
        == DEFAULT_LINE_MODEL
    )


def test_held_out_predictions_agree_with_labels(spark, sample_tables):
    documents_df, labels_df = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    model = train_line_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = (
        assess_quality(documents_df, model)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    keep_rate_by_label = dict(
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.15
