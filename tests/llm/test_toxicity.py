"""The abusive language in these texts is synthetic test data."""

import pytest

from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_sentence,
)
from usage_ledger.llm import queries
from usage_ledger.llm.folding import TextNormalizer
from usage_ledger.llm.toxicity import (
    ENGLISH_ABUSE_LEXICON,
    Lexicon,
    train_lexicon,
    score_toxicity,
)


@pytest.fixture(scope="module")
def fold():
    return TextNormalizer()


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID idiot",
        "5tup1d 1d10t",
        "$tup!d id|ot!!",
        "ѕtuріd ιdιοt",
        "ｓｔｕｐｉｄ 𝐢𝐝𝐢𝐨𝐭",
        "stu\u200bpid... id\xadiot",
    ],
)
def test_obfuscated_spellings_normalize_to_same_text(fold, disguised):
    assert fold(disguised) == " stupid idiot "


def test_normalization_preserves_accents_and_word_boundaries(fold):
    assert fold("Re\u0301 ré, re") == " ré ré re "
    assert fold("@moron$$$") == " moron "
    assert fold("") == fold("?!") == " "


def test_lexicon_matches_whole_words_stems_and_phrases_outside_exceptions(stored):
    lexicon = Lexicon(
        {"scum": 5, "idiot*": 5, "shut up": 5, "trash": 5},
        exceptions=("trash can*", "pond scum"),
    )
    texts = [
        "scumble",
        "unidiotic",
        "1d10t1c",
        "Shut\n  up!",
        "pond scum, trash cans",
        "trash can trash",
        "scum scum",
    ]
    matched_terms = collect_ordered_by_id(
        score_toxicity(stored.documents(texts), lexicon), "toxic_terms"
    )
    assert matched_terms == [[], [], ["idiot*"], ["shut up"], [], ["trash"], ["scum"]]


def test_score_increases_with_matches_and_decreases_with_length(stored):
    texts = [
        "bad " + "word " * 299,
        "bad bad " + "word " * 298,
        "bad " + "word " * 1499,
    ]
    scores = collect_ordered_by_id(
        score_toxicity(stored.documents(texts), Lexicon({"bad": 4.0}, bias=-2.0)),
        "score",
    )
    assert scores == pytest.approx([0.5, 0.880797, 0.268941], abs=1e-6)


@pytest.mark.parametrize("lexicon", [ENGLISH_ABUSE_LEXICON, Lexicon({})])
def test_texts_without_matches_get_bias_only_score(stored, lexicon):
    scores = collect_ordered_by_id(
        score_toxicity(stored.documents(EDGE_CASE_TEXTS), lexicon), "score"
    )
    assert scores == pytest.approx([0.017986] * len(EDGE_CASE_TEXTS), abs=1e-6)


def test_new_stem_is_learned_and_detected_when_obfuscated(stored, generator):
    def make_text(is_toxic):
        toxic_words = " ".join(
            f"zwark{generate_sentence(generator, 1)}" for _ in range(3 * is_toxic)
        )
        return f"{generate_sentence(generator, 40)} {toxic_words} {generate_sentence(generator, 40)}"

    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(300)]
    documents_df = stored.documents(make_text(is_toxic) for *_, is_toxic in labels)
    lexicon = train_lexicon(
        documents_df, stored(LABEL_SCHEMA, [*labels, (None, 1, 1), (1, 1, None)])
    )
    unseen_texts = [
        make_text(True),
        make_text(True).replace("zwark", "ZW4RК"),
        make_text(False),
        "You stupid idiot.",
    ]
    scores = collect_ordered_by_id(
        score_toxicity(stored.documents(unseen_texts), lexicon), "score"
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, True]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, 0)], [(0, 1, None)]])
def test_training_falls_back_to_default_lexicon_without_both_classes(stored, labels):
    assert (
        train_lexicon(stored.documents(["a", "b"]), stored(LABEL_SCHEMA, labels))
        == ENGLISH_ABUSE_LEXICON
    )


def test_training_without_matches_updates_only_bias(stored):
    lexicon = train_lexicon(
        stored.documents(["", "b"]), stored(LABEL_SCHEMA, [(0, 1, 0), (1, 1, 1)])
    )
    assert lexicon.weights == ENGLISH_ABUSE_LEXICON.weights
    assert lexicon.bias == pytest.approx(0, abs=0.2)


def test_held_out_accuracy_and_recall_meet_thresholds(spark, sample_tables):
    scored_df = queries.toxicity_scores(spark, sample_tables).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, sample_tables, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert (
        sum(row.predicted for row in rows if row.toxic)
        >= 0.7 * sum(row.toxic for row in rows)
        > 0
    )
