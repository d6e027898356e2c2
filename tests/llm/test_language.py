import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    ParquetTableFactory,
    collect_ordered_by_id,
    generate_prose,
    generate_sentence,
)
from usage_ledger.errors import ConfigurationError
from usage_ledger.llm import queries
from usage_ledger.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from usage_ledger.llm.scripts import build_script_table, split_words


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = random.Random(1)
    rows = [
        (0, generate_prose(rng, 5, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(0, None, "en"), (0, "", "en"), (0, "unlabelled", None)]
    return train_language_model(
        ParquetTableFactory(spark, tmp_path_factory.mktemp("languages"))(
            DOCUMENT_SCHEMA, rows
        )
    )


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["Ab,cd漢字 a\u0301b", "", "\u0301 İx"]
    words = split_words(pa.array(texts), build_script_table())
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.text, words.start, words.end)
    ]
    assert actual == ["Ab", "cd", "漢字", "a\u0301b", "İx"]


def test_labels_spans_in_mixed_language_text(stored, generator, model):
    segment_specs = [(15, "en"), (60, "fi"), (2, "ru"), (15, "en")]
    segments = [
        (generate_sentence(generator, n_words, lang), lang)
        for n_words, lang in segment_specs
    ]
    text = " ".join(segment for segment, _ in segments)
    result_df = identify_languages(stored.documents([text]), model)
    [(lang, score, spans)] = collect_ordered_by_id(
        result_df, "lang_pred", "score", "lang_spans"
    )
    assert [
        (text[start : end + 1], span_lang) for start, end, span_lang in spans
    ] == segments
    assert (lang, score) == (
        "fi",
        pytest.approx(
            sum(map(str.isalpha, segments[1][0])) / sum(map(str.isalpha, text))
        ),
    )


def test_high_switch_penalty_suppresses_single_word_language_span(
    stored, generator, model
):
    documents_df = stored.documents(
        [f"{generate_sentence(generator, 10)} kissä {generate_sentence(generator, 10)}"]
    )
    [high_penalty_spans], [low_penalty_spans] = (
        collect_ordered_by_id(
            identify_languages(documents_df, model, penalty), "lang_spans"
        )
        for penalty in (15.0, 3.0)
    )
    assert [span.lang for span in high_penalty_spans] == ["en"]
    assert [span.lang for span in low_penalty_spans] == ["en", "fi", "en"]


def test_falls_back_to_script_for_unseen_ngrams(stored, model):
    predictions = collect_ordered_by_id(
        identify_languages(stored.documents(["щщ", "ψψ", "漢"]), model),
        "lang_pred",
        "score",
    )
    assert predictions[:2] == [("ru", 1.0), ("el", 1.0)]
    assert predictions[2][0] in SYLLABLES and predictions[2][1] < 0.5


def test_texts_without_letters_are_undetermined(stored, model):
    texts = [None, "", "12 + 3", "\u0301", "😀\n"]
    predictions = collect_ordered_by_id(
        identify_languages(stored.documents(texts), model),
        "lang_pred",
        "score",
        "lang_spans",
    )
    assert predictions == [("und", 0.0, [])] * len(texts)


def test_empty_model_predicts_undetermined_and_training_rejects_too_many_languages(
    stored,
):
    unlabelled_df = stored.documents(["some words"])
    assert collect_ordered_by_id(
        identify_languages(unlabelled_df, train_language_model(unlabelled_df)),
        "lang_pred",
    ) == ["und"]
    with pytest.raises(ConfigurationError):
        train_language_model(
            stored(
                DOCUMENT_SCHEMA, [(0, "a", str(i)) for i in range(MAX_LANGUAGES + 1)]
            )
        )


def test_accuracy_on_held_out_documents(spark, sample_tables):
    predictions_df = queries.document_languages(spark, sample_tables).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, sample_tables, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)
