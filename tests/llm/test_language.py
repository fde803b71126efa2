import numpy as np
import pytest

from blotter.llm.language import fit_language_filters, identify_language, is_recognized
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Use ten synthetic languages so each filter slot needs two bytes. Adjacent alphabets overlap.
ALPHABETS = {f"l{n}": "abcdefghijklmnopqrstuv"[2 * n : 2 * n + 4] for n in range(8)}
ALPHABETS |= {"greek": "αβγδ", "kana": "かきくけ"}


def make_corpus(seed, n_words):
    texts = [
        (make_random_text(seed + n, n_words, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    return [(n, *labelled_text) for n, labelled_text in enumerate(texts)]


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [
        (100, None, "l0"),
        (101, "123", "digits"),
        (102, "zzz", None),
        (None, "yyy", "l1"),
    ]
    return with_clashing_columns(
        make_documents(spark, make_corpus(0, 400) + edge_case_rows, LABELLED_SCHEMA),
        "label",
    )


@pytest.fixture(scope="module")
def filters(training):
    return fit_language_filters(training)


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    assert set(filters.languages) == set(ALPHABETS)
    docs = make_documents(
        spark,
        [(n, text.upper(), lang) for n, text, lang in make_corpus(9, 12)],
        LABELLED_SCHEMA,
    )
    for row in identify_language(docs, filters).collect():
        assert row.lang_pred == row.lang and 0.8 < row.score <= 1


def test_texts_without_letters_or_in_unknown_script_are_not_recognized(spark, filters):
    predictions_df = identify_language(
        make_documents(spark, EDGE_CASE_TEXTS + [make_random_text(1, 50, "абвг")]),
        filters,
    )
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
    assert set(collect_by_id(predictions_df.where(is_recognized()))).isdisjoint(
        {0, 1, 2, 7, 8}
    )


def test_scores_correct_for_false_positives_in_undersized_filters(spark, training):
    undersized_filters = fit_language_filters(training, slot_bits=12)
    assert np.all(undersized_filters.false_positive_rates > 0.2)
    texts = [
        make_random_text(1, 2000, "абвгдежзиклмнопрстуфхцчшщ"),
        make_random_text(1, 50, ALPHABETS["l3"]),
    ]
    rows = collect_by_id(
        identify_language(make_documents(spark, texts), undersized_filters)
    )
    assert rows[0].score < 0.08
    assert rows[1].lang_pred == "l3" and rows[1].score > 0.9


def test_prediction_uses_entire_long_text_and_ignores_other_columns(spark, filters):
    text = f"{make_random_text(1, 50_000, ALPHABETS['l0'])} {make_random_text(2, 90_000, ALPHABETS['kana'])}"
    docs = make_documents(
        spark, [(1, text, "l0"), (1, text, "l0"), (None, text, None)], LABELLED_SCHEMA
    )
    rows = (
        identify_language(with_clashing_columns(docs, "score"), filters)
        .drop("text")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("kana", rows[0].score)] * 3


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_documents(spark, [], LABELLED_SCHEMA)
    filters = fit_language_filters(empty_df)
    assert identify_language(make_documents(spark, ["abc"]), filters).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(empty_df, filters).collect() == []
