from itertools import product

import numpy as np
import pytest

from blotter.llm.corpus import SPANS_TYPE
from blotter.llm.crf import START_STATE, LinearChainCRF
from blotter.llm.toxicity import (
    ToxicityModel,
    fit_span_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_labels,
    make_random_text,
    with_clashing_columns,
)

# Insults made up for the test.
INSULTS = ["zorgling", "Zorglord", "zorglish", "quaxwit"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        return f"{make_random_text(n, 60)} {INSULTS[n // 4 % 4] if n % 4 == 0 else ''}, {make_random_text(n + 999, 40)}"

    docs_df = make_documents(
        spark, [make_text(n) for n in range(400)] + [None, "", "unlabelled"]
    )
    labels_df = make_labels(spark, [int(n % 4 == 0) for n in range(400)] + [1, 0, None])
    return fit_toxicity(with_clashing_columns(docs_df, "label", "spans"), labels_df)


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=20), rng.normal(size=(3, 2)))
    features = rng.integers(20, size=(14, 2))
    offsets = np.array([0, 0, 1, 8, 8, 14, 14])
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)), int)
        previous_tags = np.insert(tag_sequences, 0, START_STATE, axis=1)[:, :-1]
        emission_scores = tag_sequences @ crf.emissions[features[start:end]].sum(axis=1)
        weights = np.exp(
            emission_scores + crf.transitions[previous_tags, tag_sequences].sum(axis=1)
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_model_trained_on_document_labels_finds_spans_of_unseen_inflections(
    spark, model
):
    texts = [
        f"İ🙂 {make_random_text(5000, 30)} ZORGLEST!! {make_random_text(5001, 9)}",
        f"{make_random_text(5002, 150_000)} quaxwit",
    ]
    rows = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    flagged_words = [
        [rows[n].text[start:end] for start, end in rows[n].toxic_spans]
        for n in range(2)
    ]
    assert flagged_words == [["ZORGLEST"], ["quaxwit"]]
    assert all(row.score >= 0.5 > row.toxic_share for row in rows.values())


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    texts = (
        EDGE_CASE_TEXTS
        + [make_random_text(n, 300) for n in range(6000, 6100)]
        + [(None, "twice")] * 2
    )
    rows = score_toxicity(
        with_clashing_columns(make_documents(spark, texts), "score"), model
    ).collect()
    assert len(rows) == len(texts)
    assert all(0 <= row.score < 0.5 and row.toxic_spans == [] for row in rows)
    assert rows[0].score == rows[1].score < 0.05


def test_tagger_learns_context_from_labelled_spans(spark):
    rows = []
    for n in range(200):
        start = len(make_random_text(n, 10)) + 1
        rows.append(
            (
                n,
                f"{make_random_text(n, 10)} utter turnip {make_random_text(n + 999, 10)}",
                [(start, start + 12)],
            )
        )
        rows.append(
            (
                n,
                f"{make_random_text(n, 10)} boiled turnip {make_random_text(n + 999, 10)}",
                None,
            )
        )
    tagger = fit_span_tagger(
        make_documents(spark, rows, f"doc_id int, text string, spans {SPANS_TYPE}"), 20
    )
    docs_df = make_documents(spark, ["an utter turnip!", "a boiled turnip"])
    scored_rows = collect_by_id(score_toxicity(docs_df, ToxicityModel(tagger)))
    assert (scored_rows[0].toxic_spans, scored_rows[1].toxic_spans) == ([(3, 15)], [])


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert (
        score_toxicity(make_documents(spark, ["zorgling"]), model).first().score < 0.5
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
