import numpy as np
import pytest

from blotter.llm.attention import init_weights, score_bags
from blotter.llm.quality import fit_quality, score_quality
from blotter.llm.training import SampleLimits, sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_labels,
    make_random_text,
    with_clashing_columns,
)


def make_text_with_bad_passage(seed, n_passages, bad_index):
    """Generate random text in which only passage `bad_index` is uppercase with exclamation marks."""
    passages = [make_random_text(f"{seed}-{n}", 64) for n in range(n_passages)]
    passages[bad_index] = passages[bad_index].upper().replace(" ", "!! ")
    return " ".join(passages)


def make_document_text(doc_id):
    return (
        make_random_text(doc_id, 384)
        if doc_id % 3
        else make_text_with_bad_passage(doc_id, 6, doc_id // 3 % 6)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [make_document_text(n) for n in range(150)]
        + [None, "unlabelled", "mislabelled"],
    )
    labels_df = make_labels(spark, [int(n % 3 > 0) for n in range(150)] + [0, None, 7])
    return fit_quality(
        with_clashing_columns(docs, "label", "weight"), labels_df, steps=300
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: values.shape for name, values in init_weights(4, rng).items()}
    weights = {name: rng.normal(size=shape) / 3 for name, shape in shapes.items()}
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(weight_overrides):
        scores = score_bags(weights | weight_overrides, instances, offsets)[0]
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    scores, _, backward = score_bags(weights, instances, offsets)
    for name, gradient in backward(scores - labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        central_difference = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_classifies_unseen_documents_and_attends_to_bad_passage(spark, model):
    docs = make_documents(spark, [(n, make_document_text(n)) for n in range(300, 360)])
    for row in score_quality(docs, model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 3 > 0)
        assert sum(row.attention) == pytest.approx(1)
        if row.doc_id % 3 == 0:
            assert np.argmax(row.attention) == row.doc_id // 3 % 6


def test_scores_edge_case_and_long_texts(spark, model):
    rows = collect_by_id(
        score_quality(
            make_documents(
                spark, EDGE_CASE_TEXTS + [make_text_with_bad_passage(1, 3000, 2999)]
            ),
            model,
        )
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[0].score == rows[1].score == rows[2].score
    assert np.argmax(rows[len(EDGE_CASE_TEXTS)].attention) == 2999


def test_score_depends_only_on_text(spark, model):
    docs = make_documents(
        spark,
        [
            (1, make_document_text(3)),
            (1, make_document_text(3)),
            (None, make_document_text(3)),
            (9, make_document_text(3)),
        ],
    )
    rows = score_quality(with_clashing_columns(docs, "score"), model).collect()
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 4)


def test_score_is_neutral_without_training_labels(spark):
    model = fit_quality(make_documents(spark, []), make_labels(spark, []))
    assert (
        score_quality(make_documents(spark, ["any text"]), model).first().score == 0.5
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_sample_respects_limits_and_keeps_all_minority_class_rows(spark):
    docs = make_documents(spark, ["ten bytes."] * 1000)
    labels_df = make_labels(spark, [1] * 995 + [0] * 5)
    for limits, max_docs in (
        (SampleLimits(docs=50), 50),
        (SampleLimits(docs=50, text_bytes=100), 10),
    ):
        rows = sample_labelled_docs(docs, labels_df, limits).collect()
        majority_rows = [row for row in rows if row.label == 1]
        assert (
            max_docs / 2 < len(majority_rows) <= max_docs
            and len(rows) == len(majority_rows) + 5
        )
        assert sum(row.weight for row in rows) == pytest.approx(1000)


def test_sample_keeps_one_text_for_skewed_id(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 3, id) AS doc_id",
        "if(id % 2 = 0, null, string(id % 100)) AS text",
    )
    sample_df = sample_labelled_docs(
        docs, make_labels(spark, [(2, 0), (3, 1)]), SampleLimits(docs=10)
    )
    assert sorted(sample_df.collect()) == [(2, "", 0, 1.0), (3, "99", 1, 1.0)]
