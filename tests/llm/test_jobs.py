import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from blotter.llm import queries
from blotter.llm.corpus import stored
from tests.llm.corpora import (
    make_documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.usefixtures("vanishing_shuffles")
@pytest.mark.parametrize("job", [queries.jaccard_join, queries.substring_dedup])
def test_job_matches_reference_sql_despite_lost_shuffle_output(spark, medium_data, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.get_reference_sql(job))
        result_df = job(spark, medium_data)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "job, table, truth, guess, fold, accuracy",
    [
        (queries.quality_classifier, "labels", "quality", "predicted", (5, 0), 0.97),
        (queries.toxicity, "labels", "toxic", "predicted", (5, 0), 0.95),
        (queries.language_id, "documents", "lang", "lang_pred", (3, 1), 0.97),
    ],
)
def test_held_out_accuracy(
    spark, medium_data, job, table, truth, guess, fold, accuracy
):
    labels_df = spark.read.parquet(f"{medium_data}/{table}.parquet").select(
        "doc_id", truth
    )
    rows = job(spark, medium_data).join(labels_df, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % fold[0] == fold[1]) for r in rows
    )
    assert (
        np.mean([row[guess] == row[truth] for row in rows if row.held_out]) >= accuracy
    )


def test_nearest_neighbours_recall_on_embeddings(spark, medium_data):
    embeddings_pdf = spark.read.parquet(f"{medium_data}/embeddings.parquet").toPandas()
    ids = embeddings_pdf.vec_id.to_numpy()
    points = np.stack(embeddings_pdf.embedding).astype(float)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = zip(ids, ids[np.argsort(-scores, axis=1)[:, :20]])
    expected = {
        (query_id, n)
        for query_id, top_ids in exact_neighbours
        if query_id % 20 == 0
        for n in top_ids
    }
    actual = (
        queries.nearest_neighbours(spark, medium_data)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_line_dedup_job_and_stage_remove_short_and_rare_duplicates(spark, tmp_path):
    # The licence notice and the surrounding text are synthetic.
    notice = "Shared under the Example Open Licence."
    texts = [f"opening {n}\n{notice}\nending {n}" for n in range(40)]
    texts += ["x\nfirst", "second\n\nx", "twice\nthird\ntwice", notice]
    expected = [texts[0], *(f"opening {n}\nending {n}" for n in range(1, 40))]
    expected += ["x\nfirst", "second\n", "twice\nthird", ""]
    docs = make_documents(
        spark, [(n, t, "xx", "a", len(t)) for n, t in enumerate(texts)], CORPUS_SCHEMA
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    job_rows = sorted(queries.line_dedup(spark, str(tmp_path)).collect())
    assert [row.text for row in job_rows] == expected
    assert [row.n_lines_removed for row in job_rows] == [0, *[1] * 39, 0, 1, 1, 1]

    stage_df = corpus_pipeline.delete_repeated_lines(spark, docs, "unused")
    stage_rows = sorted(stage_df.select("doc_id", "text", "n_chars").collect())
    assert stage_rows == [
        (n, text, len(text)) for n, text in enumerate(expected) if text
    ]


def test_each_pipeline_stage_produces_expected_output(spark):
    clean_texts = [make_random_text(n, 100, "abcd") for n in range(20)]
    dirty_texts = {
        20: None,
        21: "1234 5678",
        22: make_random_text(1, 100, "абвг"),
        23: clean_texts[0],
        24: f"{clean_texts[1]}\n{make_random_text(24, 50, 'abcd')}",
        25: f"{clean_texts[2]} abc",
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    rows = [
        (n, t, "xx" if n < 20 else None, "ab"[n % 2], len(t or ""))
        for n, t in texts.items()
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows, CORPUS_SCHEMA), "score", "size"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
        assert (
            name == "bpe"
            or docs.dtypes == make_documents(spark, [], CORPUS_SCHEMA).dtypes
        )

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert sorted(id_counts["language_id"]) == [*range(20), 23, 24, 25]
    assert sorted(id_counts["line_dedup"]) == [*range(20), 24, 25]
    assert sorted(id_counts["near_duplicates"]) == [*range(20), 24]
    assert max(stage_outputs["near_duplicates"]).text == make_random_text(
        24, 50, "abcd"
    )
    assert (
        sum(len(words_of(row.text)) for row in stage_outputs["source_mix"])
        == 1.5 * 2050
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["source_mix"])
    assert id_counts["bpe"] == id_counts["source_mix"]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in stage_outputs["bpe"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, [], CORPUS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
