"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "no break and em spaces are\x1fnot\x85separators",
    "tabs\tand\r\nline ends\n\n\n",
    "ΟΔΟΣ İstanbul ǅ ß 漢字 かな 🙂🙂 é \x00 \U0010ffff",
    "12345 !!! ###",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate a text of random, mostly unique words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_documents(spark, texts, schema=DOCUMENT_SCHEMA):
    """Build a DataFrame from texts, using each index as the id. Tuples are used as complete rows."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_labels(spark, labels):
    return make_documents(spark, labels, "doc_id bigint, label int")


def with_clashing_columns(docs, *names):
    """Add the operators' internal `_work` column, a dotted column and `names`, all set to 'mine'."""
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in ("_work", "a.b", *names)]
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
