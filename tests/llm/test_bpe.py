import os
import struct
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.errors import RefusedInputError
from blotter.llm import bpe
from blotter.llm.queries import bpe_round_trip
from blotter.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aAeElo'st.!<|>1 \n\x1c\x85\xa0\xadéİΣ́",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "ha",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    )

    def reference_round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return reference_round_trip


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8)
)
def test_encode_and_decode_match_reference_tokenizer(vocabulary, expected, texts):
    ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    actual = zip(ids.to_pylist(), bpe.decode_ids(ids, vocabulary).to_pylist())
    assert list(actual) == [expected(text) for text in texts]


def test_encodes_characters_from_all_unicode_planes(vocabulary, expected):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"A{chr(code_point)}b .{chr(code_point)}1" for code_point in code_points]
    actual = bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()
    assert actual == [expected(text)[0] for text in texts]


def test_handles_edge_cases_overlapping_pairs_and_long_texts(
    spark, vocabulary, expected
):
    repetitive_texts = [
        " ".join(unit * n for n in range(1, 40)) for unit in ("a", "!", "ha", "🙂")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "z" * 100_001,
        make_random_text(1, 100_000),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_clashing_columns(make_documents(spark, texts), "token_ids", "Decoded")
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.token_ids, row.decoded) == expected(row.text)
        assert (row.n_tokens, row["_work"]) == (len(row.token_ids), "mine")


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    tokens_df = make_documents(
        spark, [None, [], [0, None, -1, 10**6, 1]], "doc_id int, token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        "",
        "",
        '! "',
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, small_data, expected):
    digests = collect_by_id(bpe_round_trip(spark, small_data))
    for doc in spark.read.parquet(f"{small_data}/documents.parquet").collect():
        ids, text = expected(doc.text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        expected_values = (
            len(ids),
            sha256(packed_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        assert digests[doc.doc_id][1:] == expected_values


def test_handles_empty_input_and_rejects_unsupported_vocabulary(spark, vocabulary):
    assert bpe.round_trip(make_documents(spark, []), vocabulary).collect() == []
    with pytest.raises(RefusedInputError):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
