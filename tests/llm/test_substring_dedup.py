import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.automaton import build_automaton, matching_statistics
from blotter.llm.passages import find_shared_passages
from blotter.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)


def reference_substring_dedup(texts, width):
    seen_ngrams, removed_indices = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        removed_indices.append(
            {i + offset for i in duplicate_starts for offset in range(width)}
        )
        seen_ngrams.update(ngrams)
    return removed_indices


@given(st.lists(st.text("abc", max_size=20), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_match_brute_force(passages, text):
    def longest_match_length(end):
        match_lengths = (
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in p for p in passages)
        )
        return max(match_lengths, default=0)

    actual = matching_statistics(build_automaton(passages), [text, text])
    assert (
        list(actual) == [longest_match_length(end + 1) for end in range(len(text))] * 2
    )


# Small shard sizes put most passages in non-broadcast shards and split long documents.
@pytest.mark.parametrize("width, shard_words", [(13, 1 << 16), (13, 100), (2, 10)])
def test_removed_spans_match_brute_force(spark, width, shard_words):
    rng = random.Random(width + shard_words)
    shared_words = make_random_text(1, 300).split()
    texts = [" ".join(rng.choices("aA", k=n)) for n in range(80)]
    for n in range(120):
        start = rng.randrange(300)
        passage = " ".join(shared_words[start : start + rng.randint(5, 120)])
        texts.append(
            f"{make_random_text(n + 10, n % 9)}\n{passage} {make_random_text(2, 30)}\t{make_random_text(n + 500, n % 20)}"
        )
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)

    rows = (
        dedup_substrings(make_documents(spark, texts), width, shard_words)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed_indices in zip(
        rows, texts, reference_substring_dedup(texts, width), strict=True
    ):
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_indices
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_indices),
        )
        assert words_of(row.text) == [
            w for i, w in enumerate(words_of(text)) if i not in removed_indices
        ]
        assert removed_indices or row.text == text


def test_handles_long_duplicate_passage_duplicate_rows_and_null_ids(spark):
    long_text = make_random_text(1, 100_000)
    self_repeating_text = f"{make_random_text(2, 20)} {make_random_text(2, 20)}"
    unchanged_rows = [(1, long_text), (1, long_text), (1, f"other {long_text[:900]}")]
    unchanged_rows += [(None, long_text), (3, self_repeating_text), (4, None)]
    input_rows = unchanged_rows + [(2, f"before\n{long_text}\tafter")] * 2
    docs_df = with_clashing_columns(
        make_documents(spark, input_rows), "start", "removed_spans", "n_words"
    )
    rows = dedup_substrings(docs_df).collect()
    expected = unchanged_rows + [(2, "before\n\tafter")] * 2
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert {(row.start, row["_work"]) for row in rows} == {("mine", "mine")}


def test_handles_empty_input(spark):
    assert dedup_substrings(make_documents(spark, [])).collect() == []


def test_deduplicates_against_every_text_sharing_an_earlier_id(spark):
    common_prefix = make_random_text(0, 40)
    rows = [(1, f"{common_prefix} {make_random_text(n, 20)}") for n in range(1, 60)]
    # Each of these documents is a single n-gram that appears in exactly one text above.
    rows += [
        (1 + n, " ".join(text.split()[28:41])) for n, (_, text) in enumerate(rows, 1)
    ]
    deduped_rows = dedup_substrings(
        make_documents(spark, rows), shard_words=64
    ).collect()
    expected = [(doc_id, 0 if doc_id == 1 else 13) for doc_id, _ in rows]
    assert sorted((row.doc_id, row.n_removed) for row in deduped_rows) == expected


def test_reference_words_per_bucket_stay_bounded_when_texts_share_an_id(spark):
    texts = [
        f"{make_random_text(0, 40)} {make_random_text(n, 40)}" for n in range(1, 200)
    ]
    docs_df = make_documents(
        spark, [(0, text) for text in texts] + list(enumerate(texts, 1))
    )
    chunks_df = docs_df.selectExpr(
        "doc_id", "hash(text) AS variant", "0 AS start", "text AS content"
    )
    references_df = find_shared_passages(chunks_df, 13, 6, home_words=1000).where(
        "is_reference"
    )
    bucket_sizes_df = (
        references_df.selectExpr("home", "size(content) AS words")
        .groupBy("home")
        .sum("words")
    )
    assert max(word_count for _, word_count in bucket_sizes_df.collect()) <= 2 * 80
