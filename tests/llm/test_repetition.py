import random
from collections import Counter

from blotter.llm.repetition import RepetitionThresholds, apply_repetition_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)


def reference_repetition_metrics(text):
    words = words_of(text)

    def find_repeated_ngram_starts(width):
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        counts = Counter(ngrams)
        return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]

    longest_repeat = 0
    while find_repeated_ngram_starts(max(5, longest_repeat + 1)):
        longest_repeat = max(5, longest_repeat + 1)
    repeated_indices = {
        i + offset for i in find_repeated_ngram_starts(5) for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return repeated_indices, {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "repeat_chars": sum(len(words[i]) for i in repeated_indices),
        "longest_repeat": longest_repeat,
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a ", "é ", "b\n", "#|\t", "long ", " \n"]
    texts = [
        "".join(rng.choices(tokens[: rng.randint(1, 6)], k=n % 90)) for n in range(300)
    ]
    for row in apply_repetition_rules(
        make_documents(spark, texts + EDGE_CASE_TEXTS)
    ).collect():
        repeated_indices, expected = reference_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert {
            i for span in row.repeat_spans for i in range(*span)
        } == repeated_indices
        assert not (row.kept and row.base_failed)


def test_each_threshold_rejects_independently(spark):
    long_words = " ".join(letter * 60 for letter in "abcde")
    texts = [
        f"{make_random_text(1, 5)} {make_random_text(2, 40)} {make_random_text(1, 5)}",
        f"{make_random_text(1, 5)} {make_random_text(2, 39)} {make_random_text(1, 5)}",
        f"{long_words} {make_random_text(2, 100)} {long_words}",
        f"{make_random_text(1, 31)} {make_random_text(2, 900)} {make_random_text(1, 31)}",
    ]
    rows = collect_by_id(
        apply_repetition_rules(
            make_documents(spark, texts), RepetitionThresholds(max_longest_repeat=30)
        )
    )
    actual = [(rows[n].base_failed, rows[n].kept) for n in range(4)]
    assert actual == [(False, True), (True, False), (False, False), (False, False)]


def test_default_thresholds_reject_long_repeat_that_passes_base_rule(spark):
    texts = [
        f"{make_random_text(1, n)} {make_random_text(2, 2500 - 2 * n)} {make_random_text(1, n)}"
        for n in (50, 51, 200)
    ]
    rows = (
        apply_repetition_rules(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    actual = [(row.longest_repeat, row.base_failed, row.kept) for row in rows]
    assert actual == [(50, False, True), (51, False, False), (200, False, False)]


def test_long_text_is_not_truncated(spark):
    texts = [
        "again " * 300_000,
        f"{make_random_text(1, 7)} {make_random_text(2, 200_000)} {make_random_text(1, 7)}",
    ]
    rows = collect_by_id(
        apply_repetition_rules(make_documents(spark, texts)).drop("text")
    )
    assert (rows[0].n_repeat_words, rows[0].longest_repeat) == (300_000, 299_999)
    assert (rows[1].n_repeat_words, rows[1].longest_repeat) == (14, 7)


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    docs_df = make_documents(
        spark,
        [
            (1, make_random_text(1, 20)),
            (1, make_random_text(1, 20)),
            (None, make_random_text(1, 20)),
        ],
    )
    rows = apply_repetition_rules(
        with_clashing_columns(docs_df, "KEPT", "n_words")
    ).collect()
    actual = [(row.kept, row.n_words, row["_work"], row["a.b"]) for row in rows]
    assert actual == [(True, 20, "mine", "mine")] * 3
    assert apply_repetition_rules(make_documents(spark, [])).collect() == []
