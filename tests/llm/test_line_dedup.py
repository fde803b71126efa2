import random
from os.path import commonprefix

import pytest

from blotter.llm.line_dedup import dedup_lines
from blotter.llm.suffix_array import build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def reference_line_dedup(texts, min_chars, min_lines):
    """Return each text's duplicate line numbers, checking every line sequence against earlier ones."""
    seen, removed_per_text = set(), []
    for text in texts:
        stripped_lines = [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]
        line_numbers, removed_lines = [
            n for n, line in enumerate(stripped_lines) if line
        ], set()
        for start in range(len(line_numbers)):
            for end in range(start + min_lines, len(line_numbers) + 1):
                sequence = tuple(stripped_lines[n] for n in line_numbers[start:end])
                if sequence in seen and sum(map(len, sequence)) >= min_chars:
                    removed_lines.update(line_numbers[start:end])
                seen.add(sequence)
        removed_per_text.append(sorted(removed_lines))
    return removed_per_text


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark):
    rng = random.Random(2)
    alphabet = [-(2**63), -1, 2**62]
    sequences = [rng.choices(alphabet[: rng.randint(2, 3)], k=n) for n in range(1, 14)]
    sequences += [
        [5] * 20,
        sequences[-1],
        sequences[-1][:-1] + [7],
        [7] + sequences[-2],
    ]
    # Put two sequences in each document, separated by a gap in positions.
    rows = [
        (n // 2, n % 2 * 50 + pos, symbol)
        for n, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    suffixes = [seq[pos:] for seq in sequences for pos in range(len(seq))]
    sorted_suffixes = sorted(suffixes)

    suffix_array = build_suffix_array(
        make_documents(spark, rows, "doc int, at int, symbol bigint")
    )
    ranks = {(row.doc, row.at): row.rank for row in suffix_array.suffixes.collect()}
    assert ranks == {
        row[:2]: sorted_suffixes.index(suffix) for row, suffix in zip(rows, suffixes)
    }
    entries = suffix_array.entries.collect()
    assert sum(entry.copies for entry in entries) == len(rows)
    for entry in entries:
        assert entry.lcp == len(
            commonprefix(sorted_suffixes[entry.rank - 1 : entry.rank + 1])
        )


@pytest.mark.parametrize("min_chars, min_lines", [(9, 1), (1, 3)])
def test_removed_lines_match_brute_force(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    lines = ["a", "b", " a\r", "", "ccc", "é", "a longer line"]
    texts = ["\n".join(rng.choices([*lines, f"own {n}"], k=n % 15)) for n in range(60)]
    texts += ["\n".join("x" * 14), texts[29], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = (
        dedup_lines(make_documents(spark, texts), min_chars, min_lines)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in rows] == reference_line_dedup(
        texts, min_chars, min_lines
    )
    for row, text in zip(rows, texts):
        numbered_lines = enumerate((text or "").split("\n"))
        remaining_lines = [
            line for n, line in numbered_lines if n not in row.removed_lines
        ]
        assert row.text == (text and "\n".join(remaining_lines))


def test_handles_long_duplicates_skewed_lines_duplicate_rows_and_null_ids(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    notice = "a notice " * 20
    texts = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, f"{long_text}\nafterword"),
    ]
    texts += [(n, f"title\n{notice}\nown {n}") for n in range(10, 500)]
    docs = with_clashing_columns(
        make_documents(spark, texts), "variant", "lines", "removed_lines"
    )
    rows = dedup_lines(docs).collect()
    expected = [
        *texts[:3],
        (2, "afterword"),
        texts[4],
        *((n, f"own {n}") for n in range(11, 500)),
    ]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert {(row.variant, row.lines, row["_work"]) for row in rows} == {("mine",) * 3}


def test_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
