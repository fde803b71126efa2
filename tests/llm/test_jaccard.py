import random
from itertools import combinations

import pytest

from blotter.llm.components import find_connected_components
from blotter.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from blotter.llm.shingles import Similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)


def reference_clusters(texts, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= similarity.percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [(n, len(shingle_sets[n]), component_ids[n]) for n in range(len(texts))]


def make_near_duplicates(rng, original, n_copies):
    """Return the original text plus near duplicates, each a few random edits from an earlier one."""
    variants = [original.split()]
    for _ in range(n_copies):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyZz", k=rng.randint(0, 2)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(Similarity(3, 90), 1 << 17), (Similarity(5, 80), 900), (Similarity(1, 50), 1500)],
)
def test_groups_match_brute_force(spark, similarity, block_shingles):
    rng = random.Random(block_shingles)
    texts = [
        t
        for n in (1, 3, 12, 40, 60, 90, 200)
        for t in make_near_duplicates(rng, make_random_text(n, n), 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "two words",
        "two\n words",
        "words two",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), similarity, block_shingles
    )
    assert sorted(groups_df.collect()) == reference_clusters(texts, similarity)


def test_threshold_is_inclusive_across_bands_and_for_long_texts(spark):
    texts = []
    for size in [*range(10, 300, 10), 100_000]:
        words = [f"{size}-{n}" for n in range(size)]
        texts += map(
            " ".join, (words, words[size // 10 :], words[: size * 9 // 10 - 1])
        )
    groups_df = near_duplicate_groups(make_documents(spark, texts), Similarity(1, 90))
    component_ids = [row.component_id for row in sorted(groups_df.collect())]
    assert component_ids == [n - (n % 3 == 1) for n in range(len(texts))]


def test_deduplicates_large_group_and_duplicate_rows_but_keeps_null_ids(spark):
    original = make_random_text(1, 100)
    near_duplicates = [(n, f"{original} {n % 500}") for n in range(10, 3000)]
    exact_duplicates = [(1, original), (2, make_random_text(2, 100)), (3, None)] * 500
    expected = [
        *exact_duplicates[:3],
        (2, make_random_text(3, 100)),
        (4, ""),
        (None, original),
        (None, original),
    ]
    docs = make_documents(spark, near_duplicates + exact_duplicates + expected)
    docs = with_clashing_columns(
        docs, "size", "component_id", "count", "first", "is_first"
    )
    rows = drop_near_duplicates(docs).collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert {row[2:] for row in rows} == {("mine",) * 7}


def test_other_columns_break_ties_on_id_and_text(spark):
    rows = [
        (1, "the same text", source, {"from": source})
        for source in ("web", "books", "news")
    ]
    docs = make_documents(
        spark, rows, "doc_id int, text string, source string, tags map<string,string>"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and deduped_df.collect() == [rows[1]]


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_connected_components_map_chain_to_smallest_node(spark):
    nodes = random.Random(0).sample(range(-5, 35), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    components_df = find_connected_components(
        make_documents(spark, edges, "high bigint, low bigint")
    )
    assert sorted(components_df.collect()) == [(n, -5) for n in range(-4, 35)] + [
        (101, 100)
    ]
