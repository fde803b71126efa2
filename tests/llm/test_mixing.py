import random
from collections import Counter

import pytest

from blotter.llm.mixing import COPIES_PER_CHUNK, Recipe, mix_sources, plan_mix
from blotter.llm.queries import MIX_CONFIG
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_allocation(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weight = sum(w for name, w in weights.items() if name not in capped)
        shares = {
            name: remaining_budget * w / uncapped_weight
            for name, w in weights.items()
            if name not in capped
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in shares
            if shares[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_plan_redistributes_budget_and_meets_word_targets(spark, many_partitions):
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["B", "a", "a", "é", "～", "🙂", "", None]
    rows = [
        (n, make_random_text(n, rng.randint(0, 40)), rng.choice(sources))
        for n in range(600)
    ]
    rows += [(600 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (700, None, "Empty")
    ]
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))

    plan = sorted(
        plan_mix(
            make_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), MIX_CONFIG
        ).collect()
    )
    assert [row.size for row in plan] == [len(words_of(text)) for _, text, _ in rows]
    for source, target in reference_allocation(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    reordered_plan_df = plan_mix(
        make_documents(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(5),
        MIX_CONFIG,
    )
    assert sorted(reordered_plan_df.collect()) == plan


def test_mix_upsamples_and_truncates_texts_by_source_weight(spark):
    rows = [
        (1, " one\ttwo\n three four ", "cut"),
        (2, "a b", None),
        (2, "a b", None),
        (None, "c d", None),
        (3, "w " * 8, "unwanted"),
        (4, None, "cut"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), "size", "taken", "epoch"
    )
    mixed_df = mix_sources(docs, Recipe({"cut": 1, None: 10}, scale=19 / 18))
    assert Counter(
        (row.doc_id, row.epoch, row.text, row.size) for row in mixed_df.collect()
    ) == {
        (1, 0, " one\ttwo\n three four ", "mine"): 1,
        (1, 1, " one\ttwo\n three", "mine"): 1,
        (2, 0, "a b", "mine"): 2,
        (2, 1, "a b", "mine"): 2,
        (None, 0, "c d", "mine"): 1,
        (None, 1, "c d", "mine"): 1,
    }
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_truncates_long_text_to_budget(spark):
    docs = make_documents(
        spark, [(1, "word " * 300_000, "only")], SOURCE_DOCUMENT_SCHEMA
    )
    (row,) = mix_sources(docs, Recipe([1], scale=0.5)).collect()
    assert row.text == ("word " * 150_000).strip()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, many_partitions):
    n_copies = 20 * COPIES_PER_CHUNK + 1
    docs = spark.range(n_copies).selectExpr(
        "1L AS doc_id", "'a b' AS text", "'only' AS source"
    )
    plan_df = plan_mix(docs, Recipe([1])).selectExpr(
        "taken", "spark_partition_id() AS task"
    )
    partition_counts = plan_df.groupBy("taken", "task").count().collect()
    assert {row.taken for row in partition_counts} == {2}
    assert (
        sum(row["count"] for row in partition_counts)
        == n_copies
        > 2 * max(row["count"] for row in partition_counts)
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert (
        plan_mix(
            make_documents(spark, [], SOURCE_DOCUMENT_SCHEMA), MIX_CONFIG
        ).collect()
        == []
    )
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            Recipe(weights)
