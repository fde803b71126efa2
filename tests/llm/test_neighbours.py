import numpy as np
import pytest

from blotter.llm.hnsw import NO_NODE, build_layers, search_layers
from blotter.llm.neighbours import IndexConfig, build_index, search_index
from tests.llm.corpora import make_documents, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_point_cloud(kind, size):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(size, 48))
    if kind == "clusters":
        points = rng.normal(size=(30, 48))[rng.integers(30, size=size)] + points / 20
    if kind == "lengths":
        points *= rng.lognormal(sigma=0.7, size=(size, 1))
    return points


@pytest.mark.parametrize("kind", ["even", "clusters", "lengths"])
def test_single_hnsw_graph_meets_recall_target(kind):
    points = make_point_cloud(kind, 4000).astype(np.float32)
    layers = build_layers(points, degree=32, beam=64)
    assert [len(layer) for layer in layers] == [15, 250, 4000]
    assert all(NO_NODE <= layer.min() and layer.max() < len(layer) for layer in layers)
    candidates = search_layers(points, layers, points[-200:], beam=128)
    exact_neighbours = np.argsort(-points[-200:] @ points.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, candidates)
            ]
        )
        >= 0.95
    )


def test_search_across_shards_and_blocks_has_exact_scores_and_high_recall(spark):
    points = make_point_cloud("even", 3000)
    vectors_df = make_documents(spark, points.tolist(), VECTOR_SCHEMA)
    index = build_index(vectors_df, IndexConfig(shard_vectors=1000))
    assert sorted(n for shard in index.collect() for n in shard.ids) == list(
        range(3000)
    )

    queries_df = vectors_df.where("vec_id % 20 = 0")
    hits = sorted(search_index(index, queries_df, 20, block_queries=60).collect())
    assert [hit[:2] for hit in hits] == [
        (q, n + 1) for q in range(0, 3000, 20) for n in range(20)
    ]
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact_scores = [scores[hit.query_id, hit.vec_id] for hit in hits]
    assert [hit.score for hit in hits] == pytest.approx(exact_scores, rel=1e-12)
    top_k_thresholds = np.sort(scores, axis=1)[[hit.query_id for hit in hits], -20]
    assert np.mean(exact_scores >= top_k_thresholds) >= 0.95


def test_handles_invalid_vectors_ties_duplicates_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *invalid_vectors,
        (10, [1.0, 0.0]),
        (12, [2.0, 5.0]),
        (11, [2.0, -5.0]),
        (11, [2.0, -5.0]),
    ]
    rows += [(13, [-1e200, 0.0]), (14, [1.0, 1.0, 1.0]), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(
        make_documents(spark, rows, VECTOR_SCHEMA), "score", "shard"
    )
    hits_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id <= 10 or vec_id = 14"), k=20
    )
    assert sorted(hits_df.collect()) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1e200),
    ]


def test_returns_smallest_ids_among_many_duplicate_vectors(spark):
    rows = [[3.0, 3.0] if n % 2 else [1.0, n / 900] for n in range(900)]
    vectors_df = make_documents(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, IndexConfig(shard_vectors=300))
    hits_df = search_index(index, vectors_df.where("vec_id = 3"), k=4)
    assert [hit.vec_id for hit in sorted(hits_df.collect())] == [1, 5, 7, 9]


def test_skewed_id_is_spread_across_shards(spark):
    rows = [
        (7 if n % 3 == 0 else n, point)
        for n, point in enumerate(make_point_cloud("even", 900).tolist())
    ]
    index = build_index(
        make_documents(spark, rows, VECTOR_SCHEMA), IndexConfig(shard_vectors=100)
    )
    shard_sizes = [len(shard.ids) for shard in index.collect()]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 150


@pytest.mark.parametrize("length", [1, 5])
def test_id_with_many_vectors_is_deduplicated_in_results(spark, length):
    points = make_point_cloud("even", 1200)
    ids = np.arange(1200)
    points[1::3] *= length
    ids[1::3] = 7
    vectors_df = make_documents(
        spark, list(zip(ids.tolist(), points.tolist())), VECTOR_SCHEMA
    )
    hits = search_index(
        build_index(vectors_df), vectors_df.where("vec_id % 60 = 0"), k=20
    ).collect()

    expected = set()
    for query_id in range(0, 1200, 60):
        ranked_ids = dict.fromkeys(ids[np.argsort(-points @ points[query_id])].tolist())
        expected |= {
            (query_id, n) for n in [n for n in ranked_ids if n != query_id][:20]
        }
    actual = {(hit.query_id, hit.vec_id) for hit in hits}
    assert len(hits) == len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_empty_input(spark):
    index = build_index(make_documents(spark, [], VECTOR_SCHEMA))
    assert (
        search_index(
            index, make_documents(spark, [[1.0]], VECTOR_SCHEMA), k=3
        ).collect()
        == []
    )
