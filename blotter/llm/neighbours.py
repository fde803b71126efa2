"""Approximate nearest neighbour search by inner product, merging results from per-shard HNSW graphs.

Vector tables have `vec_id` and `embedding` columns. A row is skipped if its id is null or its
vector is null, zero or has a null or non-finite component. Only vectors with the same number of
dimensions are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import lengths_to_offsets, concat_ranges
from blotter.llm.corpus import Columns, map_groups, stored
from blotter.llm.hnsw import MAX_INSERT_BATCH, NO_NODE, build_layers, search_layers

SHARD_SCHEMA = """
    dimensions int, shard bigint, vectors array<double>, ids array<bigint>, id_offsets array<int>,
    layer_sizes array<int>, neighbours array<int>
"""
HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
BEAM_GROWTH = 4


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: approximate vectors per shard, node degree and construction beam width."""

    shard_vectors: int = 8192
    degree: int = 32
    build_beam: int = 64


def build_index(vectors: DataFrame, shape: IndexConfig = IndexConfig()) -> DataFrame:
    """Index all valid vectors, returning one Parquet-compatible row of flat arrays per shard.

    Rows are hash-partitioned into shards by id and vector, so a large group sharing either does
    not cause skew. Identical vectors within a shard become one node that holds all their ids.
    """
    valid_vectors = _filter_valid_vectors(vectors).distinct()
    n_shards = max(1, -(-vectors.count() // shape.shard_vectors))
    sharded = valid_vectors.withColumn("shard", _hash_bucket(n_shards))
    index = map_groups(
        sharded,
        ["dimensions", "shard"],
        partial(_build_shard, shape=shape),
        SHARD_SCHEMA,
    )
    return stored(index)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (1-based), `vec_id` and `score`.

    A query's own id is excluded. `score` is the exact inner product in double precision, and ties
    go to the smaller id. Rows that share an id are deduplicated, keeping the best score. A larger
    `beam_width` improves recall; it grows automatically for queries that find fewer than `k` ids.
    Each task searches one shard for about `block_queries` queries.
    """
    n_shards = index.agg(F.zeroifnull(F.max("shard"))).first()[0] + 1
    n_blocks = max(1, -(-queries.count() // block_queries))
    query_blocks = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("block", _hash_bucket(n_blocks))
    )
    cogroup_key = ["dimensions", "shard", "block"]

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            block.combine_chunks().to_batches(MAX_INSERT_BATCH)
            if len(shard) and len(block)
            else []
        )
        results = (
            hits
            for batch in batches
            for hits in _search_shard(shard, batch, k, beam_width)
        )
        return pa.Table.from_batches(results, HIT_SCHEMA)

    hits = (
        index.withColumn("block", _explode_buckets(n_blocks))
        .groupBy(*cogroup_key)
        .cogroup(
            query_blocks.withColumn("shard", _explode_buckets(n_shards)).groupBy(
                *cogroup_key
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, so checking the maximum absolute value catches both.
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    has_no_nulls = F.forall(embedding, lambda component: component.isNotNull())
    is_valid = (
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("bigint"), embedding, F.size(embedding).alias("dimensions")
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1)))


def _build_shard(rows: pa.RecordBatch, shape: IndexConfig) -> Columns:
    unique_vectors, inverse = np.unique(
        _embedding_matrix(rows), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    node_idx = np.argsort(permutation)[inverse]
    ids = rows["vec_id"].to_numpy()
    layers = build_layers(_scale_to_float32(vectors), shape.degree, shape.build_beam)
    return {
        "dimensions": rows["dimensions"][:1],
        "shard": rows["shard"][:1],
        "vectors": [vectors.ravel()],
        "ids": [ids[np.lexsort([ids, node_idx])]],
        "id_offsets": [lengths_to_offsets(np.bincount(node_idx)).astype(np.int32)],
        "layer_sizes": [[len(layer) for layer in layers]],
        "neighbours": [np.vstack(layers).ravel()],
    }


def _search_shard(
    shard: pa.Table, batch: pa.RecordBatch, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    vectors, ids, id_offsets, layer_sizes, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "ids", "id_offsets", "layer_sizes", "neighbours")
    )
    vectors, queries, beam_width = (
        vectors.reshape(layer_sizes[-1], -1),
        _embedding_matrix(batch),
        max(beam_width, k + 1),
    )
    layers = np.split(
        neighbours.reshape(layer_sizes.sum(), -1), np.cumsum(layer_sizes)[:-1]
    )
    candidates = search_layers(
        _scale_to_float32(vectors),
        layers,
        _scale_to_float32(queries, axis=1),
        beam_width,
    )

    query_idx, node_idx = (
        np.nonzero(candidates != NO_NODE)[0],
        candidates[candidates != NO_NODE],
    )
    # Sum the components in a fixed order so floating-point scores are identical across shards.
    score = sum(q[query_idx] * v[node_idx] for q, v in zip(queries.T, vectors.T))
    id_counts = np.minimum(np.diff(id_offsets)[node_idx], k + 1)
    query_idx, score = np.repeat(query_idx, id_counts), np.repeat(score, id_counts)
    query_id = batch["vec_id"].to_numpy()[query_idx]
    vec_id = ids[concat_ranges(id_offsets[node_idx], id_counts)]

    order = _rank_hits(query_idx, vec_id, score)
    order = order[(vec_id != query_id)[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    needs_retry = (np.bincount(query_idx[top_k], minlength=len(batch)) < k) & (
        beam_width < len(vectors)
    )
    top_k = top_k[~needs_retry[query_idx[top_k]]]
    yield pa.record_batch(
        [query_id[top_k], vec_id[top_k], score[top_k]], schema=HIT_SCHEMA
    )
    # Retry in smaller batches so the wider beam stays within the same memory budget.
    for retry_batch in pa.table(batch.filter(needs_retry)).to_batches(
        max(1, len(batch) // BEAM_GROWTH)
    ):
        yield from _search_shard(shard, retry_batch, k, beam_width * BEAM_GROWTH)


def _rank_hits(
    query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return hit indices sorted by query and descending score, keeping the best per query and id."""
    id_order = np.lexsort([-score, vec_id, query_idx])
    is_duplicate = (np.diff(query_idx[id_order]) == 0) & (
        np.diff(vec_id[id_order]) == 0
    )
    unique_hits = np.delete(id_order, np.flatnonzero(is_duplicate) + 1)
    return unique_hits[np.lexsort([-score[unique_hits], query_idx[unique_hits]])]


def _embedding_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaling them so products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
