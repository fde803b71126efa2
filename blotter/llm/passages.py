"""Split a corpus into reference passages and the candidate passages to match against them.

Each word window has an anchor (a minimizer): the minimum hash of its shorter n-grams. Equal windows
have equal anchors, so a window whose anchor occurs in no other document can be skipped. The first
document containing an anchor is its reference, and all windows with that anchor get the same
partition key, `home`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sorted_unique_per_row,
)
from blotter.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    with_computed_columns,
    map_blocks,
    stored,
)
from blotter.llm.words import (
    hash_windows,
    hash_words,
    split_words,
    remaining_word_counts,
)

PASSAGE_SCHEMA = "doc_id bigint, variant int, start int, content array<bigint>"


def find_shared_passages(
    segments: DataFrame, window: int, anchor_words: int, home_words: int
) -> DataFrame:
    """Return maximal runs of windows with the same partition key (`home`), flagged `is_reference`.

    `segments` has `doc_id`, `variant`, the word offset `start`, and `content` (text or word
    hashes). The output `content` is always word hashes. A reference document longer than
    `home_words` words is spread over several partitions. If several texts with the smallest id
    share an anchor, one is the reference and the rest are flagged `is_sibling`, so partition size
    does not grow with their number.
    """
    window_kwargs = {"window": window, "anchor_words": anchor_words}
    list_anchors = partial(_list_anchors, home_words=home_words, **window_kwargs)
    with_anchors = with_computed_columns(
        segments, list_anchors, "homes int, anchors array<bigint>", F.col("content")
    )
    doc_anchors = stored(
        with_anchors.select(*DOCUMENT_KEY, "start", "homes", "anchors")
    )
    doc_anchors = doc_anchors.withColumn("anchor", F.explode("anchors"))

    # Set the low bit to keep the key nonzero, since 0 means "no partition".
    partition_key = F.xxhash64(
        "owner", "owner_variant", F.pmod("anchor", "homes")
    ).bitwiseOR(1)
    shared_anchors = stored(
        doc_anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("owner"),
            F.min_by("variant", "doc_id").alias("owner_variant"),
            F.max("doc_id").alias("last"),
            F.max("homes").alias("homes"),
        )
        .where(F.col("owner") < F.col("last"))
        .select("anchor", "owner", "owner_variant", partition_key.alias("home"))
    )
    routes = stored(
        doc_anchors.join(shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.collect_set(F.struct(*shared_anchors.columns)).alias("routes"))
    )
    routed = segments.join(routes.hint("shuffle_hash"), [*DOCUMENT_KEY, "start"])
    schema = f"{PASSAGE_SCHEMA}, home bigint, is_reference boolean, is_sibling boolean"
    return stored(
        map_blocks(
            routed,
            partial(_split_by_partition, **window_kwargs),
            schema,
            sized_by="content",
        )
    )


def word_hashes(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and row offsets for an array of texts or passages."""
    if pa.types.is_nested(content.type):
        hashes, offsets = from_list_array(content)
        return hashes.to_numpy(), offsets
    words, offsets = split_words(content)
    return hash_words(words).view(np.int64), offsets


def extract_passages(
    block: pa.RecordBatch,
    hashes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    window: int,
) -> tuple[Columns, np.ndarray]:
    """Return one passage per run of windows with the same label, and each run's start index."""
    starts, ends = find_runs(labels, offsets)
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    lengths = ends - starts + window - 1
    passages = {
        "doc_id": block["doc_id"].to_numpy()[row_idx],
        "variant": block["variant"].to_numpy()[row_idx],
        "start": block["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
        "content": to_list_array(
            hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
    }
    return passages, starts


def _compute_anchors(hashes: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """Return the anchor of the window starting at each word."""
    ngram_hashes = hash_windows(hashes.view(np.uint64), anchor_words).view(np.int64)
    anchors = ngram_hashes.copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(anchors[:-shift], ngram_hashes[shift:], out=anchors[:-shift])
    return anchors


def _list_anchors(
    content: pa.Array, window: int, anchor_words: int, home_words: int
) -> Columns:
    hashes, offsets = word_hashes(content)
    is_full_window = remaining_word_counts(offsets) >= window
    anchors = _compute_anchors(hashes, window, anchor_words)[is_full_window]
    return {
        "homes": np.diff(offsets) // home_words + 1,
        "anchors": to_list_array(
            *sorted_unique_per_row(anchors, lengths_to_offsets(is_full_window)[offsets])
        ),
    }


def _split_by_partition(
    block: pa.RecordBatch, window: int, anchor_words: int
) -> Columns:
    routes = block["routes"].flatten().sort(by="anchor")
    shared_anchors, owner_ids, owner_variants, partition_keys = (
        column.to_numpy() for column in routes.flatten()
    )
    hashes, offsets = word_hashes(block["content"])
    anchors = _compute_anchors(hashes, window, anchor_words)
    route_idx = np.searchsorted(shared_anchors[:-1], anchors)
    labels = partition_keys[route_idx] * (
        (shared_anchors[route_idx] == anchors)
        & (remaining_word_counts(offsets) >= window)
    )
    passages, starts = extract_passages(block, hashes, offsets, labels, window)
    same_id = owner_ids[route_idx[starts]] == passages["doc_id"]
    same_text = owner_variants[route_idx[starts]] == passages["variant"]
    flags = {"is_reference": same_id & same_text, "is_sibling": same_id & ~same_text}
    return {**passages, **flags, "home": labels[starts]}
