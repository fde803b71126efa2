"""Deduplicate long word sequences across documents using suffix automata.

The corpus is matched against itself. First occurrences are partitioned into shards of bounded size,
each with a suffix automaton, and later documents are streamed through the automata they can match.
The shard with the most duplicated passages is broadcast. Total shard size grows with the corpus,
so each remaining shard is sent only to the tasks that match against it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import spans_to_mask, find_runs
from blotter.llm.automaton import Automaton, build_automaton, matching_statistics
from blotter.llm.corpus import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    Columns,
    with_computed_columns,
    select_keyed_documents,
    join_results,
    map_blocks,
    map_groups,
    stored,
    sanitized_text,
)
from blotter.llm.passages import (
    PASSAGE_SCHEMA,
    extract_passages,
    find_shared_passages,
    word_hashes,
)
from blotter.llm.words import word_bounds, remaining_word_counts

SHARD_WORDS = 1 << 16
# Number of words a task streams per word of shard capacity.
STREAM_RATIO = 8
MATCHED, UNMATCHED = 1, 2
MATCH_RESULT_SCHEMA = f"{PASSAGE_SCHEMA}, end int, matched boolean"


def dedup_substrings(
    docs: DataFrame, min_words: int = 13, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove `text` spans of at least `min_words` words found in a document with a smaller id.

    Words are compared by 64-bit hash, without normalization, against the original input. Whitespace
    around a removed span is preserved. Adds `n_words` (of the input), `n_removed` and
    `removed_spans` (half-open word offsets). Each automaton indexes about `shard_words` words.

    Rows with a null or empty text or a null id are unchanged. Repeats within one text or between
    rows with the same id are ignored, so duplicate rows get the same result.
    """
    if min_words < 1:
        raise ValueError("a stretch needs at least one word")
    segments = (
        select_keyed_documents(docs)
        .withColumnRenamed("text", "content")
        .withColumn("start", F.lit(0))
    )
    # A window missing from its anchor's first document may still be shared by later documents.
    # A second pass uses these few windows as their own anchors, which resolves all of them.
    first_pass = _match_passages(
        segments, min_words, max(1, min_words // 2), shard_words
    )
    unmatched = first_pass.where(~F.col("matched")).select(*segments.columns)
    second_pass = _match_passages(unmatched, min_words, min_words, shard_words)

    matches = first_pass.unionByName(second_pass).where("matched")
    spans = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    docs_with_spans = join_results(
        docs, stored(spans), lambda result: {"removed_spans": result["spans"]}
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    text = F.when(F.col("text").isNotNull(), sanitized_text()).alias("text")
    return with_computed_columns(
        docs_with_spans, _remove_spans, schema, F.struct(text, "removed_spans")
    )


def _match_passages(
    segments: DataFrame, window_words: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Split later documents' passages into spans flagged by whether they match their reference.

    A sibling passage is not later than its reference, so it is always returned as unmatched,
    but other passages may match it.
    """
    shared_passages = find_shared_passages(
        segments, window_words, anchor_words, max(1, shard_words // 2)
    )
    passages = shared_passages.where("NOT is_sibling").drop("is_sibling")
    n_words = F.size("content")
    is_reference = F.col("is_reference")
    key_stats = stored(
        passages.groupBy("home").agg(
            F.sum(F.when(is_reference, n_words)).alias("held"),
            F.sum(F.when(~is_reference, n_words)).alias("streamed"),
        )
    )
    skew_order = [(F.col("streamed") / F.col("held")).desc(), "home"]
    hot_keys = stored(
        key_stats.orderBy(*skew_order)
        .limit(shard_words // window_words)
        .withColumn("filled", F.sum("held").over(Window.orderBy(*skew_order)))
        .where(F.col("filled") <= shard_words)
        .select("home")
    ).hint("broadcast")
    broadcast_results = _match_by_broadcast(
        passages.join(hot_keys, "home", "left_semi"), window_words
    )
    remaining_passages, remaining_stats = (
        df.join(hot_keys, "home", "left_anti") for df in (passages, key_stats)
    )
    results = broadcast_results.unionByName(
        _match_by_shard(remaining_passages, remaining_stats, window_words, shard_words)
    )
    results = results.withColumn("content", F.when(~F.col("matched"), F.col("content")))
    unmatched_cols = {"end": F.col("start") + n_words, "matched": F.lit(False)}
    siblings = (
        shared_passages.where("is_sibling")
        .withColumns(unmatched_cols)
        .select(*results.columns)
    )
    return stored(results.unionByName(siblings))


def _match_by_broadcast(passages: DataFrame, window_words: int) -> DataFrame:
    """Match against a broadcast automaton to avoid a shuffle. The reference must fit one shard."""
    reference = passages.where("is_reference").select("content").distinct().toArrow()
    automaton = build_automaton(reference["content"].to_pylist())
    broadcast_automaton = passages.sparkSession.sparkContext.broadcast(automaton)
    probes = passages.where(~F.col("is_reference"))
    return map_blocks(
        probes,
        lambda block: _match_block(block, broadcast_automaton.value, window_words),
        MATCH_RESULT_SCHEMA,
        "content",
    )


def _match_by_shard(
    passages: DataFrame, key_stats: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Match passages per shard, salting skewed shards in proportion to their streamed words."""
    n_shards = key_stats.agg(F.zeroifnull(F.sum("held"))).first()[0] // shard_words + 1
    shard = F.pmod(F.xxhash64("home"), F.lit(n_shards))
    required_tasks = F.ceil(F.sum("streamed") / (STREAM_RATIO * shard_words)).alias(
        "tasks"
    )
    skewed_shards = stored(
        key_stats.groupBy(shard.alias("shard"))
        .agg(required_tasks)
        .where(F.col("tasks") > 1)
    )

    n_tasks = F.coalesce("tasks", F.lit(1))
    salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_tasks))
    task_ids = F.when(
        F.col("is_reference"), F.sequence(F.lit(0), n_tasks - 1)
    ).otherwise(salt)
    # Deduplicate reference passages so that duplicate rows don't send many copies to one task.
    deduped = (
        passages.where("is_reference")
        .distinct()
        .unionByName(passages.where("NOT is_reference"))
    )
    sharded = deduped.withColumn("shard", shard).join(skewed_shards, "shard", "left")

    def match_group(group: pa.RecordBatch) -> Columns:
        is_reference = group["is_reference"].to_numpy(zero_copy_only=False)
        automaton = build_automaton(
            _iter_hash_lists(*word_hashes(group["content"].filter(is_reference)))
        )
        return _match_block(group.filter(~is_reference), automaton, window_words)

    sharded = sharded.withColumn("task", F.explode(task_ids))
    return map_groups(sharded, ["shard", "task"], match_group, MATCH_RESULT_SCHEMA)


def _match_block(
    block: pa.RecordBatch, automaton: Automaton, window_words: int
) -> Columns:
    hashes, offsets = word_hashes(block["content"])
    match_lengths = np.fromiter(
        matching_statistics(automaton, _iter_hash_lists(hashes, offsets)),
        int,
        len(hashes),
    )
    is_match_start = np.roll(match_lengths >= window_words, 1 - window_words)
    statuses = np.where(is_match_start, MATCHED, UNMATCHED) * (
        remaining_word_counts(offsets) >= window_words
    )
    spans, start_idx = extract_passages(block, hashes, offsets, statuses, window_words)
    ends = spans["start"] + np.diff(spans["content"].offsets)
    return {**spans, "end": ends, "matched": statuses[start_idx] == MATCHED}


def _iter_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    return (hashes[start:end].tolist() for start, end in pairwise(offsets.tolist()))


def _remove_spans(rows: pa.StructArray) -> Columns:
    texts, spans = rows.flatten()
    results = map(
        _remove_spans_from_text,
        texts.cast(pa.large_binary()).to_pylist(),
        spans.to_pylist(),
    )
    return dict(zip(("text", "n_words", "n_removed", "removed_spans"), zip(*results)))


def _remove_spans_from_text(text: bytes | None, spans: list[dict] | None) -> tuple:
    word_starts, word_ends = word_bounds(text or b"")
    if not spans:
        return text, len(word_starts), 0, []
    bounds = np.array([(span["start"], span["end"]) for span in spans])
    removed_mask = spans_to_mask(*bounds.T, len(word_starts))
    run_starts, run_ends = find_runs(removed_mask, np.array([0, len(word_starts)]))
    retained_ranges = zip(
        [0, *word_ends[run_ends - 1]], [*word_starts[run_starts], len(text)]
    )
    merged_spans = list(zip(run_starts.tolist(), run_ends.tolist()))
    return (
        b"".join(text[start:end] for start, end in retained_ranges),
        len(word_starts),
        int(removed_mask.sum()),
        merged_spans,
    )
