"""Quality rules that reject short and repetitive documents using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    spans_to_mask,
    offsets_to_row_indices,
    row_maxima,
    row_sums,
    find_runs,
    spans_to_list_array,
)
from blotter.llm.corpus import (
    SPANS_TYPE,
    Columns,
    with_computed_columns,
    sanitized_text,
)
from blotter.llm.words import NON_SPACE_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
METRICS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint,
    repeat_chars bigint, longest_repeat bigint, repeat_spans {SPANS_TYPE}
"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds that a document must meet to be kept.

    A repeat is a sequence of at least `min_repeat` words that occurs more than once in a document.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 50


def apply_repetition_rules(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each text and flag passing documents as `kept`.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line), `repeat_spans` (the union of all repeats, first occurrences
    included, as half-open word offsets), `n_repeat_words`, `repeat_chars` and `covered_fraction`
    (the words, characters and fraction of characters in those spans) and `longest_repeat` (in
    words). `base_failed` flags documents that are too short or have too many repeated words;
    `kept` also applies the thresholds on the covered fraction and the longest repeat.

    Each row is evaluated on its full text alone, without a shuffle, so null ids and duplicate rows
    do not affect the result. A null or empty text has 0 for every metric and fails as too short.
    """
    lines = F.filter(
        F.split(sanitized_text(), "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)
    )
    with_metrics = with_computed_columns(
        docs,
        partial(_compute_repetition_metrics, min_repeat=thresholds.min_repeat),
        METRICS_SCHEMA,
    )
    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_word_percent * F.col("n_words")
    flagged = with_metrics.withColumns(
        {
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "bigint"
            ),
            "covered_fraction": F.zeroifnull(
                F.try_divide("repeat_chars", "word_chars")
            ),
            "base_failed": too_short | too_repetitive,
        }
    )
    return flagged.withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("covered_fraction") <= thresholds.max_covered_fraction)
        & (F.col("longest_repeat") <= thresholds.max_longest_repeat),
    )


def _compute_repetition_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words, offsets = split_words(texts)
    repeat_lengths = _longest_repeat_lengths(
        words.dictionary_encode().indices.to_numpy(), offsets
    )
    repeat_lengths[repeat_lengths < min_repeat] = 0
    # A repeat is maximal unless the one that starts a word earlier contains it.
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    repeat_mask = spans_to_mask(starts, starts + repeat_lengths[starts], len(words))
    word_lengths = pc.utf8_length(words).to_numpy()
    return {
        "n_words": np.diff(offsets),
        "word_chars": row_sums(word_lengths, offsets),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_repeat_words": row_sums(repeat_mask, offsets),
        "repeat_chars": row_sums(word_lengths * repeat_mask, offsets),
        "longest_repeat": row_maxima(repeat_lengths, offsets),
        "repeat_spans": spans_to_list_array(*find_runs(repeat_mask, offsets), offsets),
    }


def _longest_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each word.

    This is the depth of the innermost LCP interval containing the word's suffix. Each text gets
    its own symbol range and end sentinel, so one suffix array covers a whole block of texts.
    """
    sentinels = -np.arange(1, len(offsets))
    symbols = np.insert(
        offsets_to_row_indices(offsets) * len(word_ids) + word_ids,
        offsets[1:],
        sentinels,
    )
    suffix_array, ranks = _sort_suffixes(symbols)
    lcp = _compute_lcp_array(suffix_array, ranks)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return repeat_lengths[symbols >= 0]


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the rank of each suffix by its first 1, 2, 4, ... symbols."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    ranks = []
    active_idx, keys = np.arange(size), symbols
    while len(active_idx):
        sort_order = np.argsort(keys)
        suffix_array[active_idx] = suffixes = suffix_array[active_idx][sort_order]
        is_group_start = np.concatenate(
            [[True], np.diff(keys[sort_order]) != 0, [True]]
        )
        rank[suffixes] = np.maximum.accumulate(active_idx * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        active_idx = active_idx[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + (1 << len(ranks))]
        ranks.append(rank.astype(np.int32))
    return suffix_array, ranks


def _compute_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, plus a trailing 0."""
    candidates = np.flatnonzero(np.diff(ranks[0][suffix_array]) == 0)
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    length = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        length += (rank[left + length] == rank[right + length]) * (1 << level)
    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp[candidates + 1] = length
    return lcp
