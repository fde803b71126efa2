"""Derive weak token labels from document-level labels.

A cue is a word or prefix that occurs almost exclusively in positive documents (label 1). In those
documents, words matching a cue are labelled positive. All other words are treated as negative.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.llm.corpus import SPANS_TYPE, Columns, with_computed_columns

TOKEN_PATTERN = r"\p{L}+"
WORD_END = "$"
STEM_LENGTHS = (4, 5)
MIN_DOCS = 3
# Log-likelihood ratio thresholds: weak cues must cover additional documents; strong cues need not.
WEAK_EVIDENCE = 8.0
STRONG_EVIDENCE = 13.0


def find_cues(sample: DataFrame, min_precision: float = 0.8) -> list[str]:
    """Find cues in a bounded sample of `doc_id`, `text` and `label`. Whole words end in `$`.

    First select cues that occur in many unrelated documents, which excludes ordinary words from
    heavily duplicated documents. Then greedily add weaker cues for as long as they cover positive
    documents that no selected cue matches.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    words_df = sample.select(
        "doc_id", (F.col("label") == 1).alias("marked"), words.alias("words")
    )
    candidates = _find_candidate_cues(words_df, min_precision)
    # Near-duplicates usually share the same MinHash over word bigrams.
    hashes = F.zip_with(
        "words", F.array_prepend("words", ""), lambda a, b: F.xxhash64(a, b)
    )
    stats_df = words_df.withColumns(
        {"size": F.size("words") + 1, "family": F.array_min(hashes)}
    )
    docs = stats_df.drop("words").collect()
    cluster_by_doc = {doc.doc_id: doc.family for doc in docs}
    uncovered_sizes = {doc.doc_id: doc.size for doc in docs if doc.marked}
    negative_size = 1 + sum(doc.size for doc in docs if not doc.marked)

    def score_candidates(hits: list[int]) -> list[float]:
        base_rate = 1 - negative_size / (negative_size + sum(uncovered_sizes.values()))
        return [
            _log_likelihood_ratio(n, row.clean, base_rate)
            for n, row in zip(hits, candidates)
        ]

    cluster_counts = [
        len({cluster_by_doc[doc] for doc in row.docs}) for row in candidates
    ]
    selected = [
        row
        for row, n_clusters, ratio in zip(
            candidates, cluster_counts, score_candidates(cluster_counts)
        )
        if ratio >= STRONG_EVIDENCE and 2 * n_clusters >= len(row.docs)
    ]
    while True:
        for doc in {doc for row in selected for doc in row.docs}:
            uncovered_sizes.pop(doc, None)
        uncovered = (uncovered_sizes.keys() & row.docs for row in candidates)
        ratios = score_candidates(
            [len({cluster_by_doc[doc] for doc in docs}) for docs in uncovered]
        )
        if max(ratios, default=0) < WEAK_EVIDENCE:
            return [row.cue for row in selected]
        selected.append(candidates[ratios.index(max(ratios))])


def mark_cues(sample: DataFrame) -> DataFrame:
    """Add `spans`, the character offsets of words matching a cue, to a materialized sample."""
    positive_text = F.when(F.col("label") == 1, F.col("text")).otherwise("")
    return with_computed_columns(
        sample,
        partial(_find_cue_spans, cues=find_cues(sample)),
        f"spans {SPANS_TYPE}",
        positive_text,
    )


def _find_candidate_cues(words_df: DataFrame, min_precision: float) -> list[Row]:
    """Collect cues meeting `min_precision`, with positive `docs` and a negative count, `clean`."""

    def get_word_forms(word: Column) -> Column:
        full_word = F.concat(word, F.lit(WORD_END))
        return F.array(
            full_word, *[F.substring(full_word, 1, length) for length in STEM_LENGTHS]
        )

    forms = F.array_distinct(
        F.flatten(F.transform(F.array_distinct("words"), get_word_forms))
    )
    is_positive = F.col("marked")
    n_positive = F.size("docs")
    return (
        words_df.select("doc_id", "marked", F.explode(forms).alias("cue"))
        .groupBy("cue")
        .agg(
            F.collect_list(F.when(is_positive, F.col("doc_id"))).alias("docs"),
            F.count_if(~is_positive).alias("clean"),
        )
        .where(
            (n_positive >= MIN_DOCS)
            & (n_positive >= min_precision * (n_positive + F.col("clean")))
        )
        .orderBy(n_positive.desc(), F.length("cue"), "cue")
        .collect()
    )


def _log_likelihood_ratio(n_positive: int, n_negative: int, base_rate: float) -> float:
    """Return the one-sided log-likelihood ratio of a cue's positive rate against `base_rate`."""
    if (
        n_positive < MIN_DOCS
        or (rate := n_positive / (n_positive + n_negative)) <= base_rate
    ):
        return 0.0
    negative_term = (
        n_negative * math.log((1 - rate) / (1 - base_rate)) if n_negative else 0.0
    )
    return n_positive * math.log(rate / base_rate) + negative_term


def _find_cue_spans(texts: pa.Array, cues: Sequence[str]) -> Columns:
    cue_pattern = (
        "|".join(cue.replace(WORD_END, r"(?!\p{L})") for cue in cues) or "(?!)"
    )
    find = regex.compile(rf"(?<!\p{{L}})(?:{cue_pattern})\p{{L}}*").finditer
    return {
        "spans": [
            [m.span() for m in find(text)] for text in pc.utf8_lower(texts).to_pylist()
        ]
    }
