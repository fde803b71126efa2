"""Language identification using bit-sliced Bloom filters of character n-grams.

All languages share one table, with one bit per language in every slot. The bitwise AND of an
n-gram's slots gives the set of languages that contain it. A text is assigned the language with the
most hits, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix_hashes,
)
from blotter.llm.corpus import Columns, with_computed_columns, map_blocks, stored
from blotter.llm.letters import fold_letters
from blotter.llm.training import SampleLimits, sample_labelled_docs

UNDETERMINED = "und"
NUM_PROBES = 3
BLOCK_BYTES = 1 << 17
# Minimum frequency for an n-gram to enter a language's filter, relative to the language that uses
# it most. Keeps quotations and boilerplate from leaking one language into another's filter.
MIN_RELATIVE_RATE = 0.2


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. `planes` has one row per eight languages and one byte per slot."""

    languages: Sequence[str]
    orders: Sequence[int]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=4 << 20),
    orders: Sequence[int] = (2, 4, 5),
    slot_bits: int = 20,
) -> LanguageFilters:
    """Build the filters from documents with a `lang` label, sampling up to `limits` per language.

    N-grams of the lengths in `orders` are counted and inserted on the executors. The driver
    collects the resulting bit table: `2 ** slot_bits` bits per language.
    """
    if not 6 <= slot_bits <= 64 // NUM_PROBES:
        raise ValueError(f"slot_bits must lie between 6 and {64 // NUM_PROBES}")
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", F.col("lang").alias("label")), limits
    )
    schema = "label string, gram bigint, uses bigint"
    partial_counts = map_blocks(
        sample, partial(_count_ngrams, orders=orders), schema, sized_by="text"
    )
    counts = stored(
        partial_counts.groupBy("label", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("label").agg(F.sum("uses").alias("total"))
    languages = [
        row.label for row in totals.orderBy(F.desc("total"), "label").collect()
    ]

    rate = F.col("uses") / F.col("total")
    slots = [
        F.shiftrightunsigned("gram", probe * slot_bits) for probe in range(NUM_PROBES)
    ]
    bit_words = (
        counts.join(F.broadcast(totals), "label")
        .withColumn(
            "relative_rate", rate / F.max(rate).over(Window.partitionBy("gram"))
        )
        .where(F.col("relative_rate") >= MIN_RELATIVE_RATE)
        .withColumn(
            "slot",
            F.explode(F.array(*[F.pmod(s, F.lit(1 << slot_bits)) for s in slots])),
        )
        .groupBy("label", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, language in enumerate(languages):
        lang_rows = bit_words.filter(pc.equal(bit_words["label"], language))
        words = np.zeros(1 << (slot_bits - 6), "<i8")
        words[lang_rows["word"].to_numpy()] = lang_rows["bits"].to_numpy()
        bits = np.unpackbits(words.view(np.uint8), bitorder="little")
        planes[lang_idx // 8] |= bits << (lang_idx % 8)
        fill_ratios[lang_idx] = bits.mean()
    return LanguageFilters(languages, orders, planes, fill_ratios**NUM_PROBES)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction of the text's n-grams in that language.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was
    learned. Ties go to the language with more training text. The prediction depends only on the
    full text, so null ids and duplicate rows have no effect. Requires no shuffle.
    """
    predict = partial(_predict_languages, filters=filters)
    return with_computed_columns(
        docs, predict, "lang_pred string, score double", block_size=BLOCK_BYTES
    )


def is_recognized(min_score: float = 0.2) -> Column:
    """Return a predicate for texts that score at least `min_score` in a known language."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)


def _predict_languages(texts: pa.Array, filters: LanguageFilters) -> Columns:
    if not filters.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    slot_mask = filters.planes.shape[1] - 1
    shifts = [probe * slot_mask.bit_length() for probe in range(NUM_PROBES)]
    mask_counts = np.zeros((len(texts), len(filters.planes), 256), np.int64)
    for ngrams, text_indices in _iter_ngram_hashes(texts, filters.orders):
        slots = [(ngrams >> shift & slot_mask).view(np.int64) for shift in shifts]
        for plane_idx, plane in enumerate(filters.planes):
            masks = reduce(np.bitwise_and, (plane.take(slot) for slot in slots))
            counts = np.bincount(text_indices * 256 + masks, minlength=len(texts) * 256)
            mask_counts[:, plane_idx] += counts.reshape(-1, 256)

    mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    hits = (mask_counts @ mask_bits).reshape(len(texts), -1)[
        :, : len(filters.languages)
    ]
    ngram_counts = mask_counts[:, 0].sum(axis=1)
    fp_rates = filters.false_positive_rates
    scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
        1 - fp_rates, 1e-9
    )
    scores = scores.clip(0, 1)
    predictions = np.array(filters.languages, object)[scores.argmax(axis=1)]
    return {
        "lang_pred": np.where(ngram_counts > 0, predictions, UNDETERMINED),
        "score": scores.max(axis=1),
    }


def _count_ngrams(block: pa.RecordBatch, orders: Sequence[int]) -> Columns:
    columns = {"label": [], "gram": [], "uses": []}
    for label in block["label"].unique():
        texts = block["text"].filter(pc.equal(block["label"], label))
        ngrams = np.concatenate(
            [ngrams for ngrams, _ in _iter_ngram_hashes(texts, orders)]
        )
        unique_ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
        columns["label"].append(pa.repeat(label, len(unique_ngrams)))
        columns["gram"].append(pa.array(unique_ngrams))
        columns["uses"].append(pa.array(counts))
    return {name: pa.concat_arrays(chunks) for name, chunks in columns.items()}


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram order.

    Each run of non-letters counts as a single separator, as do the start and end of a text. A text
    without letters has no n-grams.
    """
    codes, offsets = fold_letters(texts)
    is_letter = codes != 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    codes = codes[keep_mask].astype(np.uint64)
    offsets = lengths_to_offsets(keep_mask)[offsets]
    text_indices = offsets_to_row_indices(offsets)
    hashes = np.zeros(len(codes), np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = np.roll(hashes, 1)
        hashes[offsets[offsets < len(codes)]] = 0
        hashes = (hashes + codes) * HASH_MULTIPLIER
        if order in orders:
            yield mix_hashes(hashes + order), text_indices
