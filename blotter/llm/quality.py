"""An attention-based multiple-instance quality classifier trained on document-level labels.

Each text is a bag of passages. A learned layer encodes each passage's language-independent style
features, gated attention weights the passages, and their weighted mean is scored.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from blotter.llm.attention import Weights, fit_weights, score_bags
from blotter.llm.corpus import Columns, with_computed_columns
from blotter.llm.training import SampleLimits, sample_labelled_docs
from blotter.llm.words import hash_windows, split_words

# ASCII character classes whose frequencies are features; all other bytes form one extra class.
CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation)
WORD_LENGTH_EDGES = (2, 4, 7, 11, 16, 25)
REPEAT_WIDTHS = (1, 2, 4)
NUM_FEATURES = (
    len(CHARACTER_CLASSES) + 1 + len(WORD_LENGTH_EDGES) + 1 + 3 * len(REPEAT_WIDTHS) + 1
)
MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is independent of the training data."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    passage_words: int = 64,
    steps: int = 800,
) -> QualityModel:
    """Fit a quality classifier on a labelled sample capped by `limits`.

    `labels` has `doc_id` and `label` (1 for good, 0 for poor); other label values are ignored.
    Features are extracted on the executors, so no text is collected for the `steps` gradient
    steps on the driver. With no valid labels, the model scores every document 0.5.
    """
    sample = sample_labelled_docs(docs, labels.where(F.col("label").isin(0, 1)), limits)
    featurized = with_computed_columns(
        sample,
        partial(_build_feature_bags, passage_words=passage_words),
        "bag array<float>",
    )
    table = (
        featurized.select("doc_id", "label", "weight", "bag")
        .toArrow()
        .sort_by("doc_id")
    )
    values, offsets = from_list_array(table["bag"].combine_chunks())
    features = values.to_numpy().reshape(-1, NUM_FEATURES)
    scaling_data = features if len(features) else np.zeros((1, NUM_FEATURES))
    mean = scaling_data.mean(axis=0)
    scale = np.maximum(scaling_data.std(axis=0), MIN_FEATURE_SCALE)
    targets = table["label"].to_numpy()
    sample_weights = table["weight"].to_numpy()
    weights = fit_weights(
        (features - mean) / scale,
        offsets // NUM_FEATURES,
        targets,
        sample_weights,
        steps,
    )
    return QualityModel(passage_words, mean, scale, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `attention`, the weight of each passage.

    Each row is scored on its full text alone, without a shuffle, so null ids and duplicate rows
    do not affect the result. A null or empty text is treated as one empty passage.
    """
    return with_computed_columns(
        docs,
        partial(_score_texts, model=model),
        "score double, attention array<double>",
    )


def _score_texts(texts: pa.Array, model: QualityModel) -> Columns:
    features, offsets = _extract_passage_features(texts, model.passage_words)
    standardized = (features - model.centre) / model.spread
    scores, attention, _ = score_bags(model.weights, standardized, offsets)
    return {"score": scores, "attention": to_list_array(attention, offsets)}


def _build_feature_bags(texts: pa.Array, passage_words: int) -> Columns:
    features, offsets = _extract_passage_features(texts, passage_words)
    return {
        "bag": to_list_array(
            features.astype(np.float32).ravel(), offsets * NUM_FEATURES
        )
    }


def _extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages; return a feature row per passage and per-text offsets."""
    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    text_idx = offsets_to_row_indices(word_offsets)
    n_passages = np.maximum(1, -(-n_words // passage_words))
    offsets = lengths_to_offsets(n_passages)
    positions = np.arange(len(words)) - word_offsets[text_idx]
    passage_idx = (
        offsets[text_idx] + positions * n_passages[text_idx] // n_words[text_idx]
    )

    def compute_sqrt_frequencies(
        row_idx: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(row_idx * n_bins + bins, minlength=offsets[-1] * n_bins)
        counts = counts.reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    lengths = pc.binary_length(words).to_numpy()
    features = [
        compute_sqrt_frequencies(
            np.repeat(passage_idx, lengths),
            _classify_characters(words),
            len(CHARACTER_CLASSES) + 1,
        ),
        compute_sqrt_frequencies(
            passage_idx,
            np.digitize(lengths, WORD_LENGTH_EDGES),
            len(WORD_LENGTH_EDGES) + 1,
        ),
        np.log1p(np.bincount(passage_idx, minlength=offsets[-1]))[:, None],
    ]
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64) + 1
    for width in REPEAT_WIDTHS:
        # Bin the n-gram ending at each word by its previous occurrence: none, adjacent, near or far.
        ngram_hashes = np.roll(hash_windows(word_ids, width), width - 1)
        distance = _distance_to_previous(ngram_hashes)
        is_repeat = (distance > 0) & (distance <= positions - (width - 1))
        repeat_bins = is_repeat * (1 + (distance > 1) + (distance > passage_words))
        features.append(compute_sqrt_frequencies(passage_idx, repeat_bins, 4)[:, 1:])
    return np.hstack(features), offsets


def _classify_characters(words: pa.Array) -> np.ndarray:
    class_by_byte = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        class_by_byte[list(characters.encode())] = class_id
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), [0, len(words)]), b""
    )[0]
    return class_by_byte[np.frombuffer(joined.as_buffer(), np.uint8)]


def _distance_to_previous(hashes: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence, or 0 if there is none."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
    positions = (packed & ((1 << index_bits) - 1)).astype(np.int64)
    distance = np.zeros(len(hashes), np.int64)
    distance[positions[1:]] = np.diff(positions) * (np.diff(packed >> index_bits) == 0)
    return distance
