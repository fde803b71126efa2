"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

A token is a case-insensitive run of letters. Its features are the token itself, its prefixes, its
suffix and the previous token, so unseen inflections of a toxic stem are also detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    iter_block_slices,
    spans_to_mask,
    from_list_array,
    offsets_to_row_indices,
    row_maxima,
    find_runs,
    mix_hashes,
    sigmoid,
    spans_to_list_array,
)
from blotter.llm.corpus import (
    SPANS_TYPE,
    Columns,
    with_computed_columns,
    map_blocks,
    stored,
    sanitized_text,
)
from blotter.llm.crf import FEATURE_BITS, LinearChainCRF, fit_crf
from blotter.llm.cues import STEM_LENGTHS, mark_cues
from blotter.llm.letters import fold_letters
from blotter.llm.training import SampleLimits, sample_labelled_docs

SUFFIX_LENGTH = 4
# Dropout rate for each token feature, so that the model learns to predict from stems alone.
DROPOUT = (0.6, 0.4, 0.6, *(0.0 for _ in STEM_LENGTHS))
FEATURES_PER_TOKEN = len(DROPOUT)
TOKENS_PER_STEP = 8192
SAMPLE_TASKS = 12
# Under the prior, a document is toxic if and only if it contains a toxic token.
PRIOR_POOLING = (-4.0, 8.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic weights that pool its marginals into a document score.

    The weights correspond to the intercept, the maximum marginal, and the logarithms of the
    expected count and percentage of toxic tokens.
    """

    tagger: LinearChainCRF
    pooling: Sequence[float] = PRIOR_POOLING


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a toxicity model on a labelled sample capped by `limits`.

    `labels` has `doc_id` and `label` (1 for toxic, 0 for clean); other label values are ignored.
    Token labels are derived from the cues that distinguish toxic documents. Half of the clean
    documents are held out from the tagger so that the pooling weights can be calibrated on unseen
    text. Without toxic examples, the model flags nothing.
    """
    sample = sample_labelled_docs(docs, labels.where(F.col("label").isin(0, 1)), limits)
    sample = stored(sample.repartition(SAMPLE_TASKS))
    in_tagger_split = (F.col("label") == 1) | (F.hash("doc_id") < 0)
    uncalibrated = ToxicityModel(
        fit_span_tagger(mark_cues(sample).where(in_tagger_split))
    )

    featurized = with_computed_columns(
        sample,
        partial(_score_texts, model=uncalibrated, threshold=1),
        "evidence array<double>",
    )
    table = (
        featurized.select("doc_id", "label", "weight", "evidence")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_features = np.array(table["evidence"].to_pylist()).reshape(
        -1, len(PRIOR_POOLING)
    )
    pooling_weights = _fit_pooling(
        doc_features, table["label"].to_numpy(), table["weight"].to_numpy()
    )
    return ToxicityModel(uncalibrated.tagger, pooling_weights)


def fit_span_tagger(sample: DataFrame, epochs: int = 4) -> LinearChainCRF:
    """Fit a CRF on a bounded sample of `text` and toxic `spans` (half-open character offsets).

    A token is toxic if it starts in a span. Feature ids are extracted on the executors and
    collected to the driver for the gradient steps.
    """
    examples = sample.select(
        F.xxhash64("text").alias("lot"), sanitized_text().alias("text"), "spans"
    )
    schema = "lot bigint, features array<int>, tags array<tinyint>"
    table = (
        map_blocks(examples, _tag_tokens, schema, sized_by="text")
        .toArrow()
        .sort_by("lot")
    )
    all_features, all_tags = (
        table[name].combine_chunks() for name in ("features", "tags")
    )
    batches = []
    for block in iter_block_slices(all_tags, TOKENS_PER_STEP):
        tags, offsets = from_list_array(all_tags[block])
        features = (
            all_features[block].flatten().to_numpy().reshape(-1, FEATURES_PER_TOKEN)
        )
        batches.append((features, offsets, tags.to_numpy()))
    return fit_crf(batches, epochs, DROPOUT)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, `toxic_share` and `toxic_spans`, based on each token's marginal probability.

    `score` is the probability that the document is toxic, and `toxic_share` is the mean marginal.
    `toxic_spans` are the half-open character offsets of token runs at or above `threshold`. A null
    text or one without letters is scored as having no toxic tokens. Each row is scored on its full
    text alone, without a shuffle, so null ids and duplicate rows do not affect the result.
    """
    schema = f"score double, toxic_share double, toxic_spans {SPANS_TYPE}"
    return with_computed_columns(
        docs, partial(_score_texts, model=model, threshold=threshold), schema
    )


class _TokenBatch:
    """The tokens of a block of texts, with character offsets relative to the whole block."""

    def __init__(self, texts: pa.Array):
        self.codes, self.text_offsets = fold_letters(texts)
        self.starts, self.ends = find_runs(self.codes != 0, self.text_offsets)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def features(self) -> np.ndarray:
        """Return a row of hashed feature ids per token: unigram, bigram, suffix and stems."""
        powers = np.cumprod(np.full(len(self.codes), HASH_MULTIPLIER))
        prefix_sums = np.cumulative_sum(self.codes * powers, include_initial=True)

        def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            # Descending powers cancel the start offset, making the hash position-independent.
            return (
                (prefix_sums[ends] - prefix_sums[starts])
                * powers[::-1][starts]
                * inverse_power
            )

        inverse_power = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
        token_hashes = hash_spans(self.starts, self.ends)
        previous_hashes = np.roll(token_hashes, 1)
        previous_hashes[self.offsets[self.offsets < len(token_hashes)]] = 0
        feature_hashes = [
            token_hashes,
            mix_hashes(previous_hashes) + token_hashes,
            hash_spans(np.maximum(self.starts, self.ends - SUFFIX_LENGTH), self.ends),
            *(
                hash_spans(self.starts, np.minimum(self.ends, self.starts + n))
                for n in STEM_LENGTHS
            ),
        ]
        feature_ids = [
            mix_hashes(hashes + feature_idx) >> (64 - FEATURE_BITS)
            for feature_idx, hashes in enumerate(feature_hashes)
        ]
        return np.array(feature_ids, np.int32).T


def _tag_tokens(block: pa.RecordBatch) -> Columns:
    tokens = _TokenBatch(block["text"])
    spans, offsets = from_list_array(block["spans"])
    text_idx = offsets_to_row_indices(offsets)
    text_starts = tokens.text_offsets[text_idx]
    text_ends = tokens.text_offsets[text_idx + 1]
    starts, ends = (
        (text_starts + bound.to_numpy()).clip(text_starts, text_ends)
        for bound in spans.flatten()
    )
    tags = spans_to_mask(starts, ends, len(tokens.codes))[tokens.starts]
    return {
        "lot": block["lot"],
        "features": to_list_array(
            tokens.features().ravel(), tokens.offsets * FEATURES_PER_TOKEN
        ),
        "tags": to_list_array(tags.astype(np.int8), tokens.offsets),
    }


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> Columns:
    tokens = _TokenBatch(texts)
    marginals = model.tagger.marginals(tokens.features(), tokens.offsets)
    expected_count = np.bincount(
        offsets_to_row_indices(tokens.offsets), marginals, minlength=len(texts)
    )
    mean_marginal = expected_count / np.maximum(1, np.diff(tokens.offsets))
    max_marginal = row_maxima(marginals, tokens.offsets)
    doc_features = np.stack(
        [
            np.ones_like(max_marginal),
            max_marginal,
            np.log1p(expected_count),
            np.log1p(100 * mean_marginal),
        ],
        1,
    )
    run_starts, run_ends = find_runs(marginals >= threshold, tokens.offsets)
    spans = spans_to_list_array(
        tokens.starts[run_starts], tokens.ends[run_ends - 1], tokens.text_offsets
    )
    return {
        "score": sigmoid(doc_features @ model.pooling),
        "evidence": list(doc_features),
        "toxic_share": mean_marginal,
        "toxic_spans": spans,
    }


def _fit_pooling(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a Gaussian prior at `PRIOR_POOLING`."""
    weights = prior = np.array(PRIOR_POOLING)
    while True:
        scores = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (scores - labels)) + weights - prior
        hessian = (
            features.T * (sample_weights * scores * (1 - scores))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max(initial=0)
        if max_logit_change < 1e-6:
            return weights
        # Take the longest step the curvature bound allows, so the loss always decreases.
        weights = weights - step * np.log1p(max_logit_change) / max_logit_change
