"""A binary linear-chain conditional random field, vectorized over batches of sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

FEATURE_BITS = 20
ABSENT_FEATURE = 0
START_STATE = 2
MAX_LOG_ODDS = 40
LEARNING_RATE = 1.0
SMOOTHING = 0.05


@dataclass
class LinearChainCRF:
    """`emissions` scores tag 1 by hashed feature; `transitions` has rows 0, 1 and `START_STATE`."""

    emissions: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32)
    )
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((3, 2)))

    def pair_marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals with forward-backward, indexed [previous tag, tag, token].

        `features` has one row of feature ids per token. A sequence's first token transitions from
        `START_STATE` regardless of the previous tag, which keeps the sequences independent.
        """
        log_odds = self.emissions[features].sum(axis=1, dtype=np.float64)
        factors = np.exp(self.transitions)
        potentials = np.repeat(factors[:START_STATE, :, None], len(features), axis=2)
        potentials[:, :, offsets[offsets < len(features)]] = factors[START_STATE][
            :, None
        ]
        potentials[:, 1] *= np.exp(log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        forward = _compute_messages(potentials)[:, :-1]
        backward = _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[
            :, -2::-1
        ]
        joint = forward[:, None] * potentials * backward[None]
        return joint / joint.sum(axis=(0, 1))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of tag 1 for each token."""
        return self.pair_marginals(features, offsets)[:, 1].sum(axis=0).clip(0, 1)


def fit_crf(
    batches: Sequence[tuple[np.ndarray, ...]], epochs: int, dropout: Sequence[float]
) -> LinearChainCRF:
    """Maximize the conditional likelihood with AdaGrad over (features, offsets, tags) batches.

    `dropout` gives each feature column's per-step probability of masking with `ABSENT_FEATURE`.
    """
    model = LinearChainCRF()
    n_positive = sum(int(tags.sum()) for _, _, tags in batches)
    n_tokens = sum(len(tags) for _, _, tags in batches)
    model.transitions[:, 1] = np.log((n_positive + 1) / (n_tokens - n_positive + 2))
    emission_sq_grads = np.full(len(model.emissions), SMOOTHING, np.float32)
    transition_sq_grads = np.full((3, 2), SMOOTHING)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            features, offsets, tags = batches[batch_idx]
            features = np.where(
                rng.random(features.shape) < dropout, ABSENT_FEATURE, features
            )
            residuals = -model.pair_marginals(features, offsets)
            residuals[np.roll(tags, 1), tags, np.arange(len(tags))] += 1

            start_grad = residuals[:, :, np.unique(offsets[offsets < len(tags)])].sum(
                axis=2
            )
            grad = np.vstack(
                [residuals.sum(axis=2) - start_grad, start_grad.sum(axis=0)]
            )
            transition_sq_grads += grad**2
            model.transitions += LEARNING_RATE * grad / np.sqrt(transition_sq_grads)

            feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
            grad = np.bincount(
                inverse, np.repeat(residuals[:, 1].sum(axis=0), features.shape[1])
            )
            emission_sq_grads[feature_ids] += grad**2
            model.emissions[feature_ids] += (
                LEARNING_RATE * grad / np.sqrt(emission_sq_grads[feature_ids])
            )
            model.emissions[ABSENT_FEATURE] = 0
    return model


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalized message before each step of a chain and after the last step.

    Multiplying adjacent potentials halves the chain, so the number of array operations is
    logarithmic in the text length.
    """
    size = potentials.shape[2]
    messages = np.full((2, size + 1), 0.5)
    if size:
        first = potentials[:, :, : size - 1 : 2]
        second = potentials[:, :, 1::2]
        products = first[:, :1] * second[:1] + first[:, 1:] * second[1:]
        messages[:, ::2] = _compute_messages(products / products.sum(axis=(0, 1)))
        odd_messages = (messages[:, None, :size:2] * potentials[:, :, ::2]).sum(axis=0)
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages
