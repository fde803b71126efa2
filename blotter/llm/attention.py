"""Multiple-instance classifier with gated attention pooling.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018.
"""

from collections.abc import Callable

import numpy as np

from blotter.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sigmoid,
)

Weights = dict[str, np.ndarray]

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
BAGS_PER_BATCH = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights so that every bag scores 0.5."""

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    return {
        "encoder": init_layer(n_features, HIDDEN_UNITS),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "content": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "gate": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "attention": init_layer(ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def score_bags(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return bag probabilities, instance attention weights and a backward function.

    Bags must be non-empty. The backward function maps logit gradients to weight gradients.
    """
    bag_ids = offsets_to_row_indices(offsets)
    starts = offsets[:-1]
    hidden = np.tanh(
        _single_threaded_matmul(instances, weights["encoder"]) + weights["encoder_bias"]
    )
    content = np.tanh(_single_threaded_matmul(hidden, weights["content"]))
    gate = sigmoid(_single_threaded_matmul(hidden, weights["gate"]))
    attn_logits = (content * gate * weights["attention"]).sum(axis=1)
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)

    def backward(grad_logits: np.ndarray) -> Weights:
        weighted_grad = attention * grad_logits[bag_ids]
        grad_attn_logits = weighted_grad * (
            (hidden - pooled[bag_ids]) * weights["output"]
        ).sum(axis=1)
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_hidden = np.outer(weighted_grad, weights["output"])
        grad_hidden += _single_threaded_matmul(grad_content, weights["content"].T)
        grad_hidden += _single_threaded_matmul(grad_gate, weights["gate"].T)
        grad_encoded = grad_hidden * (1 - hidden**2)
        return {
            "encoder": _single_threaded_matmul(instances.T, grad_encoded),
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": _single_threaded_matmul(hidden.T, grad_content),
            "gate": _single_threaded_matmul(hidden.T, grad_gate),
            "attention": (grad_attn_logits[:, None] * content * gate).sum(axis=0),
            "output": (grad_logits[:, None] * pooled).sum(axis=0),
            "output_bias": grad_logits.sum(keepdims=True),
        }

    logits = (pooled * weights["output"]).sum(axis=1) + weights["output_bias"]
    return sigmoid(logits), attention, backward


def fit_weights(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    bag_weights: np.ndarray,
    steps: int,
) -> Weights:
    """Minimize bag-level log loss with Adam, sampling bags in proportion to `bag_weights`."""
    rng = np.random.default_rng(0)
    weights = init_weights(instances.shape[1], rng)
    if not len(labels):
        return weights
    sizes = np.diff(offsets)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    batches = rng.choice(
        len(labels), (steps, BAGS_PER_BATCH), p=bag_weights / bag_weights.sum()
    )
    for step, bags in enumerate(batches, start=1):
        batch_instances = instances[concat_ranges(offsets[bags], sizes[bags])].astype(
            np.float64
        )
        scores, _, backward = score_bags(
            weights, batch_instances, lengths_to_offsets(sizes[bags])
        )
        lr = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in backward((scores - labels[bags]) / BAGS_PER_BATCH).items():
            grad = grad + WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def _single_threaded_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply matrices on one core; `@` would start a thread per core in every task."""
    return np.einsum("ij,jk->ik", left, right)
