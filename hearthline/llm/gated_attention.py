"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

The instances in a bag are encoded independently and pooled with learned attention weights, and the pooled vector is
classified. Only bags are labelled; the attention weights learn which instances determine the label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    sigmoid,
)
from hearthline.llm.fitting import Adam

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_TRAINING_STEPS = 800
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4


class ForwardResult(NamedTuple):
    """Per-bag probabilities of label 1, per-instance attention weights, and intermediate activations."""

    scores: np.ndarray
    attention: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    pooled: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier with a few thousand parameters. Each bag must be a non-empty segment of instance rows."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def judge(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardResult:
        """Run the forward pass to score each bag."""
        weights = self.weights
        bag_ids = offsets_to_segment_ids(offsets)
        encodings = np.maximum(
            (instances - self.centre) @ weights["encoder"] + weights["encoder_bias"], 0
        )
        contents = np.tanh(encodings @ weights["content"])
        gates = sigmoid(encodings @ weights["gate"])
        attention_logits = (contents * gates) @ weights["relevance"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets[:-1])[bag_ids]
        )
        attention /= segment_sums(attention, offsets)[bag_ids]
        pooled = segment_sums(attention[:, None] * encodings, offsets)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardResult(scores, attention, encodings, contents, gates, pooled)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss over the bags."""
        weights = self.weights
        bag_ids = offsets_to_segment_ids(offsets)
        scores, attention, encodings, contents, gates, pooled = self.judge(
            instances, offsets
        )
        d_logits = (scores - labels) / len(labels)
        d_instance_logits = d_logits[bag_ids] * attention
        d_attention_logits = d_instance_logits * (
            encodings @ weights["output"] - (pooled @ weights["output"])[bag_ids]
        )
        d_gated = np.outer(d_attention_logits, weights["relevance"]) * gates
        d_contents = d_gated * (1 - contents**2)
        d_gates = d_gated * contents * (1 - gates)
        d_encodings = (
            np.outer(d_instance_logits, weights["output"])
            + d_contents @ weights["content"].T
        )
        d_encodings = (d_encodings + d_gates @ weights["gate"].T) * (encodings > 0)
        return {
            "encoder": (instances - self.centre).T @ d_encodings,
            "encoder_bias": d_encodings.sum(axis=0),
            "content": encodings.T @ d_contents,
            "gate": encodings.T @ d_gates,
            "relevance": (contents * gates).T @ d_attention_logits,
            "output": pooled.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def fit_gated_attention(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> GatedAttention:
    """Train a model on bags labelled 0 or 1. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "encoder": rng.normal(0, 0.3, (instances.shape[1], ENCODING_SIZE)),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": rng.normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
        "relevance": rng.normal(0, 0.3, ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    model = GatedAttention(
        instances.sum(axis=0, dtype=np.float64) / max(len(instances), 1), weights
    )
    optimiser = Adam(weights)
    bag_sizes = np.diff(offsets)
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        batch = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        row_indices = concat_ranges(offsets[batch], bag_sizes[batch])
        gradients = model.gradients(
            instances[row_indices], lengths_to_offsets(bag_sizes[batch]), labels[batch]
        )
        for name in ("encoder", "output"):
            gradients[name] += _WEIGHT_DECAY * weights[name]
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return model
