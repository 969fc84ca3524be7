"""A single-layer, single-head causal self-attention network that predicts the class of the next subword.

With one head, the query and key projections collapse into one matrix and the value projection folds into the next
layer. The batch is the last axis of each array, so every operation runs over long contiguous rows. The triangular
causal mask is applied by slicing, so no computation is spent on masked keys.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    Each window holds ``window`` subwords and predicts the next subword at its last ``stride`` positions. The earlier
    positions are context that overlaps the previous window, so each subword is scored exactly once.
    """

    symbols: int = 1024
    classes: int = 16
    width: int = 8
    hidden: int = 16
    window: int = 16
    stride: int = 12

    def unmasked_keys(self) -> range:
        """Return the number of keys each query in a window attends to: all those up to its own position."""
        return range(self.window - self.stride + 1, self.window + 1)


class _Activations(NamedTuple):
    inputs: np.ndarray
    queries: np.ndarray
    attention: list[np.ndarray]
    features: np.ndarray
    hidden: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class CausalAttention:
    """Causal self-attention model. ``windows`` are symbol arrays of shape (positions, batch size)."""

    shape: NetworkConfig
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int = 0
    ) -> "CausalAttention":
        """Initialise a network that predicts ``class_priors`` regardless of context."""
        rng = np.random.default_rng(seed)
        # Approximate logarithm that inverts the approximate exponential in _softmax.
        mantissas, exponents = np.frexp(
            np.maximum(class_priors / class_priors.max(), 1e-12)
        )
        weights = {
            "embedding": rng.normal(0, 0.3, (config.width, config.symbols)),
            "query_key": rng.normal(0, 0.1, (config.width, config.width)),
            "distance_bias": -0.5 * np.abs(np.arange(config.window) - 1),
            "hidden": rng.normal(
                0, config.width**-0.5, (config.hidden, 2 * config.width)
            ),
            "hidden_bias": np.full((config.hidden, 1), 0.2),
            "output": np.zeros((config.classes, config.hidden)),
            "output_bias": (exponents + 2 * mantissas - 2)[:, None] * math.log(2),
        }
        return cls(
            config,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, vector: np.ndarray) -> "CausalAttention":
        """Return a new network with weights copied from the flat ``vector``."""
        split_indices = np.cumsum([values.size for values in self.weights.values()])[
            :-1
        ]
        parts = zip(
            self.weights.items(),
            np.split(np.array(vector, np.float32), split_indices),
            strict=True,
        )
        return CausalAttention(
            self.shape,
            {name: part.reshape(values.shape) for (name, values), part in parts},
        )

    def probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the probability of each target class following the last ``stride`` positions of ``windows``."""
        return (
            self._forward(windows)
            .probabilities.ravel()[self._cells(targets)]
            .reshape(targets.shape)
        )

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the cross-entropy gradient for the ``targets`` in ``loss_mask``, averaged over all positions."""
        config, weights = self.shape, self.weights
        inputs, queries, attention, features, hidden, d_logits = self._forward(windows)
        d_logits.ravel()[self._cells(targets)] -= 1
        d_logits *= loss_mask.ravel() / d_logits.dtype.type(loss_mask.size)
        d_hidden = weights["output"].T @ d_logits
        d_hidden *= hidden > 0
        query_inputs, context = features.reshape(2, *queries.shape)

        # Each key receives gradient both as a value and through its attention score; one einsum sums both paths.
        backward = np.empty((3, *queries.shape), inputs.dtype)
        np.matmul(
            weights["hidden"].T, d_hidden, out=backward[:2].reshape(features.shape)
        )
        d_query_inputs, d_context, backward[2] = backward[0], backward[1], queries
        coefficients = np.empty(
            (config.window, 2, config.stride, windows.shape[1]), inputs.dtype
        )
        d_queries = np.empty_like(queries)
        d_distance_bias = np.zeros(config.window)
        ones = np.ones_like(features[0])
        for query, n_keys in enumerate(config.unmasked_keys()):
            coefficients[:n_keys, 0, query] = attention[query]
            d_scores = np.einsum(
                "db,dkb->kb",
                d_context[:, query],
                inputs[:, :n_keys],
                out=coefficients[:n_keys, 1, query],
            )
            d_scores -= np.einsum("db,db->b", d_context[:, query], context[:, query])
            d_scores *= attention[query]
            np.einsum(
                "kb,dkb->db", d_scores, inputs[:, :n_keys], out=d_queries[:, query]
            )
            d_distance_bias[n_keys - 1 :: -1] += d_scores @ ones[: windows.shape[1]]
        d_inputs = np.empty_like(inputs)
        for key in range(config.window):
            query_slice = slice(max(key - config.window + config.stride, 0), None)
            np.einsum(
                "wqb,wdqb->db",
                coefficients[key, :, query_slice],
                backward[1:, :, query_slice],
                out=d_inputs[:, key],
            )
        query_inputs = query_inputs.reshape(config.width, -1)
        d_queries = d_queries.reshape(config.width, -1)
        d_query_inputs += (weights["query_key"].T @ d_queries).reshape(queries.shape)
        d_inputs[:, -config.stride :] += d_query_inputs

        return {
            "embedding": np.array(
                [
                    np.bincount(windows.ravel(), row.ravel(), config.symbols)
                    for row in d_inputs
                ],
                inputs.dtype,
            ),
            "query_key": d_queries @ query_inputs.T,
            "distance_bias": d_distance_bias,
            "hidden": d_hidden @ features.T,
            "hidden_bias": d_hidden @ ones[:, None],
            "output": d_logits @ hidden.T,
            "output_bias": d_logits @ ones[:, None],
        }

    def _forward(self, windows: np.ndarray) -> _Activations:
        config, weights = self.shape, self.weights
        inputs = weights["embedding"].take(windows, axis=1)
        features = np.empty(
            (2 * config.width, config.stride * windows.shape[1]), inputs.dtype
        )
        query_inputs, context = features.reshape(2, config.width, config.stride, -1)
        query_inputs[:] = inputs[:, -config.stride :]
        queries = (weights["query_key"] @ features[: config.width]).reshape(
            query_inputs.shape
        )

        attention = []
        for query, n_keys in enumerate(config.unmasked_keys()):
            scores = np.einsum("db,dkb->kb", queries[:, query], inputs[:, :n_keys])
            scores += weights["distance_bias"][n_keys - 1 :: -1, None]
            attention.append(_softmax(scores))
            np.einsum(
                "kb,dkb->db",
                attention[query],
                inputs[:, :n_keys],
                out=context[:, query],
            )

        hidden = weights["hidden"] @ features
        hidden += weights["hidden_bias"]
        np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        logits = weights["output"] @ hidden
        logits += weights["output_bias"]
        return _Activations(
            inputs, queries, attention, features, hidden, _softmax(logits)
        )

    @staticmethod
    def _cells(targets: np.ndarray) -> np.ndarray:
        """Return the flat index of each position's target class in an array of shape (classes, positions)."""
        return targets.ravel() * targets.size + np.arange(targets.size)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis, overwriting ``logits``.

    For float32, the exponential is approximated linearly between powers of two by reinterpreting an integer's bits
    as a float (Schraudolph, 1999). Training and scoring use the same approximation, and the result still sums to one.
    """
    logits -= logits.max(axis=0)
    if logits.dtype == np.float32:
        logits *= (1 << 23) / math.log(2)
        logits += 127 << 23
        probs = (
            np.maximum(logits, np.zeros_like(logits[0]), out=logits)
            .astype(np.int32)
            .view(np.float32)
        )
    else:
        probs = np.exp(logits)
    probs *= 1 / probs.sum(axis=0)
    return probs
