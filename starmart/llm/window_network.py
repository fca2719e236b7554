"""A small feed-forward network that predicts the class of a masked word from its left and right context."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmart.llm.ragged import lengths_to_offsets, concat_ranges

# Number of context words on each side of the masked word.
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 12
HIDDEN_DIM = 32

_BATCH_SIZE = 1_024
_LEARNING_RATE = 0.1


class WindowNetwork(NamedTuple):
    """A network that concatenates symbol embeddings in window order, then applies one ReLU layer and a softmax."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, symbols: int, class_prior: np.ndarray) -> WindowNetwork:
        """Initialize a network that predicts the prior log-probabilities for any input."""
        rng = np.random.default_rng(0)
        input_dim = 2 * CONTEXT_RADIUS * EMBEDDING_DIM
        layers = (
            rng.normal(0, 0.1, (symbols, EMBEDDING_DIM)),
            rng.normal(0, np.sqrt(2 / input_dim), (HIDDEN_DIM, input_dim)),
            np.full((HIDDEN_DIM, 1), 0.1),
            np.zeros((len(class_prior), HIDDEN_DIM)),
            class_prior[:, None],
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self])

    def with_weights(self, flat_weights: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape whose layers are views into ``flat_weights``."""
        parts = np.split(flat_weights, np.cumsum([layer.size for layer in self])[:-1])
        return WindowNetwork(
            *(part.reshape(layer.shape) for part, layer in zip(parts, self))
        )

    def log_probabilities(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the log-probability of the target class for each window."""
        result = np.empty(len(classes))
        for start in range(0, len(classes), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            *_, logits = self._forward(windows[batch])
            result[batch] = logits[classes[batch], np.arange(logits.shape[1])] - np.log(
                np.exp(logits).sum(axis=0)
            )
        return result

    def gradient(self, windows: np.ndarray, classes: np.ndarray) -> WindowNetwork:
        """Compute the gradient of the summed negative log-likelihood."""
        inputs, hidden, logits = self._forward(windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0)
        grad_logits[classes, np.arange(len(classes))] -= 1
        grad_hidden = (self.output_weights.T @ grad_logits) * (hidden > 0)
        grad_embeddings = np.zeros_like(self.embeddings)
        flat_indices = (
            np.arange(grad_embeddings.size)
            .reshape(grad_embeddings.shape)
            .take(windows, axis=0)
        )
        np.add.at(
            grad_embeddings.ravel(),
            flat_indices.ravel(),
            (grad_hidden.T @ self.hidden_weights).ravel(),
        )
        return WindowNetwork(
            grad_embeddings,
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1, keepdims=True),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1, keepdims=True),
        )

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Activations have one column per window, so softmax works on long contiguous rows."""
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(self.hidden_weights @ inputs.T + self.hidden_bias, 0)
        logits = self.output_weights @ hidden
        logits += self.output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits


class AdagradTrainer:
    """Train a copy of a network with Adagrad, starting from the accumulated ``sum_squared_grads``."""

    def __init__(self, network: WindowNetwork, sum_squared_grads: np.ndarray) -> None:
        self.weights = network.flat()
        self.squares = sum_squared_grads.copy()
        self.seen = 0
        self._network = network.with_weights(self.weights)
        self._random = np.random.default_rng(0)

    def learn(self, windows: np.ndarray, classes: np.ndarray) -> None:
        """Train for one pass over the examples. The shuffle is seeded, so task retries use the same order."""
        order = self._random.permutation(len(classes))
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            gradient = self._network.gradient(
                windows.take(batch, axis=0), classes[batch]
            ).flat()
            self.squares += gradient * gradient
            self.weights -= _LEARNING_RATE * gradient / np.sqrt(self.squares)
        self.seen += len(classes)


def build_context_windows(
    symbols: np.ndarray, lengths: np.ndarray, edge: int
) -> np.ndarray:
    """Return each word's left and right context symbols, padded with ``edge`` at text boundaries."""
    starts = lengths_to_offsets(lengths + CONTEXT_RADIUS) + CONTEXT_RADIUS
    indices = concat_ranges(starts[:-1], lengths)
    padded = np.full(starts[-1], edge, symbols.dtype)
    padded[indices] = symbols
    return np.column_stack(
        [
            padded[indices + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if shift
        ]
    )
