"""A small convolutional network over byte windows and its training loop, implemented in NumPy.

Bytes are embedded and convolved with filters of several widths. Each filter's activations are max-pooled over the
window, and a softmax layer converts the pooled features to class probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token id used to pad a window past the end of its text.
PADDING = 256
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_WIDEST = max(FILTER_WIDTHS)
# Windows per convolution batch. Also the training batch size, and small enough to fit in the CPU cache.
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _build_filter_mask(num_filters: int) -> np.ndarray:
    """Return each filter's input mask. Narrow filters are zero-padded so one matrix product applies all widths."""
    return np.arange(_WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.resize(
        FILTER_WIDTHS, num_filters
    )


class ByteCnn(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, rng: np.random.Generator, filters_per_width: int
    ) -> ByteCnn:
        num_filters = filters_per_width * len(FILTER_WIDTHS)
        fan_in = _WIDEST * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, num_filters))
            * _build_filter_mask(num_filters),
            np.zeros(num_filters),
            rng.normal(0, num_filters**-0.5, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input byte spans, their embeddings and the activations, each indexed by position and window."""
        padded = np.full((windows.shape[1] + _WIDEST - 1, len(windows)), PADDING)
        padded[: windows.shape[1]] = windows.T
        spans = sliding_window_view(padded, _WIDEST, axis=0)
        inputs = self.embedding.take(spans, axis=0).reshape(-1, len(self.filters))
        return (
            spans,
            inputs.reshape(*spans.shape[:2], -1),
            (inputs @ self.filters).reshape(*spans.shape[:2], -1),
        )

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, _log_softmax(pooled @ self.output + self.output_bias)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        max_activations = np.empty(
            (len(windows), len(self.filter_bias)), self.filters.dtype
        )
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            max_activations[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return self._classify(max_activations)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the mean cross-entropy gradients, backpropagating only through each filter's argmax position."""
        spans, inputs, activations = self._convolve(windows)
        pooled, log_probabilities = self._classify(activations.max(axis=0))
        d_logits = np.exp(log_probabilities) / len(labels)
        d_logits[np.arange(len(labels)), labels] -= 1 / len(labels)
        d_pooled = d_logits @ self.output.T * (pooled > 0)
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        d_filters = np.einsum(
            "wfi,wf->if", inputs[max_indices], d_pooled
        ) * _build_filter_mask(pooled.shape[1])
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        token_ids = spans[max_indices].ravel()
        d_embedding = np.stack(
            [np.bincount(token_ids, column, PADDING + 1) for column in d_inputs.T],
            axis=1,
        )
        return ByteCnn(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    filters_per_width: int,
    seed: int = 0,
) -> ByteCnn:
    """Train a model with Adam. About a quarter of the windows in each batch are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(labels.max() + 1, rng, filters_per_width)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model] for _ in range(2)
    )
    width = windows.shape[1]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        length_mask = np.arange(width) < rng.integers(
            _WIDEST, 4 * width, size=(_BATCH_WINDOWS, 1)
        )
        gradients = model.gradients(
            np.where(length_mask, windows[batch_indices], PADDING),
            labels[batch_indices],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
