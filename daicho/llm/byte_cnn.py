"""A byte-level CNN with multiple filter widths, max pooling and a softmax output (Kim, EMNLP 2014).

The input is one-hot encoded, so each filter has one weight per byte value and position, and convolution
reduces to looking up and summing weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Number of windows convolved at once, small enough to keep their feature maps in the CPU cache.
WINDOW_BATCH_SIZE = 16
LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moments of the gradient.
ADAM_BETAS = 0.9, 0.999


class ByteCNN(NamedTuple):
    """Byte-level classifier. Each kernel has shape (width, 256, filters); ``weights`` maps pooled features to classes."""

    kernels: list[np.ndarray]
    filter_biases: np.ndarray
    weights: np.ndarray
    class_biases: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_biases, self.weights, self.class_biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            inputs = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(kernel, inputs).max(axis=0) for kernel in self.kernels]
            )
        return self._classify(np.maximum(pooled + self.filter_biases, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        row_indices = np.arange(len(windows))
        inputs = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        activations = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + self.filter_biases,
            0,
        )
        logit_grads = self._classify(activations)
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = logit_grads @ self.weights.T * (activations > 0)

        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.kernels,
            feature_maps,
            np.hsplit(pooled_grads, len(self.kernels)),
            strict=True,
        ):
            width, _, filters = kernel.shape
            # Max pooling propagates gradients only through the bytes at each filter's argmax position.
            kernel_offsets = np.arange(width)[:, None, None]
            argmax_bytes = windows[
                row_indices[:, None], feature_map.argmax(axis=0) + kernel_offsets
            ]
            flat_indices = np.ravel_multi_index(
                (kernel_offsets, argmax_bytes, np.arange(filters)), kernel.shape
            )
            kernel_grads.append(
                np.bincount(
                    flat_indices.ravel(),
                    np.tile(pooled_grad.ravel(), width),
                    kernel.size,
                ).reshape(kernel.shape)
            )
        return [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            activations.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _classify(self, activations: np.ndarray) -> np.ndarray:
        logits = activations.astype(np.float64) @ self.weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve ``inputs`` (one window per column) into a feature map of shape (position, window, filter)."""
    output_length = len(inputs) - len(kernel) + 1
    feature_map = kernel[0].take(inputs[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            inputs[offset : offset + output_length], axis=0
        )
    return feature_map


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters: int,
    steps: int,
    batch: int,
    seed: int,
) -> ByteCNN:
    """Train a network on byte windows and zero-based class labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    num_features = len(widths) * filters
    num_classes = labels.max() + 1
    network = ByteCNN(
        [
            rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
            for width in widths
        ],
        np.zeros(num_features, np.float32),
        rng.normal(0, num_features**-0.5, (num_features, num_classes)),
        np.zeros(num_classes),
    )
    moments = [np.zeros((2, *parameter.shape)) for parameter in network.parameters()]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch)
        gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - ADAM_BETAS[1] ** step) ** 0.5
            / (1 - ADAM_BETAS[0] ** step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters(), gradients, moments, strict=True
        ):
            first_moment += (1 - ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETAS[1]) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
