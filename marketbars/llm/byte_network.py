"""A small convolutional network on raw bytes: filters of several widths, max pooling and softmax.

See Kim, "Convolutional Neural Networks for Sentence Classification", 2014. The input is one-hot, so a filter is one
table per offset and a convolution is a sum of table lookups.
"""

from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8, so text cannot be mistaken for padding.
PADDING = 0xFF

# Convolve windows in batches small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 64
_ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 800
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with one (offsets, bytes, filters) kernel per width and (filters, classes) ``weights``."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            inputs = windows[batch_slice].T.astype(np.intp, order="C")
            pooled[batch_slice] = np.hstack(
                [_convolve(kernel, inputs).max(axis=0) for kernel in self.kernels]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the kernels, weights and bias."""
        inputs = windows.T.astype(np.intp, order="C")
        rows = np.arange(len(windows))
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grad = self._softmax(features)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grads = np.hsplit(
            logit_grad @ self.weights.T * (features > 0), len(self.kernels)
        )

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads, strict=True
        ):
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(pooled_grad.shape[1])
            for offset, table in enumerate(kernel_grad):
                np.add.at(
                    table,
                    (inputs[max_positions + offset, rows[:, None]], filters),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives the same result for a window regardless of the rest of the batch.
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve bytes of shape (positions, windows) into a feature map of shape (positions, windows, filters)."""
    n_positions = len(inputs) - len(kernel) + 1
    feature_map = kernel[0].take(inputs[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            inputs[offset : offset + n_positions], axis=0
        )
    return feature_map


def train(
    windows: np.ndarray, labels: np.ndarray, config: NetworkConfig
) -> ByteNetwork:
    """Train a network with Adam on byte windows and their zero-based class labels.

    Classes are sampled with equal probability. About a quarter of each batch is truncated so that the network also
    learns to classify short texts.
    """
    rng = np.random.default_rng(config.seed)
    class_counts = np.bincount(labels)
    shapes = [(width, 256, config.filters) for width in config.widths]
    shapes += [
        (len(config.widths) * config.filters, len(class_counts)),
        (len(class_counts),),
    ]
    parameters = [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    network = ByteNetwork(parameters[:-2], *parameters[-2:])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in _ADAM_DECAYS
    )
    sample_weights, (beta1, beta2) = 1 / class_counts[labels], _ADAM_DECAYS

    batch_indices = rng.choice(
        len(windows),
        (config.steps, config.batch),
        p=sample_weights / sample_weights.sum(),
    )
    for step, indices in enumerate(batch_indices, start=1):
        max_lengths = rng.integers(8, 4 * config.window, (config.batch, 1))
        batch = np.where(
            np.arange(config.window) < max_lengths, windows[indices], PADDING
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        learning_rate *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        gradients = network.gradients(batch, labels[indices])
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-7)
    return network
