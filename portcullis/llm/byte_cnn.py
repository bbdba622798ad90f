"""A byte-level convolutional neural network (based on Kim, 2014), implemented in numpy.

Filters of several widths are convolved over a window of one-hot encoded bytes, followed by global
max pooling, ReLU and a softmax layer. With one-hot input, convolution is a sum of table lookups.
"""

from collections.abc import Sequence

import numpy as np

from portcullis.llm.learning import optimize_with_adam

PADDING = 256
_BATCH_WINDOWS = 128
_MIN_STEPS = 300


def extract_windows(
    data: bytes, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of ``length`` symbols per start offset, padded from its end offset on."""
    positions = np.arange(length)[:, None] + starts
    symbols = np.frombuffer(data, np.uint8).take(positions, mode="clip").astype(np.intp)
    symbols[positions >= ends] = PADDING
    return symbols


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the feature map for one kernel width, with shape (positions, windows, filters)."""
    num_positions = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:num_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows[offset : offset + num_positions], axis=0
        )
    return feature_map


class ByteCnn:
    """Byte-level CNN classifier. Inputs have one column per window; see :func:`extract_windows`."""

    def __init__(
        self, classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self.kernels = [self._noise(width, PADDING + 1, filters) for width in widths]
        self.weights = self._noise(len(widths) * filters, classes)
        self.biases = np.zeros(classes, np.float32)

    def _noise(self, *shape: int) -> np.ndarray:
        return 0.1 * self._random.standard_normal(shape, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [*self.kernels, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        pooled = [_convolve(kernel, windows).max(axis=0) for kernel in self.kernels]
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of :attr:`parameters`."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        rows = np.arange(len(classes))
        logit_grads = self._softmax(features)
        logit_grads[rows, classes] -= 1
        logit_grads /= len(classes)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            # Max pooling only propagates gradients to the bytes at each filter's maximum activation.
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(pooled_grad.shape[1])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (windows[max_positions + offset, rows[:, None]], filters),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int) -> None:
        """Train with class-balanced sampling, randomly truncating windows to simulate text endings."""
        counts = np.bincount(classes)
        class_order = np.argsort(classes, kind="stable")
        class_offsets = np.cumsum(counts) - counts
        positions = np.arange(len(windows))[:, None]

        def compute_batch_gradients() -> list[np.ndarray]:
            labels = self._random.integers(len(counts), size=_BATCH_WINDOWS)
            batch = windows[
                :,
                class_order[
                    class_offsets[labels] + self._random.integers(counts[labels])
                ],
            ]
            ends = self._random.integers(4, 3 * len(windows), _BATCH_WINDOWS)
            return self.gradients(np.where(positions < ends, batch, PADDING), labels)

        steps = max(_MIN_STEPS, epochs * len(classes) // _BATCH_WINDOWS)
        optimize_with_adam(self.parameters, compute_batch_gradients, steps, rate=0.03)
