"""A convolutional classifier over byte windows, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): embedding, convolutions of several widths, global max pooling, and softmax.

Activations are laid out as (position, channel, window). This makes a filter's input at each position
a contiguous matrix, so a convolution is a series of matrix products over zero-copy views.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duecard.llm.fitting import Adam

# Padding for short windows. This byte never occurs in UTF-8.
PAD_BYTE = 0xFF

# Windows per batch, chosen so that the activations fit in the CPU cache.
_BATCH_SIZE = 128


@dataclass(frozen=True)
class NetworkShape:
    """Hyperparameters: window size in bytes, embedding channels, filter widths, and number of filters per width."""

    window: int = 64
    channels: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 24


class ByteNetwork:
    """A byte-level CNN and its parameters. Inputs are byte arrays with one row per window."""

    def __init__(self, shape: NetworkShape, classes: int, seed: int = 0):
        self.shape = shape
        self._random = np.random.default_rng(seed)
        num_features = shape.filters * len(shape.widths)
        self._embedding = self._initial(256, shape.channels)
        self._kernels = [
            self._initial(shape.filters, width * shape.channels)
            for width in shape.widths
        ]
        self._feature_bias = np.zeros((num_features, 1), np.float32)
        self._output = self._initial(classes, num_features)
        self._output_bias = np.zeros((classes, 1), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self._embedding,
            *self._kernels,
            self._feature_bias,
            self._output,
            self._output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        result = np.empty((len(windows), len(self._output)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            patches = self._patches(windows[start : start + _BATCH_SIZE])
            pooled = [
                (kernel @ patch).max(axis=0)
                for kernel, patch in zip(self._kernels, patches)
            ]
            result[start : start + _BATCH_SIZE] = self._classify(pooled)[1].T
        return result

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Minimize cross-entropy over random batches. About a quarter of windows are truncated to mimic short texts."""
        optimizer = Adam(self.parameters, learning_rate, steps)
        for _ in range(steps):
            batch_indices = self._random.integers(len(windows), size=_BATCH_SIZE)
            lengths = self._random.integers(
                max(self.shape.widths), 4 * self.shape.window, size=(_BATCH_SIZE, 1)
            )
            batch = np.where(
                np.arange(self.shape.window) < lengths, windows[batch_indices], PAD_BYTE
            )
            optimizer.step(self.gradients(batch, labels[batch_indices]))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of `parameters`."""
        patches = self._patches(windows)
        conv_outputs = [kernel @ patch for kernel, patch in zip(self._kernels, patches)]
        features, grad_logits = self._classify(
            [conv_output.max(axis=0) for conv_output in conv_outputs]
        )
        grad_logits[labels, np.arange(len(labels))] -= 1
        grad_logits /= len(labels)
        grad_features = (self._output.T @ grad_logits) * (features > 0)

        grad_kernels = []
        grad_input = np.zeros(
            (self.shape.window, self.shape.channels, len(windows)), np.float32
        )
        grad_pooled = np.split(grad_features, len(self._kernels))
        for kernel, patch, conv_output, grad_max in zip(
            self._kernels, patches, conv_outputs, grad_pooled
        ):
            grad_conv = np.zeros_like(conv_output)
            np.put_along_axis(
                grad_conv, conv_output.argmax(axis=0)[None], grad_max[None], axis=0
            )
            grad_kernels.append((grad_conv @ patch.transpose(0, 2, 1)).sum(axis=0))
            grad_patch = (kernel.T @ grad_conv).reshape(
                len(conv_output), -1, *grad_input.shape[1:]
            )
            for offset in range(grad_patch.shape[1]):
                grad_input[offset : offset + len(conv_output)] += grad_patch[:, offset]

        grad_embedding = [
            np.bincount(windows.T.ravel(), channel.ravel(), 256)
            for channel in grad_input.swapaxes(0, 1)
        ]
        return [
            np.stack(grad_embedding, axis=1),
            *grad_kernels,
            grad_features.sum(axis=1, keepdims=True),
            grad_logits @ features.T,
            grad_logits.sum(axis=1, keepdims=True),
        ]

    def _initial(self, num_rows: int, num_cols: int) -> np.ndarray:
        return self._random.normal(0, num_cols**-0.5, (num_rows, num_cols)).astype(
            np.float32
        )

    def _patches(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return a (position, width * channel, window) view of the embedded bytes for each filter width."""
        embedded = np.ascontiguousarray(
            self._embedding.take(windows.T, axis=0).transpose(0, 2, 1)
        )
        rows = embedded.reshape(-1, len(windows))
        stride = self.shape.channels
        return [
            sliding_window_view(rows, width * stride, axis=0)[::stride].swapaxes(1, 2)
            for width in self.shape.widths
        ]

    def _classify(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(np.concatenate(pooled) + self._feature_bias, 0)
        logits = self._output @ features + self._output_bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return features, exp_logits / exp_logits.sum(axis=0)
