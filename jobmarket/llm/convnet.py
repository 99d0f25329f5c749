"""A small convolutional network over bytes, in numpy.

Bytes are embedded, filters of several widths slide over a window of fixed
length byte by byte, each filter keeps its largest response, and
a softmax reads those maxima.  Byte 0 is padding and embeds as zeros.
"""

from __future__ import annotations

import numpy as np


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def largest(x: np.ndarray) -> np.ndarray:
    """``x.max(1)`` of a 3-d array, by halves: each step compares long runs of memory."""
    while x.shape[1] > 1:
        half = x.shape[1] // 2
        folded = np.maximum(x[:, :half], x[:, half : 2 * half])
        if x.shape[1] % 2:
            np.maximum(folded[:, 0], x[:, -1], out=folded[:, 0])
        x = folded
    return x[:, 0]


class ByteConvNet:
    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 4, 6), filters: int = 16, dim: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.widths, self.filters, self.dim = widths, filters, dim
        self.embedding = rng.normal(0, 0.5, (256, dim)).astype(np.float32)
        self.embedding[0] = 0
        self.kernels = [rng.normal(0, (w * dim) ** -0.5, (w * dim, filters)).astype(np.float32) for w in widths]
        self.dense = rng.normal(0, 0.1, (len(widths) * filters, classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)
        # Adam's running means of every weight's gradient and its square.
        self.steps = 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.embedding, self.dense, self.bias, *self.kernels)]

    def logits(self, windows: np.ndarray, batch: int = 128) -> np.ndarray:
        """Class scores of (n, length) windows of bytes."""
        out = [self._pooled(windows[i : i + batch]) for i in range(0, len(windows), batch)]
        pooled = np.concatenate(out) if out else np.zeros((0, len(self.dense)), np.float32)
        return np.maximum(pooled, 0) @ self.dense + self.bias

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of every filter.  A filter of width w reads positions p, p+w, p+2w, ...
        side by side, so they multiply in one product without copying the patches."""
        x = np.take(self.embedding, windows, axis=0)
        n, length, _ = x.shape
        pooled = []
        for width, kernel in zip(self.widths, self.kernels):
            best = None
            for p in range(width):
                m = (length - p) // width
                response = largest(x[:, p : p + m * width].reshape(n, m, width * self.dim) @ kernel)
                best = response if best is None else np.maximum(best, response)
            pooled.append(best)
        return np.concatenate(pooled, 1)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.004,
            weights: np.ndarray | None = None, seed: int = 5) -> ByteConvNet:
        """Train by Adam on cross-entropy; ``weights`` scales each window's share of the loss."""
        rng = np.random.default_rng(seed)
        weights = np.ones(len(labels), np.float32) if weights is None else weights.astype(np.float32)
        params = [self.embedding, self.dense, self.bias, *self.kernels]
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                grads = self._gradients(windows[rows], labels[rows], weights[rows])
                self.steps += 1
                for p, g, (m, v) in zip(params, grads, self.moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)
        return self

    def _arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.dense, self.bias, *self.kernels, *(x for pair in self.moments for x in pair)]

    def state(self) -> np.ndarray:
        """All that training changes, as one vector: states of networks trained side by side can be averaged."""
        return np.concatenate([*(x.ravel() for x in self._arrays()), [self.steps]]).astype(float)

    def resume(self, state: np.ndarray) -> ByteConvNet:
        """Go on from a ``state()``."""
        at = 0
        for x in self._arrays():
            x[...] = state[at : at + x.size].reshape(x.shape)
            at += x.size
        self.steps = float(state[at])
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        x = self.embedding[windows]
        n, length, _ = x.shape
        patches, pooled = [], []
        for width, kernel in zip(self.widths, self.kernels):
            wide = np.concatenate([x[:, i : length - width + 1 + i] for i in range(width)], 2)
            response = wide @ kernel
            at = response.argmax(1)
            patches.append((at, wide[np.arange(n)[:, None], at]))
            pooled.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
        features = np.concatenate(pooled, 1)
        active = np.maximum(features, 0)
        error = softmax(active @ self.dense + self.bias)
        error[np.arange(n), labels] -= 1
        error *= weights[:, None] / n
        back = (error @ self.dense.T) * (features > 0)
        embedding, kernels = np.zeros_like(self.embedding), []
        for k, (width, kernel) in enumerate(zip(self.widths, self.kernels)):
            at, patch = patches[k]
            g = back[:, k * self.filters : (k + 1) * self.filters]
            kernels.append(np.einsum("nf,nfk->kf", g, patch))
            by_byte = (g[:, :, None] * kernel.T).reshape(n, self.filters, width, self.dim)
            read = windows[np.arange(n)[:, None, None], at[:, :, None] + np.arange(width)]
            np.add.at(embedding, read, by_byte)
        embedding[0] = 0
        return [embedding, active.T @ error, error.sum(0), *kernels]
