"""A small convolutional network over UTF-8 bytes, trained and applied with numpy.

Filters of several widths slide over a window of bytes; each filter's strongest
response in the window, cut off below zero, feeds one linear layer with a
softmax.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PAD = 0
"""Fills windows that reach beyond the end of a text."""


def windows(text: bytes, size: int, step: int) -> np.ndarray:
    """All windows of ``size`` bytes, ``step`` apart, that together cover ``text``."""
    count = 1 + max(0, -(-(len(text) - size) // step))
    padded = np.zeros((count - 1) * step + size, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


class ByteConvNet:
    """``embed`` gives each byte value a short vector; column f of ``kernel`` is a
    filter over the vectors of up to ``max(widths)`` bytes, zero beyond its own width."""

    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 4, 6), filters: int = 16, depth: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        width_of = np.repeat(widths, filters)
        reach = np.repeat(np.arange(max(widths)), depth)[:, None]
        self.mask = (reach < width_of).astype(np.float32)
        self.embed = rng.normal(0, 0.5, (256, depth)).astype(np.float32)
        self.kernel = (rng.normal(0, 1, self.mask.shape) / np.sqrt(width_of * depth)).astype(np.float32) * self.mask
        self.shift = np.zeros(len(width_of), np.float32)
        self.dense = rng.normal(0, 0.1, (len(width_of), classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    def _params(self) -> list[np.ndarray]:
        return [self.embed, self.kernel, self.shift, self.dense, self.bias]

    def _responses(self, x: np.ndarray) -> np.ndarray:
        """(windows, positions, filters)"""
        rows, depth = self.kernel.shape[0], self.embed.shape[1]
        places = x.shape[1] - rows // depth + 1
        e = self.embed.take(x, axis=0)
        patches = np.lib.stride_tricks.as_strided(e, (len(x), places, rows), (e.strides[0], e.strides[1], e.itemsize))
        return (patches.reshape(-1, rows) @ self.kernel).reshape(len(x), places, -1)

    def train(self, texts: list[np.ndarray], y: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.01, seed: int = 7) -> "ByteConvNet":
        """Fit to texts, each given by all its windows (rows of bytes), with class numbers
        ``y``, by Adam.  A text gives one window at random whenever its turn comes."""
        rng, order = np.random.default_rng(seed), np.empty(0, np.int64)
        first, second = [np.zeros_like(p) for p in self._params()], [np.zeros_like(p) for p in self._params()]
        for step in range(1, steps + 1):
            if len(order) < batch:
                order = np.append(order, rng.permutation(len(texts)))
            rows, order = order[:batch], order[batch:]
            now = rate * (1 - (step - 1) / steps)
            x = np.stack([texts[i][rng.integers(len(texts[i]))] for i in rows])
            for p, g, m, v in zip(self._params(), self._gradients(x, y[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        n, depth = len(x), self.embed.shape[1]
        response = self._responses(x)
        place = response.argmax(axis=1)
        peak = np.take_along_axis(response, place[:, None], 1)[:, 0] + self.shift
        hidden = np.maximum(peak, 0)
        wrong = _softmax(hidden @ self.dense + self.bias)
        wrong[np.arange(n), y] -= 1
        wrong /= n
        back = (wrong @ self.dense.T) * (peak > 0)
        seen = x[np.arange(n)[:, None, None], place[:, :, None] + np.arange(len(self.kernel) // depth)]  # bytes under each peak
        kernel = np.einsum("nf,nfr->rf", back, self.embed[seen].reshape(n, len(self.shift), -1)) * self.mask
        embed = np.zeros_like(self.embed)
        np.add.at(embed, seen.reshape(-1), (back[:, :, None] * self.kernel.T).reshape(-1, depth))
        return [embed, kernel, back.sum(0), hidden.T @ wrong + 1e-4 * self.dense, wrong.sum(0)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = np.empty((len(x), len(self.bias)), np.float32)
        for at in range(0, len(x), 8):  # responses of so many windows stay in the processor's cache
            peak = self._responses(x[at : at + 8])
            while (count := peak.shape[1]) > 1:  # halving is faster than one maximum along this axis
                peak = np.maximum(peak[:, : (count + 1) // 2], peak[:, count // 2 :])
            out[at : at + 8] = _softmax(np.maximum(peak[:, 0] + self.shift, 0) @ self.dense + self.bias)
        return out

    def predict_texts(self, texts: Iterable[str | None], size: int, step: int, together: int = 4096) -> Iterator[np.ndarray]:
        """Of each whole text: the mean of its windows' class probabilities, weighted by their bytes."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        count = 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            x = windows(data, size, step)
            held.append((x, np.clip(len(data) - step * np.arange(len(x)), 1, size)))
            count += len(x)
            if count >= together:
                yield from self._means(held)
                held, count = [], 0
        yield from self._means(held)

    def _means(self, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        if held:
            scores = self.predict(np.concatenate([x for x, _ in held]) if len(held) > 1 else held[0][0])
            at = 0
            for x, weight in held:
                yield np.average(scores[at : at + len(x)], axis=0, weights=weight)
                at += len(x)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
