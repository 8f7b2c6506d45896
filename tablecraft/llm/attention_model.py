"""A small causal self-attention language model in numpy.

Texts are sequences of words and end marks.  A word enters the model through its subword ids: each id
has a query, key, value and class part, and a word has the mean of its ids' parts.  Attention over the
words so far gives the probabilities of ``CLASSES`` classes for the next word, and

    P(word | before) = P(word) * sum over classes of P(class | before) * P(class | word) / P(class)

where P(word) is the corpus frequency.  P(class) is the mean of P(class | word) over all counted words
by frequency, so that the probabilities sum to one exactly as the frequencies do.  Training maximizes
the mean logarithm of the second factor: what the words before tell about the next one.

All weights are one matrix: a row for each subword id, then ``OUTPUT_ROWS`` that hold the output layer.
"""

from __future__ import annotations

import numpy as np

WIDTH, CLASSES = 4, 8
#: Words in a window, and how many of them at its start were scored by the window before.
WINDOW, CONTEXT = 32, 8
ROW = 3 * WIDTH + CLASSES
OUTPUT_ROWS = -(-(WIDTH + 1) * CLASSES // ROW)
#: Windows in a training step, and the length of its first move.
BATCH, RATE = 256, 0.3
_CAUSAL = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    e = np.exp(x - x.max(axis, keepdims=True))
    return e / e.sum(axis, keepdims=True)


def _output(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The output layer and its bias, as views."""
    flat = weights[-OUTPUT_ROWS:].reshape(-1)
    return flat[:WIDTH * CLASSES].reshape(WIDTH, CLASSES), flat[WIDTH * CLASSES:(WIDTH + 1) * CLASSES]


def first_weights(n_ids: int, seed: int = 0) -> np.ndarray:
    weights = np.random.default_rng(seed).normal(0, 1, (n_ids + OUTPUT_ROWS, ROW)).astype(np.float32)
    out, bias = _output(weights)
    out *= 0.3
    bias[:] = 0
    return weights


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values of each index below ``n``."""
    return np.array([np.bincount(index, column, n) for column in values.T], np.float32).T


def word_parts(weights: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of words whose subword ids follow each other in ``ids``, ``sizes`` for each word."""
    return _sums(np.repeat(np.arange(len(sizes)), sizes), weights[ids], len(sizes)) / sizes[:, None].astype(np.float32)


def class_shares(parts: np.ndarray) -> np.ndarray:
    """P(class | word)."""
    return _softmax(np.ascontiguousarray(parts[:, 3 * WIDTH:].T), 0).T


def _windows(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts laid end to end: the text of each, its number in the text, the text's first place."""
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
    text = np.repeat(np.arange(len(sizes)), count)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count), (np.cumsum(sizes) - sizes)[text]


class Learner:
    """Weights that learn from texts by adaptive gradient steps; ``uses`` counts the steps of each row."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.squares = weights.copy(), np.zeros_like(weights)
        self.uses = np.zeros(len(weights), np.float32)
        self.rng = np.random.default_rng(0)

    def _move(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self.squares[rows] += gradient * gradient
        self.weights[rows] -= RATE * gradient / (np.sqrt(self.squares[rows]) + 1e-10)
        self.uses[rows] += 1

    def learn(self, words: np.ndarray, sizes: np.ndarray, spelling: Spelling) -> None:
        """Learn each word of each text once.  ``words`` holds the texts end to end, each ending in its mark."""
        text, turn, first = _windows(sizes, WINDOW)
        stream = np.concatenate([words[-1:], words, np.full(WINDOW, -1)])
        place = turn[:, None] * WINDOW + np.arange(WINDOW + 1)
        rows = np.where(place <= sizes[text][:, None], stream[first[:, None] + place], -1)
        for part in np.array_split(self.rng.permutation(len(rows)), -(-len(rows) // BATCH)):
            self._step(rows[part], spelling)

    def _step(self, rows: np.ndarray, spelling: Spelling) -> None:
        d, scale = WIDTH, np.float32(WIDTH**-0.5)
        seen, at = np.unique(np.append(rows, -1), return_inverse=True)
        at = at[:-1].reshape(rows.shape)
        ids, sizes = spelling.ids(seen[1:])
        x = np.vstack([np.zeros((1, ROW), np.float32), word_parts(self.weights, ids, sizes)])
        out, bias = _output(self.weights)
        before, after = at[:, :-1], at[:, 1:].ravel()
        q, k, v = (x[:, i * d:(i + 1) * d][before] for i in range(3))
        q *= scale
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -30, 30, out=a), out=a)
        a *= _CAUSAL
        a /= a.sum(-1, keepdims=True)
        o = (a @ v).reshape(-1, d)
        # Classes come first from here on, which numpy adds up faster than many short rows.
        pi = _softmax(out.T @ o.T + bias[:, None], 0)
        real = (rows[:, 1:] >= 0).ravel().astype(np.float32)
        n = np.float32(real.sum())
        r = _softmax(np.ascontiguousarray(x[:, 3 * d:].T), 0)[:, after]
        mean = (r @ real / n + np.float32(1e-6))[:, None]
        share = pi * r / mean
        gain = share.sum(0)
        share *= real / gain
        d_logit = (pi * real - share) / n
        d_r = (share.sum(1, keepdims=True) / n - pi / gain) / mean * (real / n)
        d_class = r * (d_r - (r * d_r).sum(0))
        d_o = (out @ d_logit).T
        rest = np.einsum("nd,nd->n", o, d_o).reshape(*before.shape, 1)
        d_o = np.ascontiguousarray(d_o).reshape(v.shape)
        d_s = d_o @ v.transpose(0, 2, 1)
        d_s -= rest
        d_s *= a
        d_in = np.concatenate([d_s @ k * scale, d_s.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_o], -1)
        d_x = np.hstack([_sums(before.ravel(), d_in.reshape(-1, 3 * d), len(x)), _sums(after, d_class.T, len(x))])[1:]
        used, which = np.unique(ids, return_inverse=True)
        layer = np.zeros((OUTPUT_ROWS, ROW), np.float32)
        d_out, d_bias = _output(layer)
        d_out[:] = (d_logit @ o).T
        d_bias[:] = d_logit.sum(1)
        self._move(used, _sums(which, np.repeat(d_x / sizes[:, None].astype(np.float32), sizes, 0), len(used)))
        self._move(slice(-OUTPUT_ROWS, None), layer)


class Spelling:
    """The subword ids of numbered words."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.ends = flat, np.cumsum(sizes)

    def __len__(self) -> int:
        return len(self.ends)

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words in a row, and how many each word has."""
        starts = np.append(0, self.ends)[numbers]
        sizes = self.ends[numbers] - starts
        return self.flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def gains(words: np.ndarray, sizes: np.ndarray, parts: np.ndarray, ratios: np.ndarray, weights: np.ndarray,
          batch: int = 256) -> np.ndarray:
    """For each word, log10 P(word | before) / P(word).

    ``words`` holds the texts end to end, each ending in its mark, as rows of ``parts`` and of ``ratios``,
    which is P(class | word) / P(class).  Long texts are cut into overlapping windows; each word is scored
    once, in the window that has ``CONTEXT`` words or more before it, or in the first.
    """
    d, (out, bias) = WIDTH, _output(weights)
    q, k = parts[:, :d], parts[:, d:2 * d]
    # Exponents stay in range without a test for each pair of words.
    q, k = (m / np.maximum(1, np.linalg.norm(m, axis=1, keepdims=True) / 10) for m in (q, k))
    parts = np.hstack([q * d**-0.5, k, parts[:, 2 * d:3 * d], np.ones((len(parts), 1))]).astype(np.float32)
    step, total = WINDOW - CONTEXT, np.zeros(len(words))
    stream = np.concatenate([words[-1:], words, np.repeat(words[-1:], WINDOW)])
    text, turn, first = _windows(sizes, step)
    for at in range(0, len(text), batch):
        turns = turn[at:at + batch, None]
        place = turns * step + np.arange(WINDOW)
        scored = (place < sizes[text[at:at + batch]][:, None]) & ((np.arange(WINDOW) >= CONTEXT) | (turns == 0))
        place += first[at:at + batch, None]
        q, k, v = np.split(parts[stream[place]], (d, 2 * d), -1)
        a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp(a, a)
        a *= _CAUSAL
        o = (a @ v)[scored]
        pi = _softmax(o[:, :-1] / o[:, -1:] @ out + bias)
        place = place[scored]
        total[place] = np.log10(np.einsum("nc,nc->n", pi, ratios[words[place]]))
    return total
