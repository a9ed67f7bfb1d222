"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word's input is the sum of a vector for the word, if it is in
the vocabulary, and the mean of the vectors of its character trigrams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventlake.llm import arrays

WINDOW, STRIDE = 32, 16
_TRIGRAMS, _INPUT, _HIDDEN = 4096, 12, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of some texts: each distinct one's hash and trigrams, and where it stands.

    ASCII letters count in lower case, and ASCII marks as white space.
    """

    def __init__(self, column: pa.Array):
        fold = np.arange(256, dtype=np.uint8)
        fold[0x41:0x5B] += 0x20
        for lo, hi in ((0x21, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x7F)):
            fold[lo:hi] = 0x20
        data, offsets = arrays.text_bytes(column)
        data = fold[data]
        starts, ends, self.first = arrays.word_spans(data, offsets)
        self.hashes, at, self.which = np.unique(arrays.word_hashes(data, starts, ends), return_index=True,
                                                return_inverse=True)
        length = (ends - starts)[at]
        self.edges = np.concatenate([[0], np.cumsum(length)])
        # A word of n bytes has n trigrams, counting the blanks around it.
        place = np.repeat(starts[at] - self.edges[:-1], length) + np.arange(self.edges[-1])
        padded = np.concatenate([[0x20], data, [0x20]]).astype(np.int64)
        before, after = padded[place], padded[place + 2]
        self.trigrams = (before * 961 + padded[place + 1] * 31 + after) * 40503 % 65521 % _TRIGRAMS

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows that cover every word: positions (-1: none) and their texts."""
        count = np.diff(self.first)
        per_text = np.maximum(1, -(-(count - WINDOW) // STRIDE) + 1)
        text = np.repeat(np.arange(len(count)), per_text)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        at = (self.first[:-1][text] + turn * STRIDE)[:, None] + np.arange(WINDOW)
        return np.where(at < self.first[1:][text][:, None], at, -1), text


class GRUClassifier:
    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vocabulary = np.sort(vocabulary)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"words": normal(len(vocabulary) + 1, _INPUT) * 0.2, "trigrams": normal(_TRIGRAMS, _INPUT) * 0.2,
                  "attend": normal(2 * _HIDDEN), "out": normal(2 * _HIDDEN), "bias": np.zeros(1, np.float32)}
        self.p["words"][0] = 0
        for side in ("f", "b"):
            self.p |= {f"{side}x": normal(_INPUT, 3 * _HIDDEN), f"{side}h": normal(_HIDDEN, 3 * _HIDDEN),
                       f"{side}b": np.zeros(3 * _HIDDEN, np.float32)}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, from 1; 0 for the others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def inputs(self, words: Words) -> np.ndarray:
        if not len(words.hashes):
            return np.zeros((0, _INPUT), np.float32)
        sums = np.add.reduceat(self.p["trigrams"][words.trigrams], words.edges[:-1], axis=0)
        return self.p["words"][self.rows(words.hashes)] + sums / np.diff(words.edges)[:, None]

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray, keep: bool):
        h, states, kept = np.zeros((x.shape[1], _HIDDEN), np.float32), np.empty((*x.shape[:2], _HIDDEN), np.float32), []
        a = x @ self.p[f"{side}x"] + self.p[f"{side}b"]
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            u = h @ self.p[f"{side}h"]
            gates = _sigmoid(a[t, :, :2 * _HIDDEN] + u[:, :2 * _HIDDEN])
            z, r = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
            n = np.tanh(a[t, :, 2 * _HIDDEN:] + r * u[:, 2 * _HIDDEN:])
            new = h + mask[t] * (1 - z) * (n - h)
            if keep:
                kept.append((t, h, z, r, n, u[:, 2 * _HIDDEN:]))
            states[t] = h = new
        return states, kept

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of windows given as inputs (step, window, value) and a mask (step, window, 1)."""
        (f, kept_f), (b, kept_b) = (self._run(side, x, mask, keep) for side in ("f", "b"))
        states = np.concatenate([f, b], axis=2)
        weight = states @ self.p["attend"] + np.where(mask[:, :, 0] > 0, 0, -1e9).astype(np.float32)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], (states, weight, pooled, kept_f, kept_b)

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray):
        """Gradients of the mean log loss for the parameters and for the inputs."""
        logit, (states, weight, pooled, *kept) = self.forward(x, mask, keep=True)
        d = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = np.einsum("tnh,tn->h", states, d_score)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for side, steps, own in (("f", kept[0], d_states[:, :, :_HIDDEN]), ("b", kept[1], d_states[:, :, _HIDDEN:])):
            wx, wh = self.p[f"{side}x"], self.p[f"{side}h"]
            gx, gh, gb = np.zeros_like(wx), np.zeros_like(wh), np.zeros(3 * _HIDDEN, np.float32)
            dh = np.zeros_like(own[0])
            for t, h, z, r, n, u in reversed(steps):
                dh = dh + own[t]
                through = dh * mask[t]
                dn = through * (1 - z) * (1 - n * n)
                dz = through * (h - n) * z * (1 - z)
                dr = dn * u * r * (1 - r)
                da, du = np.concatenate([dz, dr, dn], 1), np.concatenate([dz, dr, dn * r], 1)
                gx += x[t].T @ da
                gh += h.T @ du
                gb += da.sum(0)
                d_x[t] += da @ wx.T
                dh = dh - through * (1 - z) + du @ wh.T
            g |= {f"{side}x": gx, f"{side}h": gh, f"{side}b": gb}
        return g, d_x

    def _window_inputs(self, inputs: np.ndarray, which: np.ndarray, at: np.ndarray):
        """Inputs and mask of windows, steps first; ``which`` gives the row of each position."""
        mask = (at.T >= 0)[:, :, None].astype(np.float32)
        if not len(inputs):
            return np.zeros((*at.T.shape, _INPUT), np.float32), mask
        return inputs[which[np.maximum(at.T, 0)]] * mask, mask

    def window_logits(self, words: Words, at: np.ndarray, batch: int = 4096) -> np.ndarray:
        inputs, out = self.inputs(words), []
        for i in range(0, len(at), batch):
            out.append(self.forward(*self._window_inputs(inputs, words.which, at[i:i + batch]))[0])
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def fit(self, words: Words, labels: np.ndarray, epochs: int = 7, batch: int = 512, rate: float = 0.02,
            decay: float = 0.1, seed: int = 7) -> GRUClassifier:
        """Learn from labelled texts of which only some windows show why they are labelled 1.

        The first epochs take a text's label for all its windows. The later ones only take
        the window that scores highest in a text labelled 1, and others that score high.
        """
        rng = np.random.default_rng(seed)
        at, text = words.windows()
        target = labels[text].astype(np.float32)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for epoch in range(epochs):
            ones, zeros = np.flatnonzero(target == 1), np.flatnonzero(target == 0)
            if not len(ones) or not len(zeros):
                return self
            if epoch >= 3:
                logit = self.window_logits(words, at[ones])
                best = np.full(len(labels), -np.inf)
                np.maximum.at(best, text[ones], logit)
                ones = ones[(logit >= best[text[ones]]) | (logit > 0)]
            # Up to four windows of label 0 for each of label 1, other ones each time.
            picked = rng.permutation(np.concatenate([ones, rng.permutation(zeros)[:4 * len(ones)]]))
            for i in range(0, len(picked), batch):
                part, step = picked[i:i + batch], step + 1
                for k, v in self._batch_gradients(words, at[part], target[part]).items():
                    m, s = moments[k]
                    m += 0.1 * (v - m)
                    s += 0.01 * (v * v - s)
                    self.p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
                for k in ("words", "trigrams"):
                    self.p[k] *= 1 - rate * decay
                self.p["words"][0] = 0
        return self

    def _batch_gradients(self, words: Words, at: np.ndarray, target: np.ndarray) -> dict:
        """Gradients for some windows, computed from the words in them alone."""
        used = at >= 0
        need, own = np.unique(words.which[at[used]], return_inverse=True)
        which = np.zeros(at.shape, np.int64)
        which[used] = own
        length = np.diff(words.edges)[need]
        ends = np.cumsum(length)
        trigrams = words.trigrams[np.repeat(words.edges[:-1][need] - ends + length, length) + np.arange(length.sum())]
        rows = self.rows(words.hashes[need])
        mask = used.T[:, :, None].astype(np.float32)
        if len(need):
            sums = np.add.reduceat(self.p["trigrams"][trigrams], ends - length, axis=0)
            inputs = (self.p["words"][rows] + sums / length[:, None]).astype(np.float32)
            x = inputs[which.T] * mask
        else:
            x = np.zeros((*which.T.shape, _INPUT), np.float32)
        g, d_x = self.gradients(x, mask, target)
        d_x, flat = d_x * mask, which.T.ravel()
        total = np.stack([np.bincount(flat, d_x[:, :, i].ravel(), max(1, len(need))) for i in range(_INPUT)], 1)[:len(need)]
        each = np.repeat(total / length[:, None], length, axis=0)
        g["words"] = np.stack([np.bincount(rows, t, len(self.p["words"])) for t in total.T], 1).astype(np.float32)
        g["trigrams"] = np.stack([np.bincount(trigrams, t, _TRIGRAMS) for t in each.T], 1).astype(np.float32)
        return g
