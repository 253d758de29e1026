"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

WORD_BUCKETS, GRAM_BUCKETS = 1 << 13, 1 << 14
#: Feature of the blanks behind a text that is shorter than a window.
BLANK = WORD_BUCKETS + GRAM_BUCKETS
INPUT, HIDDEN = 12, 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Maps windows of words to a logit.

    A word's input is the mean of its feature vectors: one for the word, one for
    each of its character n-grams. One gated layer reads the window forwards and
    one backwards. Attention weighs the positions' states into one, which is
    projected to the logit.
    """

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "features": draw(BLANK + 1, INPUT) * np.float32(np.sqrt(BLANK + 1) * 0.5),
            "inputs": draw(INPUT, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": draw(HIDDEN, 3 * HIDDEN),
            "backward": draw(HIDDEN, 3 * HIDDEN),
            "attention": draw(2 * HIDDEN),
            "output": draw(2 * HIDDEN),
            "prior": np.zeros(1, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def inputs(self, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The mean feature vector of each word; ``flat`` has the words' features, one after another."""
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(self.weights["features"][flat], starts) / counts[:, None].astype(np.float32)

    def gates(self, words: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return words @ self.weights["inputs"] + self.weights["bias"]

    def _states(self, gates: np.ndarray, windows: np.ndarray, name: str, kept: list | None) -> np.ndarray:
        recurrent, h = self.weights[name], HIDDEN
        back = name == "backward"
        own = gates[:, 3 * h :] if back else gates[:, : 3 * h]
        count, length = windows.shape
        state = np.zeros((count, h), np.float32)
        states = np.empty((length, count, h), np.float32)
        for t in range(length - 1, -1, -1) if back else range(length):
            given, past = own[windows[:, t]], state @ recurrent
            both = sigmoid(given[:, : 2 * h] + past[:, : 2 * h])
            update, reset = both[:, :h], both[:, h:]
            new = np.tanh(given[:, 2 * h :] + reset * past[:, 2 * h :])
            if kept is not None:
                kept.append((t, state, update, reset, past[:, 2 * h :], new))
            state = new + update * (state - new)
            states[t] = state
        return states

    def logits(self, gates: np.ndarray, windows: np.ndarray, blank: int, kept: dict | None = None) -> np.ndarray:
        """The logit of each window of word numbers; ``blank`` is the number of the blank."""
        runs = {name: None if kept is None else [] for name in ("forward", "backward")}
        states = np.concatenate([self._states(gates, windows, k, v) for k, v in runs.items()], axis=2)
        energy = states @ self.weights["attention"]
        energy[(windows == blank).T] = -1e4
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if kept is not None:
            kept.update(runs=runs, states=states, share=share, pooled=pooled)
        return pooled @ self.weights["output"] + self.weights["prior"]

    def train(self, flat: np.ndarray, counts: np.ndarray, windows: np.ndarray, labels: np.ndarray, blank: int, rate: float) -> float:
        """One step of Adam on the log loss of a batch; returns the loss."""
        w, h, kept = self.weights, HIDDEN, {}
        words = self.inputs(flat, counts)
        gates = self.gates(words)
        logits = self.logits(gates, windows, blank, kept)
        error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, share = kept["states"], kept["share"]
        grads = {"output": error @ kept["pooled"], "prior": error.sum(keepdims=True)}
        pooled = error[:, None] * w["output"]
        lift = np.einsum("tbh,bh->tb", states, pooled)
        energy = share * (lift - (share * lift).sum(axis=0))
        grads["attention"] = np.einsum("tb,tbh->h", energy, states)
        above = share[:, :, None] * pooled + energy[:, :, None] * w["attention"]
        from_gates = np.zeros_like(gates)
        for name, at in (("forward", 0), ("backward", 1)):
            recurrent, flow = w[name], np.zeros((len(labels), h), np.float32)
            total = np.zeros_like(recurrent)
            steps = np.empty((len(kept["runs"][name]), len(labels), 3 * h), np.float32)
            order = []
            for i, (t, state, update, reset, past, new) in enumerate(reversed(kept["runs"][name])):
                flow = flow + above[t, :, at * h : (at + 1) * h]
                inner = flow * (1 - update) * (1 - new * new)
                gate = flow * (state - new) * update * (1 - update)
                opened = inner * past * reset * (1 - reset)
                through = np.concatenate([gate, opened, inner * reset], axis=1)
                total += state.T @ through
                steps[i, :, : 2 * h], steps[i, :, 2 * h :] = through[:, : 2 * h], inner
                flow = flow * update + through @ recurrent.T
                order.append(t)
            grads[name] = total
            places = windows[:, order].T.ravel()
            own = steps.reshape(-1, 3 * h)
            for j in range(3 * h):
                from_gates[:, 3 * h * at + j] = np.bincount(places, own[:, j], len(gates))
        grads["inputs"], grads["bias"] = words.T @ from_gates, from_gates.sum(axis=0)
        spread = np.repeat(from_gates @ w["inputs"].T / counts[:, None], counts, axis=0)
        grads["features"] = np.stack([np.bincount(flat, spread[:, j], BLANK + 1) for j in range(INPUT)], axis=1)
        self.steps += 1
        for k, g in grads.items():
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            size = rate / (1 - 0.9**self.steps)
            w[k] -= (size * first / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)).astype(np.float32)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))
