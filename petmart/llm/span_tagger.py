"""A character-level bidirectional LSTM with CRF transitions, trained in numpy.

It gives each character of a window one of a few labels.  Characters are numbers below
``CHARACTERS``; label 0 means no span.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130
_PAD, _LETTER, _OTHER = 0, 128, 129


def character_codes(text: str, width: int) -> np.ndarray:
    """ASCII characters by their code, all other letters alike, all other signs alike; padded to ``width``."""
    codes = np.zeros(width, np.int64)
    codes[: len(text)] = [min(ord(c), 127) if c < "\x80" else _LETTER if c.isalpha() else _OTHER for c in text]
    return codes


class SpanTagger:
    """Labels characters by their context on both sides.

    ``hidden`` is the size of the state of each direction.  The two directions are computed
    side by side; the second one reads the window backwards.
    """

    def __init__(self, labels: int, hidden: int = 20, seed: int = 1, kind: type = np.float32):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        shapes = {
            "input": (2, CHARACTERS, 4 * hidden),
            "state": (2, hidden, 4 * hidden),
            "output": (2, hidden, labels),
            "bias": (labels,),
            "moves": (labels, labels),
        }
        self.weights = {name: (rng.normal(0, 0.5 / hidden**0.5, shape)).astype(kind) for name, shape in shapes.items()}
        self.weights["input"][:, :, hidden : 2 * hidden] += 1  # gates start by remembering

    def _states(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """The states of both directions (step, direction, window, unit), and what the gradient needs."""
        size, w = self.hidden, self.weights
        both = np.stack((codes, codes[:, ::-1])).transpose(2, 0, 1)
        h = c = np.zeros((2, len(codes), size), w["state"].dtype)
        states, steps = [], []
        for at in both:
            z = w["input"][np.arange(2)[:, None], at] + h @ w["state"]
            gates = 1 / (1 + np.exp(-z[..., : 3 * size]))
            new = np.tanh(z[..., 3 * size :])
            before, passed = c, h
            c = gates[..., size : 2 * size] * c + gates[..., :size] * new
            out = np.tanh(c)
            h = gates[..., 2 * size :] * out
            states.append(h)
            steps.append((gates, new, before, passed, out))
        return np.stack(states), steps

    def scores(self, codes: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """How well each label fits each character by the network alone (step, window, label)."""
        states = self._states(codes)[0] if states is None else states
        w = self.weights
        return states[:, 0] @ w["output"][0] + states[::-1, 1] @ w["output"][1] + w["bias"]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Chances of each label at each step, expected number of moves between labels, and the log of the sum over all paths."""
        moves = np.exp(self.weights["moves"])
        top = scores.max(axis=2, keepdims=True)
        fits = np.exp(scores - top)
        ahead, back = np.empty_like(fits), np.ones_like(fits)
        total = float(top.sum())
        now = fits[0]
        for t in range(len(fits)):
            now = fits[t] * (now @ moves) if t else now
            scale = now.sum(axis=1, keepdims=True)
            total += float(np.log(scale).sum())
            ahead[t] = now = now / scale
        for t in range(len(fits) - 1, 0, -1):
            now = (back[t] * fits[t]) @ moves.T
            back[t - 1] = now / now.sum(axis=1, keepdims=True)
        chances = ahead * back
        chances /= chances.sum(axis=2, keepdims=True)
        after = back[1:] * fits[1:]
        weight = 1 / np.einsum("tbi,ij,tbj->tb", ahead[:-1], moves, after, optimize=True)
        return chances, np.einsum("tbi,tbj,tb->ij", ahead[:-1], after, weight, optimize=True) * moves, total

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The negative log-likelihood of the labels (window, step) and its gradient."""
        size, w = self.hidden, self.weights
        states, steps = self._states(codes)
        scores = self.scores(codes, states)
        chances, moved, total = self.marginals(scores)
        gold = np.eye(self.labels, dtype=scores.dtype)[labels.T]
        taken = np.einsum("tbi,tbj->ij", gold[:-1], gold[1:])
        loss = total - float((scores * gold).sum()) - float((taken * w["moves"]).sum())

        wrong = chances - gold
        both = np.stack((wrong, wrong[::-1]), axis=1)
        found = {"bias": wrong.sum(axis=(0, 1)), "moves": moved - taken, "output": np.einsum("tdbh,tdbk->dhk", states, both, optimize=True)}
        to_states = np.einsum("tdbk,dhk->tdbh", both, w["output"], optimize=True)
        dh, dc = np.zeros_like(states[0]), np.zeros_like(states[0])
        to_gates = np.empty((len(steps), 2, len(codes), 4 * size), scores.dtype)
        found["state"] = np.zeros_like(w["state"])
        for t in range(len(steps) - 1, -1, -1):
            gates, new, before, passed, out = steps[t]
            write, keep, show = (gates[..., i * size : (i + 1) * size] for i in range(3))
            dh = dh + to_states[t]
            dc = dc + dh * show * (1 - out * out)
            dz = to_gates[t]
            dz[..., : 3 * size] = np.concatenate((dc * new, dc * before, dh * out), axis=-1) * gates * (1 - gates)
            dz[..., 3 * size :] = dc * write * (1 - new * new)
            found["state"] += passed.transpose(0, 2, 1) @ dz
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * keep
        order = np.stack((codes.T, codes.T[::-1]), axis=1)
        found["input"] = np.zeros_like(w["input"])
        for d in range(2):
            seen = np.eye(CHARACTERS, dtype=scores.dtype)[order[:, d].ravel()]
            found["input"][d] = seen.T @ to_gates[:, d].reshape(-1, 4 * size)
        return loss, found

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.01, seed: int = 1) -> SpanTagger:
        """Train by Adam on shuffled batches; the step size falls to a tenth."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        batches = -(-len(codes) // batch)
        for step in range(1, rounds * batches + 1):
            at = (step - 1) % batches * batch
            if at == 0:
                order = rng.permutation(len(codes))
            _, found = self.gradient(codes[order[at : at + batch]], labels[order[at : at + batch]])
            now = rate * 0.1 ** (step / (rounds * batches))
            for name, g in found.items():
                g = np.clip(g / batch, -1, 1)
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.weights[name] -= (now * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(g.dtype)
        return self

    def best_labels(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest labels of each window (window, step) and the network's scores (step, window, label)."""
        scores = self.scores(codes)
        now, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = now[:, :, None] + self.weights["moves"]
            came[t] = ways.argmax(axis=1)
            now = ways.max(axis=1) + scores[t]
        path = np.empty(scores.shape[:2], np.int64)
        path[-1] = now.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t][np.arange(len(codes)), path[t]]
        return path.T, scores
