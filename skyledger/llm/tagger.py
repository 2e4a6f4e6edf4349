"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharacterTagger:
    """Tags every character of equally long windows of character classes."""

    def __init__(self, n_classes: int, n_tags: int, width: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, 0.3, shape)

        self.width = width
        self.p = {
            "in_right": weights(n_classes, 4 * width),
            "in_left": weights(n_classes, 4 * width),
            "re_right": weights(width, 4 * width),
            "re_left": weights(width, 4 * width),
            "out": weights(2 * width, n_tags),
            "bias": np.zeros(n_tags),
            "steps": np.zeros((n_tags, n_tags)),
        }

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what training needs of each step."""
        n, length, w = *x.shape, self.width
        hidden, cell = np.zeros((n, w)), np.zeros((n, w))
        states, kept = np.empty((length, n, w)), []
        inputs, recurrent = self.p[f"in_{side}"], self.p[f"re_{side}"]
        for t in range(length) if side == "right" else range(length - 1, -1, -1):
            z = inputs[x[:, t]] + hidden @ recurrent
            gates, new = _sigmoid(z[:, : 3 * w]), np.tanh(z[:, 3 * w :])
            before, old = hidden, cell
            cell = gates[:, w : 2 * w] * old + gates[:, :w] * new
            out = np.tanh(cell)
            hidden = gates[:, 2 * w :] * out
            states[t] = hidden
            kept.append((t, gates, new, old, out, before))
        return states, kept

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag for every character: length, windows, tags."""
        both = np.concatenate([self._run(x, "right")[0], self._run(x, "left")[0]], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window (Viterbi)."""
        scores, steps = self.emissions(x), self.p["steps"]
        best, back = scores[0], []
        for emission in scores[1:]:
            paths = best[:, :, None] + steps
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + emission
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(x)), tags[-1]])
        return np.array(tags[::-1]).T

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of tags ``y`` and its gradients."""
        n, length = x.shape
        runs = {side: self._run(x, side) for side in ("right", "left")}
        both = np.concatenate([runs["right"][0], runs["left"][0]], axis=2)
        scores, steps = both @ self.p["out"] + self.p["bias"], self.p["steps"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + steps, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(steps + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        rows, times = np.arange(n), np.arange(length)[:, None]
        truth = scores[times, rows, y.T].sum() + steps[y[:, :-1], y[:, 1:]].sum()
        d_scores = np.exp(ahead + behind - total[:, None])
        d_scores[times, rows, y.T] -= 1
        pairs = ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        d_steps = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(d_steps, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        found = {
            "out": np.einsum("tnh,tnk->hk", both, d_scores),
            "bias": d_scores.sum(axis=(0, 1)),
            "steps": d_steps,
        }
        d_both, w = d_scores @ self.p["out"].T, self.width
        for side, part in (("right", d_both[:, :, :w]), ("left", d_both[:, :, w:])):
            recurrent = self.p[f"re_{side}"]
            d_in, d_re = np.zeros_like(self.p[f"in_{side}"]), np.zeros_like(recurrent)
            d_hidden, d_cell = np.zeros((n, w)), np.zeros((n, w))
            for t, gates, new, old, out, before in reversed(runs[side][1]):
                d_hidden = d_hidden + part[t]
                into, forget, show = gates[:, :w], gates[:, w : 2 * w], gates[:, 2 * w :]
                d_cell = d_cell + d_hidden * show * (1 - out**2)
                d_gates = np.concatenate([d_cell * new, d_cell * old, d_hidden * out], axis=1) * gates * (1 - gates)
                d_z = np.concatenate([d_gates, d_cell * into * (1 - new**2)], axis=1)
                np.add.at(d_in, x[:, t], d_z)
                d_re += before.T @ d_z
                d_hidden, d_cell = d_z @ recurrent.T, d_cell * forget
            found[f"in_{side}"], found[f"re_{side}"] = d_in, d_re
        return float(total.sum() - truth) / n, {name: value / n for name, value in found.items()}

    def train(self, x: np.ndarray, y: np.ndarray, passes: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Fit to labelled windows with Adam; returns the last batch's loss."""
        random, step, loss = np.random.default_rng(seed), 0, 0.0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        n_steps = passes * max(1, len(x) // batch)
        for _ in range(passes):
            order = random.permutation(len(x))
            for first in range(0, len(x) - batch + 1, batch):
                step += 1
                chosen = order[first : first + batch]
                loss, gradients = self.gradients(x[chosen], y[chosen])
                for k, g in gradients.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] -= rate * (1 - 0.9 * step / n_steps) * change
        return loss
