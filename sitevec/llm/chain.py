"""Linear-chain conditional random fields with two labels: fitting, marginals and the best sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS, RATE, PENALTY = 120, 0.5, 1e-3
#: Items that one vectorised step of the marginals advances by.
STRIDE = 64


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class Chain:
    """Weights of the labels 0 and 1: ``emission`` (label, feature) and ``moves`` (from label, to label)."""

    emission: np.ndarray
    moves: np.ndarray

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The most probable sequence of labels for one sequence of feature rows (Viterbi)."""
        scores = rows @ self.emission.T
        best, back = scores[0], []
        for emitted in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + emitted
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])

    def marginals(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each item of many sequences in one array (forward-backward).

        ``first`` marks where a sequence starts.
        """
        if not len(rows):
            return np.zeros(0)
        gain = np.exp((rows @ (self.emission[1] - self.emission[0])).clip(-50, 50))
        moves = np.exp(self.moves - self.moves.max())
        last = np.append(first[1:], True)
        ahead = _odds(gain, first, moves)
        behind = _odds(gain[::-1], last[::-1], moves.T)[::-1]
        both = ahead * behind / gain  # each holds the item's own gain once
        return both / (1 + both)


def _odds(gain: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Odds of label 1 given all items up to each one.

    The odds of one item are a fractional linear function of the odds before it, so stretches of the
    array combine as products of two-by-two matrices: STRIDE vectorised steps for any length.
    """
    steps = np.empty((2, 2, len(gain)))
    steps[:, 0] = np.where(first, 1, moves[:, :1])
    steps[:, 1] = np.where(first, 1, moves[:, 1:]) * gain
    total = _products(steps).sum(axis=0)
    return total[1] / np.maximum(total[0], 1e-300)


def _products(steps: np.ndarray) -> np.ndarray:
    """For each place the product of all matrices (2, 2, place) up to it, up to a positive factor."""
    size = steps.shape[2]
    count = -(-size // STRIDE)
    out = np.empty((2, 2, count * STRIDE))
    out[..., :size] = steps
    out[..., size:] = np.eye(2)[..., None]
    out = out.reshape(2, 2, count, STRIDE).transpose(3, 0, 1, 2).copy()
    for k in range(STRIDE):
        out[k] = _scaled(_times(out[k - 1], out[k]) if k else out[k])
    if count > 1:
        before = np.concatenate((np.eye(2)[..., None], _products(out[-1, ..., :-1])), axis=2)
        for k in range(STRIDE):
            out[k] = _times(before, out[k])
    return out.transpose(1, 2, 3, 0).reshape(2, 2, -1)[..., :size]


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]


def _scaled(a: np.ndarray) -> np.ndarray:
    return a / a.max(axis=(0, 1))


def _expected(scores: np.ndarray, here: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label marginals and summed marginals of neighbouring labels for padded sequences (n, items, 2)."""
    n, longest, _ = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, longest):
        step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where(here[:, t, None], step, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        step = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(here[:, t + 1, None], step, 0)
    total = _log_sum(ahead[:, -1], 1)
    chance = np.exp(ahead + behind - total[:, None, None]) * here[..., None]
    pair = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
    return chance, np.exp(pair - total[:, None, None, None]) * here[:, 1:, None, None]


def fit(rows: np.ndarray, labels: np.ndarray, here: np.ndarray, weight: np.ndarray) -> Chain:
    """Weights of greatest likelihood for labelled sequences, by gradient ascent.

    ``rows`` (n, items, features) are padded sequences, ``here`` marks their real items (never an item after
    a gap), ``labels`` holds the probability of label 1 for each item, and ``weight`` weighs the sequences.
    """
    wanted = np.stack([1 - labels, labels], axis=-1) * here[..., None]
    weight = weight / (weight @ here.sum(axis=1))
    seen = np.einsum("nti,ntj,n->ij", wanted[:, :-1], wanted[:, 1:], weight)
    chain = Chain(np.zeros((2, rows.shape[-1])), np.zeros((2, 2)))
    push_e, push_m = np.zeros_like(chain.emission), np.zeros_like(chain.moves)
    for _ in range(STEPS):
        chance, pair = _expected(rows @ chain.emission.T, here, chain.moves)
        grad_e = ((wanted - chance) * weight[:, None, None]).reshape(-1, 2).T @ rows.reshape(-1, rows.shape[-1])
        grad_m = seen - np.einsum("ntij,n->ij", pair, weight)
        push_e = 0.9 * push_e + grad_e - PENALTY * chain.emission
        push_m = 0.9 * push_m + grad_m - PENALTY * chain.moves
        chain = Chain(chain.emission + RATE * push_e, chain.moves + RATE * push_m)
    return chain
