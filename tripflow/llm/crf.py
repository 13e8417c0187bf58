"""A linear-chain conditional random field over sequences of hashed features.

Sequences lie one after another in flat arrays: ``features`` (steps x slots, int) and
``first`` (true where a sequence starts). Chains are summed by products of small matrices,
cut into rows of steps that advance together, so very long sequences cost no more per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROW = 64


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix products along the first two axes, scaled to a largest entry of 1."""
    labels = range(len(a))
    out = np.stack([np.stack([sum(a[i, j] * b[j, k] for j in labels) for k in labels]) for i in labels])
    return out / out.max(axis=(0, 1))


def running_products(steps: np.ndarray) -> np.ndarray:
    """Products of the first 1, 2, ... matrices; ``steps`` is labels x labels x steps."""
    size, _, n = steps.shape
    rows = -(-n // _ROW)
    grid = np.empty((size, size, rows * _ROW))
    grid[..., :n] = steps
    grid[..., n:] = np.eye(size)[..., None]
    grid = grid.reshape(size, size, rows, _ROW).transpose(0, 1, 3, 2).copy()
    for j in range(1, _ROW if rows > 1 else n):
        grid[:, :, j] = _times(grid[:, :, j - 1], grid[:, :, j])
    if rows > 1:
        before = running_products(grid[:, :, -1])
        grid[..., 1:] = _times(before[:, :, None, :-1], grid[..., 1:])
    return grid.transpose(0, 1, 3, 2).reshape(size, size, -1)[..., :n]


@dataclass
class LinearChain:
    """Weights by feature and label, and by pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[features[:, slot]] for slot in range(features.shape[1]))

    def chain(self, scores: np.ndarray, first: np.ndarray):
        """Forward and backward sums (labels x steps) and the step matrices between them."""
        own = np.exp(scores - scores.max(axis=1, keepdims=True)).T.astype(np.float64)
        steps = np.exp(self.moves)[:, :, None] * own[None]
        steps[:, :, first] = own[None, :, first]
        forward = running_products(steps)[0]
        after = np.ones_like(steps)
        after[..., :-1] = np.where(first[1:], 1.0, steps[..., 1:])
        backward = running_products(after[..., ::-1].swapaxes(0, 1))[..., ::-1].sum(axis=0)
        return forward, backward, steps

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each label at each step (labels x steps), given the whole sequence."""
        if not len(scores):
            return np.zeros((len(self.moves), 0))
        forward, backward, _ = self.chain(scores, first)
        both = forward * backward
        return both / both.sum(axis=0)

    def best_labels(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (Viterbi); the lower label wins a tie."""
        labels = range(self.moves.shape[0])
        moves = self.moves.tolist()
        best: list[float] = []
        back = []
        for own, starts in zip(self.scores(features).tolist(), first.tolist()):
            if starts:
                back.append([-1] * len(own))
                best = own
            else:
                came = [max(labels, key=lambda i: best[i] + moves[i][j]) for j in labels]
                best = [best[i] + moves[i][j] + own[j] for j, i in enumerate(came)]
                back.append(came)
            back[-1].append(max(labels, key=best.__getitem__))
        out = np.zeros(len(back), np.int64)
        label = -1
        for t in range(len(back) - 1, -1, -1):
            label = back[t][-1] if label < 0 else label
            out[t] = label
            label = back[t][label]
        return out


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, n_features: int,
        n_labels: int = 2, rounds: int = 40, rate: float = 0.5, ridge: float = 1e-4) -> LinearChain:
    """Maximise the likelihood of ``labels`` by gradient steps scaled per weight."""
    model = LinearChain(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    if not len(features):
        return model
    used, columns = np.unique(features, return_inverse=True)
    columns = columns.reshape(features.shape)
    truth = np.eye(n_labels)[labels]
    inner = ~first[1:]
    pairs = np.zeros((n_labels, n_labels))
    np.add.at(pairs, (labels[:-1][inner], labels[1:][inner]), 1)
    total_w = np.full((len(used), n_labels), 1e-8)
    total_m = np.full_like(pairs, 1e-8)
    for _ in range(rounds):
        forward, backward, steps = model.chain(model.scores(features), first)
        seen = forward * backward
        gap = truth - (seen / seen.sum(axis=0)).T
        slope = np.stack([
            sum(np.bincount(columns[:, s], gap[:, k], len(used)) for s in range(features.shape[1]))
            for k in range(n_labels)
        ], axis=1) - ridge * model.weights[used]
        joint = (forward[:, None, :-1] * steps[..., 1:] * backward[None, :, 1:])[..., inner]
        move = pairs - (joint / joint.sum(axis=(0, 1))).sum(axis=-1) - ridge * model.moves
        total_w += slope**2
        total_m += move**2
        model.weights[used] += rate * slope / np.sqrt(total_w)
        model.moves += rate * move / np.sqrt(total_m)
    return model
