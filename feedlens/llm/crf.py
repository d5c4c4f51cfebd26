"""A linear-chain conditional random field over sparse features, trained and decoded in numpy.

All sequences of a call are padded to one length and handled together, position by position.
"""

from __future__ import annotations

import numpy as np


def _padded(sequences: list[np.ndarray], fill: float) -> np.ndarray:
    """(sequence, position, label), with rows of ``fill`` behind the end of shorter sequences."""
    out = np.full((len(sequences), max(map(len, sequences)), sequences[0].shape[1]), fill)
    for k, s in enumerate(sequences):
        out[k, : len(s)] = s
    return out


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class ChainField:
    """Feature and transition weights; label 0 is "outside" and stands before and after each chain."""

    def __init__(self, n_labels: int):
        self.n_labels = n_labels
        self.index: dict[str, int] = {}
        self.weights = np.zeros((0, n_labels))
        self.moves = np.zeros((n_labels, n_labels))

    def scores(self, tokens: list[list[str]]) -> np.ndarray:
        """(token, label) sums of the weights of known features."""
        return np.array([self.weights[[self.index[f] for f in features if f in self.index]].sum(0)
                         for features in tokens]).reshape(-1, self.n_labels)

    def fit(self, chains: list[list[list[str]]], labels: list[list[int]], steps: int = 200,
            rate: float = 0.1, penalty: float = 0.01) -> ChainField:
        """Maximize the penalized conditional likelihood by gradient steps with running scales."""
        self.index = {f: k for k, f in enumerate(sorted({f for c in chains for t in c for f in t}))}
        longest, count = max(map(len, chains)), len(chains)
        active = np.zeros((count, longest, len(self.index)), np.float32)
        truth = np.zeros((count, longest, self.n_labels))
        real = np.zeros((count, longest, 1))
        for k, (chain, own) in enumerate(zip(chains, labels)):
            for t, features in enumerate(chain):
                active[k, t, [self.index[f] for f in features]] = 1
                truth[k, t, own[t]] = real[k, t] = 1
        truth[..., 0] += 1 - real[..., 0]  # padding is outside
        self.weights = np.zeros((len(self.index), self.n_labels))
        gathered = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            emit = active @ self.weights
            emit[..., 1:] -= 1e3 * (1 - real)
            ahead, behind = np.empty_like(emit), np.zeros_like(emit)
            ahead[:, 0] = emit[:, 0] + self.moves[0]
            for t in range(1, longest):
                ahead[:, t] = emit[:, t] + _logsumexp(ahead[:, t - 1, :, None] + self.moves, 1)
            for t in range(longest - 2, -1, -1):
                behind[:, t] = _logsumexp(self.moves + (emit[:, t + 1] + behind[:, t + 1])[:, None], 2)
            total = _logsumexp(ahead[:, -1], 1)[:, None, None]
            chance = np.exp(ahead + behind - total)
            pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (emit + behind)[:, 1:, None] - total[..., None])
            moves = (truth[:, :-1, :, None] * truth[:, 1:, None] - pairs).sum((0, 1))
            moves[0] += (truth[:, 0] - chance[:, 0]).sum(0)
            features = np.einsum("ktf,ktl->fl", active, (truth - chance) * real, optimize=True)
            for value, gradient, seen in zip((self.weights, self.moves), (features, moves), gathered):
                gradient = gradient - penalty * count * value / 10
                seen += gradient**2
                value += rate * 5 * gradient / (np.sqrt(seen) + 1e-8)
        return self

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence of each chain of (position, label) scores, by Viterbi."""
        if not chains:
            return []
        emit = _padded(chains, -1e6)
        emit[..., 0] = np.where(emit[..., 0] <= -1e6, 0, emit[..., 0])
        best, came = emit[:, 0] + self.moves[0], []
        for t in range(1, emit.shape[1]):
            ways = best[:, :, None] + self.moves
            came.append(ways.argmax(1))
            best = emit[:, t] + ways.max(1)
        path = [(best + self.moves[:, 0]).argmax(1)]
        for back in reversed(came):
            path.append(np.take_along_axis(back, path[-1][:, None], 1)[:, 0])
        paths = np.stack(path[::-1], 1)
        return [p[: len(c)] for p, c in zip(paths, chains)]
