"""A linear-chain conditional random field with two labels, trained in numpy.

Label 1 is what is sought.  A word's own evidence for it is the sum of the
weights of its features: the word itself and its first three to seven letters.
Texts are cut into rows of a matrix, so each step of the forward and backward
passes handles all rows at once; what a row tells its neighbours in the same
text is worked out before, so the cuts change nothing.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

LENGTH = 64
FEATURES = 1 << 18
PREFIXES = range(3, 8)


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    return [crc32(f.encode()) % FEATURES for f in ("=" + word, *(word[:k] for k in PREFIXES if len(word) >= k))]


def in_rows(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts end to end into rows of ``LENGTH``, each text from a new row.

    Returns the padded matrix and the flat positions of the values in it.
    """
    rows = -(-sizes // LENGTH)
    shift = (np.cumsum(rows) - rows) * LENGTH - (np.cumsum(sizes) - sizes)
    at = np.arange(len(values)) + np.repeat(shift, sizes)
    matrix = np.zeros((int(rows.sum()), LENGTH), values.dtype)
    matrix.ravel()[at] = values
    return matrix, at


def continuing(sizes: np.ndarray) -> np.ndarray:
    """Whether each row of ``in_rows`` continues the text of the row before."""
    rows = -(-sizes // LENGTH)
    follows = np.ones(int(rows.sum()), bool)
    follows[(np.cumsum(rows) - rows)[rows > 0]] = False
    return follows


class Chain:
    """Transition weights between neighbouring labels, and inference with them."""

    def __init__(self):
        self.moves = np.zeros((2, 2))

    def _messages(self, own: np.ndarray, real: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each row hears from the rows before and after it in its text."""
        step, n = np.exp(self.moves), len(own)
        start, end = np.ones((n, 2)), np.ones((n, 2))
        shared = np.flatnonzero(follows | np.r_[follows[1:], False])
        if not len(shared):
            return start, end
        # Weight of all paths through a row, by first and last label.
        paths = own[shared, 0, :, None] * np.eye(2)
        for t in range(1, own.shape[1]):
            further = (paths.reshape(-1, 2) @ step).reshape(-1, 2, 2) * own[shared, t, None, :]
            paths = np.where(real[shared, t, None, None], further, paths)
            if t % 8 == 0:
                paths /= paths.sum((1, 2), keepdims=True)
        through = np.empty((n, 2, 2))
        through[shared] = paths / paths.sum((1, 2), keepdims=True)
        place = np.arange(n) - np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
        waves = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])[1:]
        for rows in waves:
            heard = np.einsum("ra,rab->rb", start[rows - 1], through[rows - 1]) @ step
            start[rows] = heard / heard.sum(1, keepdims=True)
        for rows in reversed(waves):
            heard = np.einsum("rab,rb->ra", through[rows], end[rows]) @ step.T
            end[rows - 1] = heard / heard.sum(1, keepdims=True)
        return start, end

    def marginals(self, evidence: np.ndarray, real: np.ndarray, follows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 at each position, and expected counts of label pairs.

        ``evidence`` is the log weight of label 1 over label 0; ``real`` tells
        words from the padding after them, and ``follows`` rows that continue the
        text of the row before from those that start one (all, if left out).
        """
        step = np.exp(self.moves)
        own = np.stack([np.ones_like(evidence), np.exp(np.clip(evidence, -30, 30))], -1)
        follows = np.zeros(len(own), bool) if follows is None else follows
        start, end = self._messages(own, real, follows)
        forward = np.empty_like(own)
        backward = np.ones_like(own)
        backward[:, -1] = end
        for t in range(evidence.shape[1]):
            now = own[:, t] * (forward[:, t - 1] @ step if t else start)
            forward[:, t] = now / now.sum(1, keepdims=True)
        for t in range(evidence.shape[1] - 2, -1, -1):
            later = (own[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] = np.where(real[:, t + 1, None], later / later.sum(1, keepdims=True), 1.0)
        both = forward * backward
        pairs = forward[:, :-1, :, None] * step * (own * backward)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        later = np.flatnonzero(follows)
        across = forward[later - 1, -1, :, None] * step * (own * backward)[later, 0, None, :]
        across /= across.sum((1, 2), keepdims=True)
        return both[..., 1] / both.sum(-1), pairs[real[:, 1:]].sum(0) + across.sum(0)


def train(words: list[str], ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, rounds: int = 80, decay: float = 1e-6) -> tuple[np.ndarray, Chain]:
    """Feature weights and chain fitted to labelled words by gradient ascent with adaptive steps.

    ``ids`` index ``words`` and lie end to end, ``sizes`` long each.
    """
    listed = [features(w) for w in words]
    feature = np.array([f for fs in listed for f in fs], int)
    owner = np.repeat(np.arange(len(words)), [len(fs) for fs in listed])
    rows, at = in_rows(ids + 1, sizes)
    real = rows > 0
    truth = np.zeros(rows.shape)
    truth.ravel()[at] = labels
    follows, text = continuing(sizes), np.repeat(np.arange(len(sizes)), sizes)
    inside = text[1:] == text[:-1]
    seen = np.array([[((labels[:-1] == a) & (labels[1:] == b) & inside).sum() for b in (0, 1)] for a in (0, 1)])
    chain, bias, n = Chain(), -3.0, len(ids)
    weights = np.zeros(FEATURES + 1)
    weights[-1] = bias
    first, second = np.zeros(FEATURES + 5), np.zeros(FEATURES + 5)
    for k in range(1, rounds + 1):
        of_word = np.bincount(owner, weights[feature], len(words)) + weights[-1]
        evidence = np.where(real, of_word[rows - 1], 0.0)
        found, pairs = chain.marginals(evidence, real, follows)
        miss = (truth - found)[real]
        by_word = np.bincount(rows[real] - 1, miss, len(words))
        slope = np.concatenate([np.bincount(feature, by_word[owner], FEATURES), [miss.sum()], (seen - pairs).ravel()]) / n
        slope -= decay * np.concatenate([weights, chain.moves.ravel()])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.15 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-9)
        weights += move[:-4]
        chain.moves += move[-4:].reshape(2, 2)
    return weights, chain
