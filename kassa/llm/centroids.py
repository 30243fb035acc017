"""Balanced centroids of unit vectors and a small-world graph to search them."""

from __future__ import annotations

import numpy as np


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Spherical k-means in which a crowded cluster turns vectors away to its neighbours."""
    draw = np.random.default_rng(seed)
    centers = sample[draw.choice(len(sample), count, replace=False)]
    size, fair = np.zeros(count), len(sample) / count
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centers.T - 0.1 * np.minimum(size / fair, 5)).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        size = 0.5 * size + 0.5 * np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centers)
    return centers


class CentroidGraph:
    """Every centroid is linked to its nearest ones and to a few far ones."""

    def __init__(self, centers: np.ndarray, near: int = 16, far: int = 4, seed: int = 4):
        self.centers, n = centers, len(centers)
        alike = centers @ centers.T
        np.fill_diagonal(alike, -2)
        far_links = np.random.default_rng(seed).integers(0, n, (n, far))
        self.links = np.concatenate([np.argsort(-alike, 1)[:, :near], far_links], 1)

    def ranked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All centroids for each unit vector, nearest first, and their distances."""
        alike = vectors @ self.centers.T
        found = np.argsort(-alike, 1, kind="stable")
        return found, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(alike, found, 1)))

    def search(self, vectors: np.ndarray, width: int, reach: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each unit vector, and their distances.

        Best-first search for all vectors at once: each follows the links of the
        nearest centroid that it has not followed yet, until its list has none
        within ``reach`` times the distance of the nearest.
        """
        rows, n = np.arange(len(vectors)), len(self.centers)
        width = min(width, n)
        seen = np.zeros((len(vectors), n), bool)
        followed = np.zeros((len(vectors), n), bool)
        start = np.unique(np.linspace(0, n - 1, max(width, 8)).astype(int))
        found = np.tile(start, (len(vectors), 1))
        alike = vectors @ self.centers[start].T
        seen[:, start] = True
        while True:
            best = np.argsort(-alike, 1, kind="stable")[:, :width]
            found, alike = np.take_along_axis(found, best, 1), np.take_along_axis(alike, best, 1)
            distance = np.sqrt(np.maximum(0, 2 - 2 * alike))
            fresh = ~np.take_along_axis(followed, found, 1) & (alike > -3) & (distance <= reach * distance[:, :1] + 1e-9)
            active = fresh.any(1)
            if not active.any():
                return found, np.where(alike > -3, distance, np.inf)
            at = found[rows, fresh.argmax(1)]
            followed[rows[active], at[active]] = True
            near = self.links[at]
            near_alike = np.einsum("rld,rd->rl", self.centers[near], vectors)
            repeated = np.take_along_axis(seen, near, 1) | ~active[:, None]
            order = np.sort(near, 1)
            if (order[:, 1:] == order[:, :-1]).any():
                repeated |= np.array([[x in row[:i] for i, x in enumerate(row)] for row in near.tolist()])
            np.put_along_axis(seen, near, True, 1)
            found = np.concatenate([found, near], 1)
            alike = np.concatenate([alike, np.where(repeated, -4, near_alike)], 1)
