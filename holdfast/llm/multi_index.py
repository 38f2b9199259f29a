"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of the dimensions has its own codebook, and a cell is a pair of codewords. Two codebooks
of a thousand codewords give a million cells, and the distance to a cell is a sum of two terms.
"""

from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 12
_TRIALS = 4000
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of nearest cells to probe per vector."""

    codebooks: tuple[np.ndarray, ...]
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        return cls(
            tuple(_fit_kmeans(half, n_codewords, rng) for half in _split_halves(sample))
        )

    @property
    def size(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def widened(self) -> "MultiIndex":
        return replace(self, probes=min(self.probes + 1 + self.probes // 4, self.size))

    def calibrated(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> "MultiIndex":
        """Return an index with enough probes to reach ``recall`` on pairs at exactly ``cosine``."""
        if sample.shape[1] == 1:
            return self
        vectors = sample[rng.integers(len(sample), size=_TRIALS)]
        noise = rng.normal(size=vectors.shape)
        noise = normalised(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * vectors + np.sqrt(1 - cosine**2) * noise
        index = self
        while (
            is_candidate_pair(index.cells(vectors), index.cells(neighbours)).mean()
            < recall
        ):
            index = index.widened()
        return index

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cells to probe, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, each codeword of the first has been paired with a
        prefix of the second. ``depth`` holds the prefix lengths and ``frontier`` the cost of the
        next cell after each prefix. Each probe is vectorized over all input vectors.
        """
        (first_ids, first_costs), (second_ids, second_costs) = (
            _nearest_codewords(half, codebook, self.probes)
            for half, codebook in zip(
                _split_halves(vectors), self.codebooks, strict=True
            )
        )
        second_costs = np.pad(second_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        rows = np.arange(len(vectors))
        depth = np.zeros_like(first_ids)
        frontier = first_costs + second_costs[:, :1]
        cells = np.empty((len(vectors), self.probes), np.int32)
        for probe in range(self.probes):
            i = frontier.argmin(axis=1)
            j = depth[rows, i]
            cells[:, probe] = (
                first_ids[rows, i] * len(self.codebooks[1]) + second_ids[rows, j]
            )
            depth[rows, i] = j + 1
            frontier[rows, i] = first_costs[rows, i] + second_costs[rows, j + 1]
        return cells


def is_candidate_pair(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """Flag pairs where the vector with the lower nearest cell id probes the other's nearest."""
    nearest_a = cells_a[:, :1]
    nearest_b = cells_b[:, :1]
    return np.where(
        nearest_a <= nearest_b, cells_a == nearest_b, cells_b == nearest_a
    ).any(axis=1)


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _codeword_costs(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _nearest_codewords(
    points: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    costs = _codeword_costs(points, codebook)
    order = np.argsort(costs, axis=1)[:, :k]
    return order, np.take_along_axis(costs, order, axis=1)


def _fit_kmeans(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.permutation(len(points))[:n_codewords]]
    blocks = np.array_split(points, 1 + len(points) // _BLOCK_ROWS)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_codeword_costs(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))[:, None]
        np.add.at(sums, nearest, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
