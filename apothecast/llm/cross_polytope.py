"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector goes through three rounds of random sign flips and a fast Hadamard transform, which approximate a random
rotation in ``O(d log d)``, and is hashed to the nearest signed axis. A bucket key concatenates as many of these hashes
as the table size requires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATIONS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Return the orthonormal Hadamard transform of each column. The column length must be a power of two."""
    length, num_columns = matrix.shape
    result = np.ascontiguousarray(matrix * length**-0.5)
    stride = 1
    while stride < length:
        low, high = result.reshape(-1, 2, stride * num_columns).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
        stride *= 2
    return result


@dataclass(frozen=True)
class HashTables:
    """A set of LSH tables, each with at least ``2 ** min_bits`` buckets and at least one full cross-polytope hash.

    Bucket ids are unique across all tables.
    """

    dimensions: int
    tables: int
    min_bits: int = 0
    seed: int = 0

    @property
    def buckets(self) -> int:
        """Number of buckets per table."""
        return max(2**self.min_bits, 2 * self._padded)

    def assign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each table."""
        keys = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table in range(self.tables):
            for cosines in self._closeness(unit_vectors, table):
                keys[:, table] = keys[:, table] * cosines.shape[1] + cosines.argmax(
                    axis=1
                )
        return keys

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets per table most likely to contain each vector's neighbours, best first.

        The cost of probing an alternative axis is the squared difference between its cosine and that of the nearest
        axis. Costs are summed over a table's hashes.
        """
        probes_per_table = []
        for table in range(self.tables):
            keys = np.full((len(unit_vectors), 1), table)
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            for cosines in self._closeness(unit_vectors, table):
                axes = np.argsort(-cosines, axis=1, kind="stable")[:, :num_probes]
                top_cosines = np.take_along_axis(cosines, axes, axis=1)
                # Prune: the i-th cheapest prefix with the j-th cheapest axis ranks behind i * j - 1 other combinations.
                i, j = np.nonzero(
                    np.outer(np.arange(keys.shape[1]) + 1, np.arange(axes.shape[1]) + 1)
                    <= num_probes
                )
                keys = keys[:, i] * cosines.shape[1] + axes[:, j]
                costs = costs[:, i] + (top_cosines[:, :1] - top_cosines[:, j]) ** 2
                best_indices = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
                keys = np.take_along_axis(keys, best_indices, axis=1)
                costs = np.take_along_axis(costs, best_indices, axis=1)
            probes_per_table.append(keys)
        return np.stack(probes_per_table, axis=1)

    @property
    def _padded(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosines between the rotated vectors and each hash's signed axes. The last hash may have fewer axes."""
        rng = np.random.default_rng([self.seed, table])
        remaining_buckets = self.buckets
        while remaining_buckets > 1:
            rotated = np.zeros((self._padded, len(unit_vectors)), np.float32)
            rotated[: self.dimensions] = unit_vectors.T
            for signs in rng.choice(np.float32([-1, 1]), (_ROTATIONS, self._padded, 1)):
                rotated = hadamard(rotated * signs)
            projections = rotated[: remaining_buckets // 2].T
            yield np.hstack([projections, -projections])
            remaining_buckets //= 2 * projections.shape[1]
