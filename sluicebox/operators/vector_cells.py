"""Inverted file (IVF) index: partitions the vector space so a search can skip cells far from the query."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np

_MAX_BLOCK_ELEMENTS = 2**21


@dataclass(frozen=True)
class IvfIndex:
    """Cell centroids and the number of cells to probe per query, keyed by vector dimension.

    A dimension without centroids has a single cell, so ``IvfIndex()`` gives exact search within each dimension.
    """

    centres: Mapping[int, np.ndarray] = field(default_factory=dict)
    probes: Mapping[int, int] = field(default_factory=dict)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID assigned to each unit vector, as a single-column matrix."""
        return self._nearest(vectors, 1)

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Return the cell IDs to probe for each unit query vector, one row per query."""
        return self._nearest(queries, self.probes.get(queries.shape[1], 1))

    def _nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        dim = vectors.shape[1]
        if dim not in self.centres:
            return np.full((len(vectors), 1), dim << 32)
        blocks = iter_similarity_blocks(vectors, self.centres[dim])
        return np.vstack(
            [
                np.argpartition(-block, k - 1, axis=1)[:, :k] + (dim << 32)
                for block in blocks
            ]
        )


def iter_similarity_blocks(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the dot products of all vectors with all centroids, in row blocks of bounded size."""
    block_size = max(_MAX_BLOCK_ELEMENTS // len(centroids), 1)
    return (
        vectors[start : start + block_size] @ centroids.T
        for start in range(0, len(vectors), block_size)
    )
