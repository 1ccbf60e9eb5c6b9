"""Cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A vector is rotated by rounds of random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. The next-nearest axes give the additional buckets for multi-probe lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ROTATION_ROUNDS = 3

# Approximate number of probes, and of vector components, computed per block.
BLOCK_VALUES = 1 << 19


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for all LSH tables. Buckets are numbered consecutively across tables."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, bits: int, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Sample hash functions with ``2**bits`` buckets each. The last polytope may use fewer axes."""
        width = 1 << max(dimensions - 1, 1).bit_length()
        full_polytopes, remaining_bits = divmod(bits, width.bit_length())
        axes = (width,) * full_polytopes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = tables, len(axes), ROTATION_ROUNDS, width, 1
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def tables(self) -> int:
        return len(self.signs)

    @property
    def width(self) -> int:
        return self.signs.shape[3]

    @property
    def buckets(self) -> int:
        """The number of buckets in one table."""
        return int(np.prod([2 * num_axes for num_axes in self.axes]))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, the vector's own bucket first."""
        scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        columns = np.ascontiguousarray(scaled.T)
        return np.stack(
            [self._probe(columns, table, num_probes) for table in range(self.tables)], 1
        )

    def probes_in_blocks(
        self, vectors: pa.Array, num_probes: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and :meth:`probes` result for each bounded-size block of rows."""
        block_size = max(BLOCK_VALUES // (self.tables * max(num_probes, self.width)), 1)
        for start in range(0, len(vectors), block_size):
            rows = slice(start, start + block_size)
            yield rows, self.probes(
                to_padded_matrix(vectors[rows], self.width), num_probes
            )

    def _probe(self, columns: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        num_vectors = columns.shape[1]
        codes = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for signs, num_axes in zip(self.signs[table], self.axes):
            rotated = columns
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            vertices = _top_k_indices(projections, num_probes)
            # Prune pairs: the i-th best prefix with the j-th best vertex ranks below i * j - 1 others.
            ranks = np.outer(
                np.arange(codes.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(ranks <= num_probes)
            scores = (
                scores[:, prefix_idx]
                + np.take_along_axis(projections, vertices, 1)[:, vertex_idx]
            )
            codes = codes[:, prefix_idx] * 2 * num_axes + vertices[:, vertex_idx]
            top_idx = _top_k_indices(scores, num_probes)
            scores = np.take_along_axis(scores, top_idx, 1)
            codes = np.take_along_axis(codes, top_idx, 1)
        return codes


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    width, stride = len(columns), 1
    columns = columns * width**-0.5
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return columns


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix
