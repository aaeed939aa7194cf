"""Cross-polytope hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance"): randomly rotate a vector and hash it to the nearest signed axis."""

import math
from dataclasses import dataclass

import numpy as np

# Three rounds of random sign flips, each followed by a Hadamard transform, approximate a random rotation.
_ROUNDS = 3
_MIN_DIMENSION = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n); n must be a power of two."""
    width, stride = len(columns), 1
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(width, -1) / math.sqrt(width)


@dataclass(frozen=True)
class HashTables:
    """Independent LSH tables whose bucket ids combine several hashes. Hash ``h`` selects among ``axes[h]`` axes."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def drawn(
        cls, dimensions: int, num_tables: int, bits: int, seed: int
    ) -> "HashTables":
        """Create random tables of ``2 ** bits`` buckets. The last hash uses fewer axes to match that count exactly."""
        width = max(_MIN_DIMENSION, 1 << (dimensions - 1).bit_length())
        full_hashes, remaining_bits = divmod(bits, width.bit_length())
        axes = (width,) * full_hashes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = (num_tables, len(axes), _ROUNDS, width, 1)
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def width(self) -> int:
        return self.signs.shape[3]

    @property
    def buckets(self) -> int:
        return math.prod(2 * axes for axes in self.axes)

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return, per unit vector and table, the ``probes`` buckets most likely to contain the vector's neighbours.

        The vector's own bucket comes first, and bucket ids are unique across tables. Buckets are ranked by the sum of
        the vector's rotated coordinates along their axes, so pruning to the top ``probes`` after each hash is exact.
        """
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        buckets_by_table = []
        for table, rotations in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for rounds, axes in zip(rotations, self.axes):
                rotated = padded
                for signs in rounds:
                    rotated = hadamard_transform(rotated * signs)
                vertices, coords = _top_k(
                    np.concatenate([rotated[:axes], -rotated[:axes]]).T, probes
                )
                indices, scores = _top_k(
                    (scores[:, :, None] + coords[:, None, :]).reshape(len(vectors), -1),
                    probes,
                )
                prefix, vertex = np.divmod(indices, vertices.shape[1])
                buckets = np.take_along_axis(
                    buckets, prefix, 1
                ) * 2 * axes + np.take_along_axis(vertices, vertex, 1)
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` highest scores in each row, in descending order."""
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(scores, indices, 1)
