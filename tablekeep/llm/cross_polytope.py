"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is randomly rotated and hashed to its nearest signed axis. Several hashes are concatenated into a
bucket id. The next nearest axes identify the buckets most likely to contain the vector's neighbors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np

from tablekeep.llm.vectors import normalize_rows

# Each hash selects one of 64 axes and a sign. Shorter vectors are zero-padded.
BITS_PER_HASH = 7
AXES = 2 ** (BITS_PER_HASH - 1)
# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
ROTATION_STEPS = 3
CALIBRATION_PAIRS = 4_096


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Assigns each vector to `probes` out of 2**`bits` buckets."""

    bits: int
    probes: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, bucket_size: int, min_cosine: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose the fewest bits that keep the average bucket within `bucket_size`, and the fewest probes for which
        a pair at exactly `min_cosine` collides with probability `recall`. More similar pairs collide more often.
        """
        for bits in count(
            max(BITS_PER_HASH, (num_vectors // bucket_size).bit_length())
        ):
            probes = _estimate_num_probes(bits, min_cosine, recall)
            if num_vectors * probes <= bucket_size << bits:
                return cls(bits, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distinct bucket ids for each unit-length row, most likely first."""
        codes = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1), np.float32)
        for bit_offset in range(0, self.bits, BITS_PER_HASH):
            bits = min(BITS_PER_HASH, self.bits - bit_offset)
            rotated = rotate(vectors, seed=bit_offset)[:, : 2 ** (bits - 1)]
            vertices, vertex_scores = _top_k(
                np.hstack([rotated, -rotated]), self.probes
            )
            top_indices, scores = _top_k(
                (scores[:, :, None] + vertex_scores[:, None]).reshape(len(vectors), -1),
                self.probes,
            )
            prefix_indices, vertex_indices = np.divmod(top_indices, vertices.shape[1])
            codes = np.take_along_axis(
                codes, prefix_indices, 1
            ) << bits | np.take_along_axis(vertices, vertex_indices, 1)
        return codes


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Zero-pad each row to a power-of-two length and apply the pseudo-random rotation for `seed`."""
    padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    columns = np.zeros((padded_dim, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (ROTATION_STEPS, padded_dim, 1)
    ):
        columns *= signs * padded_dim**-0.5
        for level in range(padded_dim.bit_length() - 1):
            upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns.T


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `k` largest entries in each row, in descending order."""
    indices = np.argsort(np.ascontiguousarray(-values), axis=1)[:, :k]
    return indices, np.take_along_axis(values, indices, 1)


@cache
def _estimate_num_probes(bits: int, min_cosine: float, recall: float) -> int:
    """Estimate the probe count from random pairs. Only the angle matters after a random rotation, so no data is needed."""
    anchors, noise = np.random.default_rng(0).normal(
        size=(2, CALIBRATION_PAIRS, 2 * AXES)
    )
    anchors = normalize_rows(anchors)
    orthogonal = normalize_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = min_cosine * anchors + (1 - min_cosine**2) ** 0.5 * orthogonal
    for max_probes in (2**power for power in count(2)):
        left, right = map(
            CrossPolytopeHash(bits, max_probes).buckets, (anchors, neighbors)
        )
        collided = np.zeros(CALIBRATION_PAIRS, bool)
        for probe in range(left.shape[1]):
            collided |= (
                (left[:, : probe + 1] == right[:, [probe]])
                | (right[:, : probe + 1] == left[:, [probe]])
            ).any(1)
            if collided.mean() >= recall:
                return probe + 1
