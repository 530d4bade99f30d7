"""Balanced binary codes via iterative quantisation (Gong and Lazebnik, 2011), split for multi-index hashing."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from pictopic.llm.arrays import pack_bits, unpack_bits
from pictopic.llm.vectors import random_rotation, l2_normalise

_MAX_COMPONENTS = 64
_N_CALIBRATION_PAIRS = 8192


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, n_iterations: int = 30
) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points.

    Starting from a random rotation, alternate between binarising and solving the orthogonal Procrustes problem.
    """
    rotation = random_rotation(rng, points.shape[1], points.shape[1])
    for _ in range(n_iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes made of ``width``-bit substrings, each the key of one hash table.

    Two vectors are a candidate pair if they share a substring and their Hamming distance is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    width: int
    radius: int = 0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        max_width: int,
        recall: float,
        seed: int,
    ) -> BinaryEncoder:
        """Fit an encoder that retrieves at least ``recall`` of the pairs with cosine similarity equal to ``threshold``.

        The code length is what random-hyperplane LSH would need, which may require several learned rotations
        of the principal components. Width and radius are then calibrated on synthetic pairs.
        """
        rng = np.random.default_rng(seed)
        points = l2_normalise(sample)
        centre = points.mean(axis=0)
        centred = points - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_MAX_COMPONENTS:
        ]
        collision_prob = min((1 - math.acos(threshold) / math.pi) ** max_width, recall)
        n_bits = max_width * math.ceil(
            math.log(1 - recall) / math.log(1 - collision_prob)
        )
        rotations = [
            learn_rotation(centred @ components, rng)
            for _ in range(math.ceil(n_bits / components.shape[1]))
        ]
        anchors, neighbours = _make_calibration_pairs(points, threshold, rng)
        for width in range(max_width, 0, -1):
            encoder = cls(centre, components @ np.hstack(rotations), width)
            differing_bits = encoder.substrings(anchors) ^ encoder.substrings(
                neighbours
            )
            if (differing_bits == 0).any(axis=1).mean() >= recall:
                break
        distances = np.bitwise_count(differing_bits).sum(axis=1)
        return replace(encoder, radius=int(distances.max() + distances.std()))

    @property
    def n_tables(self) -> int:
        """Number of hash tables, one per substring of a code."""
        return self.projection.shape[1] // self.width

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return pack_bits(
            (l2_normalise(vectors) - self.centre)
            @ self.projection[:, : self.n_tables * self.width]
            > 0
        )

    def cut(self, codes: np.ndarray) -> np.ndarray:
        """Split each packed code into integer substrings, one per hash table."""
        bits = unpack_bits(codes)[:, : self.n_tables * self.width].reshape(
            len(codes), self.n_tables, self.width
        )
        return bits @ (1 << np.arange(self.width, dtype=np.int32))

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of integer substrings, one per hash table."""
        return self.cut(self.codes(vectors))


def _make_calibration_pairs(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with the given cosine similarity by rotating sampled points towards other sampled points."""
    anchors, targets = points[rng.integers(len(points), size=(2, _N_CALIBRATION_PAIRS))]
    targets = targets + 1e-3 * l2_normalise(rng.standard_normal(targets.shape))
    orthogonal = l2_normalise(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
