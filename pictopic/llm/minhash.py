"""Shingle sets of texts and their b-bit MinHash signatures (Li and König, 2010), computed inside tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pictopic.llm.arrays import (
    chain,
    lengths_to_offsets,
    pack_bits,
    concat_ranges,
    mix64,
)
from pictopic.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """When two texts are near duplicates, and how such pairs are sought.

    A text's set holds its distinct runs of ``shingle_words`` words, each as a 64-bit hash. A text with
    fewer words has one shingle, and one without words has none. With the default bands, a pair at
    the threshold of 0.8 shares no band 5 times in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    rows_per_band: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.rows_per_band, self.bits) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes must be positive."
            )

    @property
    def n_minima(self) -> int:
        """How many hash functions there are."""
        return self.n_bands * self.rows_per_band

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.n_minima, np.uint32
            )
            | 1
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted set of each text, laid end to end, and the sets' offsets."""
        words = Words.of(texts)
        overhang = self.shingle_words - 1
        n_words = np.diff(words.offsets)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], overhang), 0)
        windows = chain(
            *(
                padded[shift : len(padded) - overhang + shift]
                for shift in range(self.shingle_words)
            )
        )
        n_windows = np.maximum(n_words - overhang, n_words > 0)
        values = windows[
            concat_ranges(
                words.offsets[:-1] + overhang * np.arange(len(texts)), n_windows
            )
        ]
        offsets = lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_new = values != np.roll(values, 1)
        is_new[offsets[:-1][n_windows > 0]] = True
        kept = np.flatnonzero(is_new)
        return values[kept], np.searchsorted(kept, offsets)

    def minima(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each set's minimum under each hash function. Multiplying by an odd number permutes odd 32-bit values."""
        odd = values.astype(np.uint32) | 1
        filled = np.diff(offsets) > 0
        starts = offsets[:-1][filled]
        permuted = np.empty_like(odd)
        least = [
            np.minimum.reduceat(np.multiply(odd, factor, out=permuted), starts)
            for factor in self._multipliers
        ]
        minima = np.zeros((len(filled), self.n_minima), np.uint64)
        minima[filled] = np.transpose(least)
        # A product's low bits hardly depend on the hash function, so they are mixed with the others.
        return mix64(minima)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """One key for each band, from the band's number and its whole minima."""
        bands = minima.reshape(len(minima), self.n_bands, self.rows_per_band)
        return chain(
            np.arange(self.n_bands, dtype=np.uint64), *np.moveaxis(bands, 2, 0)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of the minima in 64-bit words: first all lowest bits, then the next."""
        return np.hstack(
            [pack_bits(((minima >> bit) & 1).astype(bool)) for bit in range(self.bits)]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The Jaccard similarity of pairs of signatures, corrected for low bits that agree by chance."""
        planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, left.shape[1] // self.bits)
        )
        n_different = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return 1 - n_different / self.n_minima / (1 - 0.5**self.bits)

    def promising(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each estimate is less than five standard deviations below the threshold."""
        told_apart = 1 - 0.5**self.bits
        different = (1 - self.threshold) * told_apart
        deviation = math.sqrt(different * (1 - different) / self.n_minima) / told_apart
        return self.estimate(left, right) >= self.threshold - 5 * deviation

    def suffices(self, n_common, n_left, n_right):
        """Whether an intersection of this size links sets of those sizes. Exact for numbers, arrays and columns."""
        return (
            n_common * self._ratio.denominator
            >= (n_left + n_right - n_common) * self._ratio.numerator
        )

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Whether two full sets, neither of them empty, reach the threshold."""
        n_common = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self.suffices(n_common, len(left), len(right))
