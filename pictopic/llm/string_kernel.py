"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

A word's features are its subsequences of ``ORDER`` letters that skip at most ``MAX_GAPS`` letters, weighted by
``DECAY`` per skipped letter. A word with inserted letters therefore keeps its features, at a lower weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictopic.llm.arrays import (
    chain,
    segment_sums,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_to_slots,
)
from pictopic.llm.words import to_code_points

ORDER = 4
MAX_GAPS = 3
DECAY = 0.9
# Longer words are split into windows of this length with 50% overlap, so that nothing is truncated.
WINDOW_LETTERS = 16

_BOUNDARY = ord(" ")
_SLOT_BITS = 18
_SPELLINGS_PER_CHUNK = 128


def encode_spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as zero-padded rows of lowercase letters between boundary markers, with each word's row offsets.

    Digits, punctuation and invisible characters are stripped, so they cannot obfuscate a word. A word
    without letters produces no row.
    """
    letters, offsets = to_code_points(
        pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")
    )
    stride = WINDOW_LETTERS // 2
    lengths = np.diff(offsets)
    n_windows = np.maximum((lengths - 1) // stride, lengths > 0)
    word_ids = offsets_to_segment_ids(lengths_to_offsets(n_windows))
    starts = offsets[word_ids] + stride * concat_ranges(0, n_windows)
    n_letters = np.minimum(offsets[word_ids + 1] - starts, WINDOW_LETTERS)
    rows = np.arange(len(word_ids))
    spellings = np.zeros((len(word_ids), WINDOW_LETTERS + 2), np.uint32)
    spellings[np.repeat(rows, n_letters), concat_ranges(1, n_letters)] = letters[
        concat_ranges(starts, n_letters)
    ]
    spellings[:, 0] = spellings[rows, n_letters + 1] = _BOUNDARY
    return spellings, lengths_to_offsets(n_windows)


def _iter_features(
    spellings: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, subsequence hashes and subsequence weights for each chunk of equal-length spellings."""
    lengths = np.count_nonzero(spellings, axis=1)
    gap_patterns = np.array(
        [(0, *rest) for rest in combinations(range(1, ORDER + MAX_GAPS), ORDER - 1)]
    )
    for length in np.unique(lengths[lengths >= ORDER]):
        positions = (np.arange(length)[:, None, None] + gap_patterns).reshape(-1, ORDER)
        positions = positions[positions[:, -1] < length].T
        weights = DECAY ** (positions[-1] - positions[0] + 1 - ORDER)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(_SPELLINGS_PER_CHUNK, len(same_length_rows), _SPELLINGS_PER_CHUNK),
        ):
            letters = spellings[rows].T.astype(np.uint64, order="C")
            yield rows, chain(*letters[positions]).T, weights


def _iter_normalised_features(
    spellings: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_iter_features``, but with one row of weights per spelling, L2-normalised so its self-similarity is 1."""
    for rows, keys, weights in _iter_features(spellings):
        order = np.argsort(keys, axis=1)
        row_ids = np.repeat(np.arange(len(rows)), len(weights))
        group_offsets = run_offsets(
            row_ids, np.take_along_axis(keys, order, axis=1).ravel()
        )
        squared_norms = np.bincount(
            row_ids[group_offsets[:-1]],
            np.square(segment_sums(weights[order].ravel(), group_offsets)),
        )
        yield rows, keys, weights / np.sqrt(squared_norms)[:, None]


class Landmarks:
    """Reference spellings to compare against. Features are stored in an inverted index, as most words share few of them."""

    def __init__(self, spellings: np.ndarray) -> None:
        self.spellings = spellings
        postings = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0))]
        for rows, keys, weights in _iter_normalised_features(spellings):
            postings.append(
                (keys.ravel(), np.repeat(rows, keys.shape[1]), weights.ravel())
            )
        keys, landmark_ids, weights = (
            np.concatenate(column) for column in zip(*postings)
        )
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._landmarks = landmark_ids[order]
        self._weights = weights[order]
        group_offsets = run_offsets(self._keys, self._landmarks)
        self._heaviest = np.zeros(1 << _SLOT_BITS, np.float32)
        np.maximum.at(
            self._heaviest,
            hash_to_slots(self._keys[group_offsets[:-1]], _SLOT_BITS),
            segment_sums(self._weights, group_offsets),
        )

    def __reduce__(self) -> tuple:
        """Pickle only the spellings; each task rebuilds the much larger inverted index."""
        return type(self), (self.spellings,)

    def upper_bounds(self, spellings: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row of ``similarities``, using one lookup per feature."""
        bounds = np.zeros(len(spellings))
        for rows, keys, weights in _iter_features(spellings):
            bounds[rows] = self._heaviest[hash_to_slots(keys, _SLOT_BITS)] @ (
                weights / np.linalg.norm(weights)
            )
        return bounds

    def similarities(self, spellings: np.ndarray) -> np.ndarray:
        """Return the normalised kernel matrix, in [0, 1], with one row per spelling and one column per landmark."""
        n_landmarks = len(self.spellings)
        matrix = np.zeros((len(spellings), n_landmarks), np.float32)
        for rows, keys, weights in _iter_normalised_features(spellings):
            starts = self._keys.searchsorted(keys.ravel())
            lengths = self._keys.searchsorted(keys.ravel(), "right") - starts
            posting_idx = concat_ranges(starts, lengths)
            row_offsets = np.repeat(
                np.arange(len(rows)) * n_landmarks,
                lengths.reshape(keys.shape).sum(axis=1),
            )
            products = np.repeat(weights.ravel(), lengths) * self._weights[posting_idx]
            sums = np.bincount(
                row_offsets + self._landmarks[posting_idx],
                products,
                len(rows) * n_landmarks,
            )
            matrix[rows] = sums.reshape(len(rows), n_landmarks)
        return matrix
