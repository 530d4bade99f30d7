"""Executor-side NumPy helpers: hashing, ragged arrays and a fixed-size cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine arrays of 64-bit values element-wise into order-sensitive hashes."""
    for values in others:
        hashes = hashes * GOLDEN_GAMMA + values
    return mix64(hashes)


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slots in a table of ``2 ** bits`` entries."""
    return ((hashes * GOLDEN_GAMMA) >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis; an empty segment sums to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(values, np.float64))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array. uint64 values are reinterpreted as Spark's signed longs."""
    values = matrix.ravel()
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into zero-padded 64-bit words, least significant bit first."""
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack the output of ``pack_bits``, including its padding."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=1, bitorder="little"
    )


class HashIndex:
    """Index over sorted signed 64-bit hashes. They are uniformly distributed, so lookups bucket them by their top bits."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._bits = len(sorted_hashes).bit_length() + 1
        self._listed = np.append(sorted_hashes, np.iinfo(np.int64).max)
        self._firsts = lengths_to_offsets(
            np.bincount(self._top_bits(sorted_hashes), minlength=1 << self._bits)
        ).astype(np.uint32)

    def places(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        """Return the index of each hash, or ``missing`` if absent. Falls back to binary search after two probes."""
        indices = self._firsts.take(self._top_bits(hashes)).astype(np.int64)
        indices += self._listed.take(indices) < hashes
        probed_hashes = self._listed.take(indices)
        unresolved = np.flatnonzero(probed_hashes < hashes)
        indices[unresolved] = self._listed.searchsorted(hashes[unresolved])
        probed_hashes[unresolved] = self._listed[indices[unresolved]]
        return np.where(
            (probed_hashes == hashes) & (indices < len(self._listed) - 1),
            indices,
            missing,
        )

    def _top_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits) + (1 << self._bits - 1)


class MemoCache:
    """Fixed-size, direct-mapped cache for a pure function of 64-bit keys; a collision evicts the older key."""

    def __init__(self, bits: int, dtype: np.typing.DTypeLike) -> None:
        self._bits = bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._keys[0] = (
            1  # Key 0 maps to slot 0, so a zero-initialised slot would be a false cache hit.
        )
        self._values = np.zeros(1 << bits, dtype)

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key. ``compute`` receives one index into ``keys`` per distinct uncached key."""
        keys = keys.view(np.uint64)
        slots = hash_to_slots(keys, self._bits)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            values[misses] = compute(unique_misses)[inverse]
            self._keys[slots[unique_misses]] = keys[unique_misses]
            inserted = unique_misses[
                self._keys[slots[unique_misses]] == keys[unique_misses]
            ]
            self._values[slots[inserted]] = values[inserted]
        return values
