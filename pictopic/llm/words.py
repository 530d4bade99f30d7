"""Vectorized word splitting and hashing that operates directly on Arrow buffers.

A word is a run of characters other than space and U+0009 to U+000D. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictopic.llm.arrays import (
    GOLDEN_GAMMA,
    segment_sums,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed per chunk, sized so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets: the zero-copy inverse of ``to_utf8_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and their offsets."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def decode_utf8(values: pa.Array) -> pa.StringArray:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], max_bytes)
    )


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` chunk by chunk and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in text_chunk_slices(texts, max_bytes)]
        or [func(texts)]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> Words:
        """Split texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        content, text_offsets = to_utf8_bytes(texts)
        # Insert a space before each text as a separator, and pad the end so that 8-byte reads stay in bounds.
        content = np.insert(
            content,
            np.concatenate([text_offsets, np.repeat(text_offsets[-1], 8)]),
            ord(" "),
        )
        if lower:
            content += (content - ord("A") < 26).view(np.uint8) * np.uint8(32)
        is_whitespace = (content == ord(" ")) | (content - ord("\t") < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = boundaries[::2] + 1
        return cls(
            content,
            starts,
            boundaries[1::2] + 1,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_tail_blocks),
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return decode_utf8(
            from_bytes(
                self.content[concat_ranges(self.starts[indices], lengths)],
                lengths_to_offsets(lengths),
            )
        )
