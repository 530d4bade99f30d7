"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Text is normalised and then composed with the lexicon of pieces to build a lattice. Characters
without a piece get byte-fallback arcs. The encoding is the shortest path in the tropical semiring,
where weights are summed along a path and the minimum is taken. In a unigram model, an arc's weight is
its piece's negated score; in a byte-pair encoding (BPE) model it is 1, or infinity if ``BpeAcceptor``
rejects the arc. In both cases the token ids match those the model was trained with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import (
    MemoCache,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from pictopic.llm.frames import unique_column_name
from pictopic.llm.transducers import Lexicon, BpeAcceptor, Normaliser
from pictopic.llm.words import (
    decode_utf8,
    from_bytes,
    map_text_chunks,
    to_utf8_bytes,
    text_chunk_slices,
)

_TEXT_CHUNK_BYTES = 3 << 20
_LATTICE_CHUNK_BYTES = 1 << 16
_IDS_PER_CHUNK = 1 << 19
_CACHE_BITS = 20


@dataclass(frozen=True)
class Tokenizer:
    """A compiled model. ``surfaces`` holds the bytes of each token id, and ``marked`` flags the ids that start a word."""

    normaliser: Normaliser
    lexicon: Lexicon
    merge_order: BpeAcceptor | None
    weights: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    marked: np.ndarray
    unknown_id: int
    splits_into_words: bool

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids, without BOS or EOS. Empty text gives an empty array, and null gives null."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                partial(self.encode_batch, memo=MemoCache(_CACHE_BITS, bool)),
                _iter_text_chunks(batches),
            )

        return encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids to text; null gives null.

        Decoding inverts encoding except for normalisation, such as a literal U+2581 becoming a space.
        A null or out-of-vocabulary id decodes to the unknown piece, and invalid UTF-8 to U+FFFD.
        """

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode(token_ids)

    def tokenize(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode back to ``text``.

        Existing columns with those names are replaced. A null text gets null ids, zero tokens and a true
        ``round_trip``. Duplicate rows are preserved, and empty input gives empty output.
        """

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            memo = MemoCache(_CACHE_BITS, bool)
            for texts in _iter_text_chunks(batches):
                token_ids = self.encode_batch(texts, memo)
                round_trip = pc.equal(self.decode_batch(token_ids), texts).fill_null(
                    True
                )
                yield pa.StructArray.from_arrays(
                    [token_ids, round_trip], ["ids", "round_trip"]
                )

        encoded_col = unique_column_name(docs_df, "encoded")
        token_ids = F.col(encoded_col)["ids"]
        round_trip = F.col(encoded_col)["round_trip"]
        new_columns = {
            "token_ids": token_ids,
            "n_tokens": F.coalesce(F.array_size(token_ids), F.lit(0)).cast("long"),
            "round_trip": round_trip,
        }
        return (
            docs_df.withColumn(encoded_col, encode_and_check("text"))
            .withColumns(new_columns)
            .drop(encoded_col)
        )

    def encode_batch(self, texts: pa.Array, memo: MemoCache | None = None) -> pa.Array:
        """Encode an Arrow array within a task. ``memo`` caches the acceptor's arcs across batches."""
        return map_text_chunks(
            partial(self._encode, memo or MemoCache(_CACHE_BITS, bool)),
            texts,
            _TEXT_CHUNK_BYTES,
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array within a task."""
        chunks = chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_CHUNK
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(self._decode(id_lists[chunk]) for chunk in chunks),
            ]
        )

    def _encode(self, memo: MemoCache, texts: pa.Array) -> pa.Array:
        """Encode a chunk. If no piece spans a word boundary, words are independent, so each distinct one is encoded once."""
        content, offsets = self.normaliser.apply(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_space = content == ord(" ")
        if self.splits_into_words:
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(content, boundaries).dictionary_encode()
        distinct_paths = map_text_chunks(
            partial(self._shortest_paths, memo), words.dictionary, _LATTICE_CHUNK_BYTES
        )
        word_paths = distinct_paths.take(words.indices)
        token_offsets = word_paths.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            token_offsets, word_paths.values, mask=texts.is_null()
        )

    def _lattice(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each arc: all matching pieces, plus byte fallbacks for characters without one."""
        start, end, piece = self.lexicon.compose(content, offsets)
        char_idx = np.cumsum(is_utf8_start_byte(content))
        is_piece = np.zeros(len(content) + 1, bool)
        is_piece[char_idx[start[char_idx[start] == char_idx[end - 1]]]] = True
        fallback_idx = np.flatnonzero(~is_piece[char_idx])
        return (
            np.append(start, fallback_idx),
            np.append(end, fallback_idx + 1),
            np.append(piece, self.byte_ids[content[fallback_idx]]),
        )

    def _shortest_paths(self, memo: MemoCache, inputs: pa.Array) -> pa.Array:
        """Run Viterbi on the lattice, split at nodes that no arc spans. All segments are relaxed together, one byte per step."""
        content, offsets = to_utf8_bytes(inputs)
        start, end, piece = self._lattice(content, offsets)
        n_nodes = len(content) + 1
        is_cut_node = (
            np.cumsum(
                np.bincount(start + 1, minlength=n_nodes)
                - np.bincount(end, minlength=n_nodes)
            )
            == 0
        )
        cut_nodes = np.flatnonzero(is_cut_node)
        step = concat_ranges(1, np.diff(cut_nodes))
        step = step.astype(np.min_scalar_type(step.max(initial=0)))[end - 1]
        order = np.argsort(step, kind="stable")

        # Node 0 is never updated, so it serves as the initial state of every segment.
        distance = np.full(n_nodes, np.inf)
        last_piece = np.full(n_nodes, self.unknown_id)
        predecessor = np.zeros(n_nodes, int)
        distance[0], node_to_state = 0, np.where(is_cut_node, 0, np.arange(n_nodes))
        for first, stop in pairwise(run_offsets(step[order]).tolist()):
            source, target, arc_piece = (
                column[order[first:stop]] for column in (start, end, piece)
            )
            path_cost = distance[node_to_state[source]] + self._arc_weights(
                memo, last_piece[node_to_state[source]], arc_piece
            )
            np.minimum.at(distance, target, path_cost)
            best = np.flatnonzero(path_cost == distance[target])
            predecessor[target[best]] = source[best]
            best = best[predecessor[target[best]] == source[best]]
            last_piece[target[best]] = arc_piece[best]

        on_path = np.zeros(n_nodes, bool)
        node = cut_nodes[1:]
        while len(node):
            on_path[node] = True
            node = predecessor[node]
            node = node[~is_cut_node[node]]
        token_ends = np.flatnonzero(on_path)
        token_offsets = np.searchsorted(token_ends, offsets, "right")
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), last_piece[token_ends].astype(np.int32)
        )

    def _arc_weights(
        self, memo: MemoCache, prev_piece: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        if self.merge_order is None:
            return self.weights[piece]
        arc_keys = (prev_piece << 32 | piece).view(np.uint64)
        allowed = memo.get(
            arc_keys,
            lambda misses: self.merge_order.allows(prev_piece[misses], piece[misses]),
        )
        return np.where(allowed, self.weights[piece], np.inf)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate the bytes of each token and strip the leading word boundary marker added by the normaliser."""
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(self.surfaces)),
            token_ids,
            self.unknown_id,
        )
        content, starts = to_utf8_bytes(self.surfaces.take(token_ids))
        offsets = starts[token_offsets]
        if self.normaliser.mark_first_word:
            has_marker = np.diff(offsets) > 0
            has_marker[has_marker] = self.marked[
                token_ids[
                    np.searchsorted(starts, offsets[:-1][has_marker], "right") - 1
                ]
            ]
            content = np.delete(content, offsets[:-1][has_marker])
            offsets = offsets - lengths_to_offsets(has_marker)
        row_idx = pa.array(
            np.arange(len(id_lists)),
            mask=id_lists.is_null().to_numpy(zero_copy_only=False),
        )
        return decode_utf8(from_bytes(content, offsets)).take(row_idx)


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into chunks to bound the output size, since token ids take more memory than their text."""
    return (
        texts[chunk]
        for texts in batches
        for chunk in text_chunk_slices(texts, _TEXT_CHUNK_BYTES)
    )


def is_utf8_start_byte(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return content & 0xC0 != 0x80
