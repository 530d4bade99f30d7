"""The three finite-state machines that a SentencePiece model compiles to. Each is vectorised over many inputs.

They operate on UTF-8 bytes, with a plain space representing the model's word boundary marker U+2581.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictopic.llm.arrays import (
    segment_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from pictopic.llm.words import from_bytes, to_utf8_bytes

WORD_BOUNDARY_MARKER = "▁"


class Lexicon:
    """A deterministic transducer, stored as a trie, that maps each entry to its id.

    States are numbered breadth-first, so a state's arcs are encoded as a bitmap plus the id of the first target state.
    These tables are sparse, so they are built lazily in the task that needs them.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        prefixes = {
            entry[:length] for entry in entries for length in range(1, len(entry) + 1)
        }
        states = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        state_ids = {prefix: state for state, prefix in enumerate(states)}
        self._arcs = np.array(
            [state_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in states[1:]],
            np.uint32,
        )
        self._output = np.array(
            [entries.get(prefix, -1) for prefix in states], np.int32
        )

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        bitmaps = np.zeros(8 * len(self._output), np.uint32)
        arc_offsets = run_offsets(self._arcs >> 5)
        bitmaps[self._arcs[arc_offsets[:-1]] >> 5] = segment_sums(
            np.uint32(1) << (self._arcs & 31), arc_offsets
        )
        return bitmaps

    @cached_property
    def _first_target(self) -> np.ndarray:
        return (1 + lengths_to_offsets(np.bitwise_count(self._bitmaps))).astype(
            np.int32
        )

    def compose(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the lattice for the inputs: the start, end and id of every matching entry, shortest matches first."""
        is_end = np.zeros(len(content) + 1, bool)
        is_end[offsets] = True
        has_root_arc = np.unpackbits(
            self._bitmaps[:8].view(np.uint8), bitorder="little"
        ).view(bool)
        start = np.flatnonzero(has_root_arc[content])
        state, length = np.zeros(len(start), np.int32), 0
        arcs = [(start[:0], start[:0], state[:0])]
        while len(start):
            byte, length = content[start + length], length + 1
            bitmap_idx = (state << 3 | byte >> 5).astype(np.intp)
            bit = np.uint32(1) << (byte & 31)
            bitmap = self._bitmaps[bitmap_idx]
            active = np.flatnonzero(bitmap & bit)
            start = start[active]
            state = (
                self._first_target[bitmap_idx[active]]
                + np.bitwise_count(bitmap & bit - 1)[active]
            )
            output = self._output[state]
            accepting = np.flatnonzero(output >= 0)
            in_bounds = np.flatnonzero(~is_end[start + length])
            arcs.append(
                (start[accepting], start[accepting] + length, output[accepting])
            )
            start, state = start[in_bounds], state[in_bounds]
        return tuple(np.concatenate(column) for column in zip(*arcs))


class Normaliser:
    """Applies rewrite rules by leftmost-longest match, then optionally collapses and trims spaces and prepends a word marker."""

    def __init__(
        self, rules: Mapping[bytes, bytes], squeeze_spaces: bool, mark_first_word: bool
    ) -> None:
        rules = {WORD_BOUNDARY_MARKER.encode(): b" ", **rules}
        self._patterns = Lexicon(
            {pattern: rule_id for rule_id, pattern in enumerate(rules)}
        )
        self._replacements = pa.array(list(rules.values()), pa.large_binary())
        self.squeeze_spaces = squeeze_spaces
        self.mark_first_word = mark_first_word

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the normalised texts, and their offsets."""
        content, offsets = self._rewrite(*to_utf8_bytes(texts))
        if self.squeeze_spaces:
            collapsed = pc.replace_substring_regex(
                from_bytes(content, offsets).cast(pa.large_string()), "  +", " "
            )
            content, offsets = to_utf8_bytes(pc.ascii_trim(collapsed, " "))
        if self.mark_first_word:
            is_non_empty = np.diff(offsets) > 0
            content = np.insert(content, offsets[:-1][is_non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_non_empty)
        return content, offsets

    def _rewrite(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start, end, rule_ids = self._patterns.compose(content, offsets)
        if not len(start):
            return content, offsets
        selected, last_end = [], 0
        for match in np.lexsort((-end, start)).tolist():
            if start[match] >= last_end:
                selected.append(match)
                last_end = end[match]
        start, match_lengths = start[selected], (end - start)[selected]
        replacements, replacement_offsets = to_utf8_bytes(
            self._replacements.take(rule_ids[selected])
        )
        match_offsets = lengths_to_offsets(match_lengths)
        unmatched = np.delete(content, concat_ranges(start, match_lengths))
        rewritten = np.insert(
            unmatched,
            np.repeat(start - match_offsets[:-1], np.diff(replacement_offsets)),
            replacements,
        )
        return (
            rewritten,
            offsets
            + (replacement_offsets - match_offsets)[np.searchsorted(start, offsets)],
        )


class BpeAcceptor:
    """Accepts exactly the piece sequences that byte-pair encoding (BPE) produces. The state is the previous piece.

    BPE scores only rank merges, so summing them along a path would give a different tokenisation than the model
    was trained with. However, a sequence is the encoding of its text if and only if every adjacent pair
    is the encoding of its own text (Berglund and van der Merwe, 2023). Arcs are computed on demand by
    replaying the merges of both pieces and checking whether a merge across their boundary would apply first.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        id_to_text = dict(zip(ids.values(), ids))
        steps, pairs, n_steps = array("f"), array("q"), []
        for piece in range(len(scores)):
            text = id_to_text.get(piece, "")
            history = (
                _trace_merges(text, ids, scores) if text else [(-np.inf, piece, piece)]
            )
            steps.extend(value for step in history for value in step)
            n_steps.append(len(history))
            for left, right in (
                (text[:split_idx], text[split_idx:])
                for split_idx in range(1, len(text))
            ):
                if left in ids and right in ids:
                    pairs.extend((ids[left] << 32 | ids[right], piece))
        self._first_step = lengths_to_offsets(n_steps)
        step_table = np.reshape(steps, (-1, 3)).T
        self._next_score, (self._leftmost, self._rightmost) = step_table[
            0
        ].copy(), step_table[1:].astype(np.int32, order="C")
        self.reachable = self._leftmost[self._first_step[1:] - 1] == np.arange(
            len(scores)
        )
        pair_keys, merged_ids = np.reshape(pairs, (-1, 2)).T
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._pair_scores = np.append(
            np.take(scores, merged_ids[order]), -np.inf
        ).astype(np.float32)

    def allows(self, prev_piece: np.ndarray, next_piece: np.ndarray) -> np.ndarray:
        """Return whether each ``next_piece`` may follow the corresponding ``prev_piece``."""
        allowed = np.ones(len(prev_piece), bool)
        pending = np.arange(len(prev_piece))
        left = self._first_step[prev_piece]
        right = self._first_step[next_piece]
        while len(pending):
            boundary_key = (
                self._rightmost[left].astype(np.int64) << 32 | self._leftmost[right]
            )
            pair_idx = self._pairs.searchsorted(boundary_key)
            boundary_score = np.where(
                self._pairs[pair_idx] == boundary_key,
                self._pair_scores[pair_idx],
                -np.inf,
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Ties between equal scores go to the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[merges_across]] = False
            unresolved = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            left = (left + (left_score >= right_score))[unresolved]
            right = (right + (left_score < right_score))[unresolved]
            pending = pending[unresolved]
        return allowed


def _trace_merges(
    text: str, ids: Mapping[str, int], scores: Sequence[float]
) -> list[tuple[float, int, int]]:
    """Return (next merge score, leftmost id, rightmost id) before each merge within a piece and after the last one."""
    symbols, history = list(text), []
    while True:
        merged_ids = (ids.get(left + right) for left, right in pairwise(symbols))
        candidates = [
            (-scores[piece], position)
            for position, piece in enumerate(merged_ids)
            if piece is not None
        ]
        cost, position = min(candidates, default=(np.inf, None))
        history.append((-cost, ids[symbols[0]], ids[symbols[-1]]))
        if position is None:
            return history
        symbols[position : position + 2] = [symbols[position] + symbols[position + 1]]
