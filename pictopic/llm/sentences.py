"""Sentence segmentation for batches of texts, and weak sentence labels derived from text-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pictopic.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_to_slots,
)
from pictopic.llm.string_kernel import encode_spellings
from pictopic.llm.words import Words, text_chunk_slices

# Longer runs of words without a terminator are split into multiple sentences.
MAX_SENTENCE_WORDS = 32

_SENTENCE_TERMINATORS = np.isin(np.arange(256), list(b".!?"))
_PUNCTUATION = np.isin(np.arange(256), list(b".!?,;:-_*'\")"))
_CUE_LETTERS = 5
_NGRAM_HASH_BITS = 21
# A cue must be at least this many times as frequent in positive texts as in negative texts.
_MIN_LIFT = 10


@dataclass(frozen=True)
class Sentences:
    """Segmented texts. Sentence ``i`` spans words ``offsets[i]:offsets[i + 1]`` and belongs to text ``text[i]``.

    Three or more consecutive single letters are merged into one word. ``counted`` is false for a word
    that repeats the previous word in its sentence.
    """

    words: Words
    hashes: np.ndarray
    counted: np.ndarray
    offsets: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts after each word that ends in ``.``, ``!`` or ``?``, or that ends a line."""
        words = _join_spaced_letters(Words.of(texts))
        hashes = words.hashes()
        is_start = np.append(
            True,
            _SENTENCE_TERMINATORS[words.content[words.ends - 1]]
            | (words.content[words.ends] != ord(" ")),
        )
        is_start[words.offsets] = True
        is_start[:-1] = (
            concat_ranges(0, np.diff(np.flatnonzero(is_start))) % MAX_SENTENCE_WORDS
            == 0
        )
        offsets = np.flatnonzero(is_start)
        counted = is_start[:-1] | (hashes != np.roll(hashes, 1))
        return cls(
            words,
            hashes,
            counted,
            offsets,
            np.searchsorted(words.offsets, offsets[:-1], "right") - 1,
        )


def _join_spaced_letters(words: Words) -> Words:
    lengths = words.ends - words.starts
    is_single_letter = (lengths == 1) | (
        (lengths == 2) & _PUNCTUATION[words.content[words.ends - 1]]
    )
    is_continuation = np.append(is_single_letter, False) & np.append(
        False, is_single_letter
    )
    is_continuation[words.offsets] = False
    is_continuation &= np.roll(is_continuation, 1) | np.roll(is_continuation, -1)
    boundaries = np.flatnonzero(~is_continuation)
    return Words(
        words.content,
        words.starts[boundaries[:-1]],
        words.ends[boundaries[1:] - 1],
        np.searchsorted(boundaries, words.offsets),
    )


@dataclass(frozen=True)
class LabelledSentences:
    """Weakly labelled training sentences, stored as lists of indices (``members``) into distinct ``spellings``.

    Labels apply to whole texts, but a positive label may be due to a single sentence. Every sentence of
    a negative text is ``clean``. A sentence of a positive text is ``marked`` if it contains a cue: a word
    that is significantly overrepresented in positive texts and rare elsewhere. Positive texts without
    such a word fall back to character n-gram cues. All other sentences remain unlabelled.
    """

    spellings: np.ndarray
    members: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    marked: np.ndarray
    clean: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_positive: np.ndarray) -> LabelledSentences:
        """Propagate text labels to sentences. ``cues`` is sorted by descending frequency."""
        spellings, token_ids, offsets, text_ids = _encode_sentences(texts)
        in_positive_text = np.repeat(is_positive[text_ids], np.diff(offsets))
        word_llr, ngram_llr = _compute_log_likelihood_ratios(
            spellings, token_ids, in_positive_text
        )
        threshold = min(np.log1p(len(spellings)), word_llr.max(initial=0) / 2)

        def find_sentences_with(token_mask: np.ndarray) -> np.ndarray:
            return np.unique(
                np.searchsorted(offsets, np.flatnonzero(token_mask), "right") - 1
            )

        is_word_cue = in_positive_text & (word_llr > threshold)[token_ids]
        needs_fallback = is_positive[text_ids] & ~np.isin(
            text_ids, text_ids[find_sentences_with(is_word_cue)]
        )
        is_cue = is_word_cue | (
            np.repeat(needs_fallback, np.diff(offsets))
            & (ngram_llr > threshold)[token_ids]
        )
        cue_counts = np.bincount(token_ids[is_cue])
        cues = np.argsort(-cue_counts, kind="stable")[: np.count_nonzero(cue_counts)]
        return cls(
            spellings,
            token_ids,
            offsets,
            text_ids,
            find_sentences_with(is_cue),
            np.flatnonzero(~is_positive[text_ids]),
            cues,
        )


def _encode_sentences(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct spellings, the flattened token ids, the sentence offsets and each sentence's text index."""
    vocab: dict[int, int] = {}
    encoded_chunks = []
    for chunk in list(text_chunk_slices(texts)) or [slice(0, 0)]:
        sentences = Sentences.of(texts[chunk])
        counted_idx = np.flatnonzero(sentences.counted)
        _, first_idx, word_ids = np.unique(
            sentences.hashes[counted_idx], return_index=True, return_inverse=True
        )
        spellings, window_offsets = encode_spellings(
            sentences.words.spelled(counted_idx[first_idx])
        )
        prev_vocab_size = len(vocab)
        spelling_ids = np.array(
            [
                vocab.setdefault(key, len(vocab))
                for key in _hash_letters(spellings).tolist()
            ],
            np.int32,
        )
        distinct_ids, first_rows = np.unique(spelling_ids, return_index=True)
        n_windows = np.diff(window_offsets)[word_ids]
        lengths = np.bincount(
            np.repeat(
                offsets_to_segment_ids(sentences.offsets)[counted_idx], n_windows
            ),
            minlength=len(sentences.text),
        )
        token_ids = spelling_ids[concat_ranges(window_offsets[word_ids], n_windows)]
        encoded_chunks.append(
            (
                spellings[first_rows[distinct_ids >= prev_vocab_size]],
                token_ids,
                lengths,
                sentences.text + chunk.start,
            )
        )
    spellings, token_ids, lengths, text_ids = map(np.concatenate, zip(*encoded_chunks))
    return spellings, token_ids, lengths_to_offsets(lengths), text_ids


def _hash_letters(letters: np.ndarray) -> np.ndarray:
    return chain(np.zeros(len(letters), np.uint64), *letters.T)


def _compute_log_likelihood_ratios(
    spellings: np.ndarray, token_ids: np.ndarray, in_positive_text: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each spelling's log-likelihood ratio (LLR) for positive texts, and that of its best character n-gram.

    A word is counted once per distinct preceding word, so duplicating a text does not turn all its words into cues.
    """

    def count_contexts(token_mask: np.ndarray) -> np.ndarray:
        contexts = (
            token_ids[token_mask].astype(np.int64) << 32
            | np.roll(token_ids, 1)[token_mask]
        )
        contexts.sort()
        return np.bincount(
            contexts[run_offsets(contexts)[:-1]] >> 32, minlength=len(spellings)
        )

    positive_counts = count_contexts(in_positive_text)
    negative_counts = count_contexts(~in_positive_text)
    base_rate = (positive_counts.sum() + 1) / (
        positive_counts.sum() + negative_counts.sum() + 2
    )

    def compute_llr(n_positive: np.ndarray, n_negative: np.ndarray) -> np.ndarray:
        positive_rate = np.clip(
            n_positive / np.maximum(n_positive + n_negative, 1), 1e-9, 1 - 1e-9
        )
        llr = n_positive * np.log(positive_rate / base_rate) + n_negative * np.log(
            (1 - positive_rate) / (1 - base_rate)
        )
        return np.where(
            n_positive * (1 - base_rate) > _MIN_LIFT * n_negative * base_rate, llr, 0
        )

    word_llr = compute_llr(positive_counts, negative_counts)
    # Dampen counts so an n-gram needs several supporting words, or one frequent insult would flag all words sharing it.
    ngram_counts = np.zeros((2, 1 << _NGRAM_HASH_BITS))
    ngram_llr = np.zeros(len(spellings))
    for rows, slots in _iter_char_ngrams(spellings):
        np.add.at(ngram_counts[0], slots, np.sqrt(positive_counts[rows]))
        np.add.at(ngram_counts[1], slots, np.sqrt(negative_counts[rows]))
    for rows, slots in _iter_char_ngrams(spellings):
        ngram_llr[rows] = np.maximum(
            ngram_llr[rows], compute_llr(*ngram_counts[:, slots])
        )
    return word_llr, np.where(word_llr > 0, ngram_llr, 0)


def _iter_char_ngrams(spellings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each character position, yield the rows with a full n-gram starting there and those n-grams' hash slots."""
    for end in range(_CUE_LETTERS, spellings.shape[1] + 1):
        rows = np.flatnonzero(spellings[:, end - 1])
        yield rows, hash_to_slots(
            _hash_letters(spellings[rows, end - _CUE_LETTERS : end]), _NGRAM_HASH_BITS
        )
