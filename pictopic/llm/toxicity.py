"""A toxicity classifier: a support vector machine on a subsequence string kernel, with Nyström landmarks.

The kernel of two sentences is the sum of the squared normalised subsequence kernel over their word
pairs. It is approximated with landmark words (Williams and Seeger, 2001): the cue words of toxic
sentences, and the clean words most similar to them (hard negatives). A sentence's margin is then a
sum over its words, so a task evaluates the kernel once per distinct word. Two adjacent words whose
concatenation matches a cue's prefix, suffix and approximate length are also scored as one word.

A text gets the score of its most toxic passage, so long texts neither dilute an insult nor accumulate scattered matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import (
    MemoCache,
    segment_sums,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    sigmoid,
    hash_to_slots,
)
from pictopic.llm.labelled import SamplingConfig
from pictopic.llm.sentences import LabelledSentences, Sentences
from pictopic.llm.string_kernel import MAX_GAPS, Landmarks, encode_spellings
from pictopic.llm.words import map_text_chunks

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.7
PASSAGE_SENTENCES = 16
# A word whose upper bound on cue similarity is below this is neutral: all its kernel values are treated as zero.
MIN_SIMILARITY = 0.5
# Adjacent words often loosely resemble a cue by chance, so they are joined only if their kernel with a cue reaches this.
MIN_JOINED_KERNEL = 0.5
# The margin of a sentence with only neutral words, which equals the target margin for a clean sentence.
BIAS = -1.0

_LOG_ODDS_PER_MARGIN = 4
_PERTURBATIONS_PER_CUE = 24
_CACHE_BITS = 21
_FINGERPRINT_BITS = 20
_CHUNK_BYTES = 2 << 20
_WORDS_PER_CHUNK = 10_000
_WORD_DTYPE = np.dtype([("share", np.float32), ("outline", np.uint32)])


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM for toxicity.

    A sentence's margin is ``BIAS`` plus the weighted sum of its kernels with the landmarks. A text is
    toxic if its margin is at least ``cut``.
    """

    cues: Landmarks
    landmarks: Landmarks
    weights: np.ndarray
    cut: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        n_landmarks: int = 512,
        sentences_per_class: int = 4000,
        cost: float = 3.0,
    ) -> ToxicityModel:
        """Train on the ``LabelledSentences`` of a bounded sample, whose rows may be documents or single sentences.

        The landmarks are all cues plus up to ``n_landmarks // 2`` clean words that resemble one.
        The negative examples are the clean sentences most similar to the cues. Cues absent from clean text are
        augmented with perturbed copies. If the sample has no toxic text, the model flags nothing.
        """
        fit_fn = partial(
            _fit_model, n_landmarks, sentences_per_class, cost, sampling.seed
        )
        cues, landmarks, weights, threshold = sampling.train(docs_df, labels_df, fit_fn)
        return cls(Landmarks(cues), Landmarks(landmarks), weights, threshold)

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1] that is at least ``THRESHOLD`` if any passage is toxic. Null is scored as empty text."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_fn = partial(self._scores, MemoCache(_CACHE_BITS, np.uint64))
            return (map_text_chunks(score_fn, texts, _CHUNK_BYTES) for texts in batches)

        return toxicity(text)

    def _scores(self, memo: MemoCache, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        word_features = memo.get(
            sentences.hashes,
            lambda chosen: self._read(sentences.words.spelled(chosen)).view(np.uint64),
        )
        contributions = word_features.view(_WORD_DTYPE)["share"] * sentences.counted
        split_idx = _find_split_cues(
            word_features.view(_WORD_DTYPE)["outline"], sentences.offsets, self.cues
        )
        joined_words = pc.binary_join_element_wise(
            sentences.words.spelled(split_idx),
            sentences.words.spelled(split_idx + 1),
            "",
        )
        joined_contributions = self._read(joined_words)["share"]
        separate_contributions = np.maximum(contributions[split_idx], 0) + np.maximum(
            contributions[split_idx + 1], 0
        )
        spellings, window_offsets = encode_spellings(joined_words)
        n_matches = segment_sums(
            (_max_cue_similarity(spellings, self.cues) >= MIN_JOINED_KERNEL).astype(
                np.int64
            ),
            window_offsets,
        )
        contributions[split_idx] += np.maximum(
            joined_contributions - separate_contributions, 0
        ) * (n_matches > 0)
        sentence_sums = segment_sums(contributions, sentences.offsets)
        excess_margins = (
            _compute_text_margins(sentence_sums, sentences.text, len(texts)) - self.cut
        )
        return pa.array(
            sigmoid(
                np.log(THRESHOLD / (1 - THRESHOLD))
                + _LOG_ODDS_PER_MARGIN * excess_margins
            )
        )

    def _read(self, words: pa.Array) -> np.ndarray:
        """Compute each word's margin contribution (``share``) and, if it fits in one window, its fingerprint (``outline``)."""
        spellings, offsets = encode_spellings(words)
        contributions = _compute_margin_contributions(
            spellings,
            _find_candidate_spellings(spellings, self.cues),
            self.landmarks,
            self.weights,
        )
        word_features = np.zeros(len(words), _WORD_DTYPE)
        is_single_window = np.diff(offsets) == 1
        word_features["share"] = segment_sums(contributions, offsets)
        word_features["outline"][is_single_window] = _compute_fingerprints(
            spellings[offsets[:-1][is_single_window]]
        )
        return word_features


def _compute_fingerprints(spellings: np.ndarray) -> np.ndarray:
    """Pack the first two and last two letters (6 bits each) and the length (8 bits). Missing letters are zero."""
    rows = np.arange(len(spellings))
    length = np.count_nonzero(spellings, axis=1) - 2
    first, second, penultimate, last = (
        spellings[rows, position] & 63 for position in (1, 2, length - 1, length)
    )
    return (
        first << 26
        | (second << 20 | penultimate << 14) * (length > 1)
        | last << 8
        | length
    ).astype(np.uint32)


def _find_split_cues(
    fingerprints: np.ndarray, offsets: np.ndarray, cues: Landmarks
) -> np.ndarray:
    """Find words that match a cue's fingerprint when joined to the next word in their sentence.

    The joined word may have up to ``MAX_GAPS`` extra letters.
    """
    cue_filter = np.zeros(1 << _FINGERPRINT_BITS, bool)
    cue_filter[
        hash_to_slots(
            _compute_fingerprints(cues.spellings)[:, None]
            + np.arange(MAX_GAPS + 1, dtype=np.uint64),
            _FINGERPRINT_BITS,
        )
    ] = True
    left = fingerprints[:-1]
    right = fingerprints[1:]
    length = fingerprints & 255
    prefix = left & 0xFFF00000 | (right >> 26 << 20) * (length[:-1] == 1)
    suffix = right & 0x000FFF00 | (left >> 8 & 63) * (length[1:] == 1) << 14
    is_split = np.append(
        cue_filter[
            hash_to_slots(prefix | suffix | length[:-1] + length[1:], _FINGERPRINT_BITS)
        ],
        False,
    )
    is_split[:-1] &= (length[:-1] > 0) & (length[1:] > 0)
    is_split[offsets[1:] - 1] = False
    return np.flatnonzero(is_split)


def _fit_model(
    n_landmarks: int,
    sentences_per_class: int,
    cost: float,
    seed: int,
    texts: pa.Array,
    is_toxic: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fit the model and return the cue spellings, landmark spellings, landmark weights and margin threshold."""
    rng = np.random.default_rng(seed)
    examples = LabelledSentences.of(texts, is_toxic)
    cue_idx = examples.cues
    cues = Landmarks(examples.spellings[cue_idx])
    if not len(cue_idx):
        return cues.spellings, cues.spellings, np.zeros(0), 0.0
    cue_similarity = _max_cue_similarity(examples.spellings, cues)
    negative_words, negative_sentences = _mine_hard_negatives(examples, cue_similarity)
    landmarks = Landmarks(
        examples.spellings[np.union1d(cue_idx, negative_words[: n_landmarks // 2])]
    )
    compute_kernels = partial(
        _compute_sentence_kernels, examples, cue_similarity > 0, landmarks
    )

    perturbed_cues = _perturb_cues(
        examples.spellings[np.setdiff1d(cue_idx, negative_words)], rng
    )
    positive_sentences = rng.permutation(examples.marked)[:sentences_per_class]
    perturbed_kernels = np.square(
        landmarks.similarities(
            perturbed_cues[_find_candidate_spellings(perturbed_cues, cues)]
        )
    )
    positive_kernels = np.vstack(
        [compute_kernels(positive_sentences), perturbed_kernels]
    )
    negative_kernels = compute_kernels(negative_sentences[:sentences_per_class])
    feature_map = _inverse_sqrt(np.square(landmarks.similarities(landmarks.spellings)))
    labels = np.repeat([1.0, -1.0], [len(positive_kernels), len(negative_kernels)])
    weights = feature_map @ train_svm(
        np.vstack([positive_kernels, negative_kernels]) @ feature_map, labels, cost
    )

    contributions = _compute_margin_contributions(
        examples.spellings, np.flatnonzero(cue_similarity), landmarks, weights
    )
    margins = _compute_text_margins(
        segment_sums(contributions[examples.members], examples.offsets),
        examples.text,
        len(texts),
    )
    return (
        cues.spellings,
        landmarks.spellings,
        weights,
        _select_threshold(margins, is_toxic, perturbed_kernels @ weights + BIAS),
    )


def _find_candidate_spellings(spellings: np.ndarray, cues: Landmarks) -> np.ndarray:
    """Return the indices of spellings whose upper bound on cue similarity is at least ``MIN_SIMILARITY``."""
    return np.flatnonzero(cues.upper_bounds(spellings) >= MIN_SIMILARITY)


def _iter_word_kernels(
    spellings: np.ndarray, rows: np.ndarray, landmarks: Landmarks
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of row indices together with their kernels against the landmarks."""
    for chunk in np.split(rows, range(_WORDS_PER_CHUNK, len(rows), _WORDS_PER_CHUNK)):
        yield chunk, np.square(landmarks.similarities(spellings[chunk]))


def _compute_margin_contributions(
    spellings: np.ndarray,
    candidates: np.ndarray,
    landmarks: Landmarks,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each spelling's contribution to the margin of its sentence."""
    contributions = np.zeros(len(spellings))
    for rows, kernels in _iter_word_kernels(spellings, candidates, landmarks):
        contributions[rows] = kernels @ weights
    return contributions


def _compute_text_margins(
    sentence_sums: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's largest sum of positive sentence margins in a passage, or its largest margin if none is positive."""
    max_sentence_sum = np.zeros(n_texts)
    max_passage_sum = np.zeros(n_texts)
    np.maximum.at(max_sentence_sum, text_ids, sentence_sums.astype(np.float64))
    positions = np.arange(len(text_ids)) + PASSAGE_SENTENCES * text_ids
    padded_margins = np.zeros(len(text_ids) + PASSAGE_SENTENCES * (n_texts + 1))
    padded_margins[positions] = np.maximum(sentence_sums + BIAS, 0)
    is_positive = padded_margins[positions] > 0
    np.maximum.at(
        max_passage_sum,
        text_ids[is_positive],
        sliding_window_view(padded_margins, PASSAGE_SENTENCES)[
            positions[is_positive]
        ].sum(axis=1),
    )
    return np.where(max_passage_sum > 0, max_passage_sum, max_sentence_sum + BIAS)


def _select_threshold(
    margins: np.ndarray, is_toxic: np.ndarray, perturbed_margins: np.ndarray
) -> float:
    """Select the threshold with the fewest errors on the texts, breaking ties by errors on the perturbed cues.

    It exceeds the margin of a single perturbed cue only if clean texts contain isolated cues.
    """
    thresholds = np.linspace(0, 2, 41)[:, None]
    n_errors = ((margins >= thresholds) != is_toxic).sum(axis=1) + (
        perturbed_margins < thresholds
    ).sum(axis=1) / (len(perturbed_margins) + 1)
    return float(
        thresholds[n_errors == n_errors.min()].max()
        if len(perturbed_margins)
        else thresholds[n_errors.argmin(), 0]
    )


def _max_cue_similarity(spellings: np.ndarray, cues: Landmarks) -> np.ndarray:
    """Return each spelling's kernel value with its most similar cue."""
    cue_similarity = np.zeros(len(spellings))
    for rows, kernels in _iter_word_kernels(
        spellings, _find_candidate_spellings(spellings, cues), cues
    ):
        cue_similarity[rows] = kernels.max(axis=1, initial=0)
    return cue_similarity


def _mine_hard_negatives(
    examples: LabelledSentences, cue_similarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue-like spellings in clean sentences and the clean sentences, both by descending cue similarity."""
    clean_words = examples.members[
        concat_ranges(
            examples.offsets[examples.clean], np.diff(examples.offsets)[examples.clean]
        )
    ]
    candidates = np.unique(clean_words[cue_similarity[clean_words] > 0])
    sentence_similarity = segment_sums(
        np.square(cue_similarity)[examples.members], examples.offsets
    )[examples.clean]
    return (
        candidates[np.argsort(-cue_similarity[candidates], kind="stable")],
        examples.clean[np.argsort(-sentence_similarity, kind="stable")],
    )


def _perturb_cues(cues: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return copies of the cues with one letter doubled or a ``*`` inserted."""
    copies = np.repeat(
        cues[(cues[:, -1] == 0) & (cues[:, 4] > 0)], _PERTURBATIONS_PER_CUE, axis=0
    )
    positions = rng.integers(2, np.count_nonzero(copies, axis=1) - 1)
    columns = np.arange(cues.shape[1])
    perturbed = np.take_along_axis(
        copies, columns - (columns >= positions[:, None]), axis=1
    )
    perturbed[np.arange(len(copies))[::2], positions[::2]] = ord("*")
    return perturbed


def _compute_sentence_kernels(
    examples: LabelledSentences,
    is_suspect: np.ndarray,
    landmarks: Landmarks,
    chosen: np.ndarray,
) -> np.ndarray:
    """Compute the kernel matrix between the ``chosen`` sentences and the landmarks."""
    lengths = np.diff(examples.offsets)[chosen]
    spelling_ids = examples.members[concat_ranges(examples.offsets[chosen], lengths)]
    n_candidates = segment_sums(
        is_suspect[spelling_ids].astype(np.int64), lengths_to_offsets(lengths)
    )
    candidates = spelling_ids[is_suspect[spelling_ids]]
    offsets = lengths_to_offsets(n_candidates)
    kernels = np.zeros((len(chosen), len(landmarks.spellings)), np.float32)
    for chunk in chunk_slices(n_candidates, _WORDS_PER_CHUNK):
        distinct_ids, inverse = np.unique(
            candidates[offsets[chunk.start] : offsets[chunk.stop]], return_inverse=True
        )
        word_kernels = np.square(
            landmarks.similarities(examples.spellings[distinct_ids])
        )
        kernels[chunk] = segment_sums(
            word_kernels[inverse], lengths_to_offsets(n_candidates[chunk])
        )
    return kernels


def _inverse_sqrt(kernel: np.ndarray) -> np.ndarray:
    """Compute the Nyström map from landmark kernels to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.astype(np.float64))
    return (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)


def train_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_steps: int = 50
) -> np.ndarray:
    """Return the weight vector that minimises half its squared norm plus ``cost`` times the squared hinge loss.

    Applies Newton's method to the rows inside the margin until the objective stops improving (Chapelle, 2007).
    """
    signed_features = features * labels[:, None]
    target_margins = 1 - labels * BIAS

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost
            * np.square(np.maximum(target_margins - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(max_steps):
        is_support = signed_features @ weights < target_margins
        support_vectors = signed_features[is_support]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) / (2 * cost) + support_vectors.T @ support_vectors,
            target_margins[is_support] @ support_vectors,
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=objective,
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-4):
            break
        weights = best_weights
    return weights
