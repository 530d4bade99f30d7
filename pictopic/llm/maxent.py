"""NumPy kernels for a hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

A token is predicted by a sequence of 16-way decisions, and each vocabulary word has a unique path.
The ``ClassTree`` selects a frequent word or a class of rare words, and a ``WordTree`` selects the word within
the class. Each decision is a softmax over the children's unigram log priors plus one hashed weight row per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from pictopic.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    chain,
    concat_ranges,
    run_offsets,
    mix64,
)
from pictopic.llm.vocabulary import END, N_ENDINGS, FrequentTokens

BRANCHING_FACTOR = 16
MIN_DEPTH = 3
# The class tree gains a level whenever the vocabulary exceeds this many words per leaf.
WORDS_PER_LEAF = 128
# Lookback distances of each context feature: a bigram, a trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))
# The class tree also uses word suffix features, which are informative even for unseen words.
SUFFIX_CONTEXTS = (1, 2)
HISTORY_LENGTH = max(map(max, CONTEXTS))

_LEAVES_PER_CLASS = 8
_TOKENS_PER_STEP = 2048
# Work that does not depend on weight updates is batched across several steps.
_TOKENS_PER_BLOCK = 8 * _TOKENS_PER_STEP
_ROWS_PER_LOOKUP = 2048
_CACHE_LINE_BYTES = 64
_CHILD_BITS = BRANCHING_FACTOR.bit_length() - 1
_FLOAT16_TO_FLOAT32 = (
    np.arange(1 << 16, dtype=np.uint16).view(np.float16).astype(np.float32)
)
_SUFFIX_HASHES = {
    n: chain(np.arange(N_ENDINGS, dtype=np.uint64), n).view(np.int64)
    for n in SUFFIX_CONTEXTS
}


def choose_n_classes(n_words: int) -> int:
    """Return the number of class leaves in the class tree for a vocabulary of ``n_words``."""
    depth = max(
        MIN_DEPTH,
        math.ceil(math.log(max(n_words, 1) / WORDS_PER_LEAF, BRANCHING_FACTOR)),
    )
    return BRANCHING_FACTOR**depth // _LEAVES_PER_CLASS


def build_histories(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of preceding tokens per token, most recent first, padded with ``END`` at the start of a text."""
    lagged_tokens = np.empty((HISTORY_LENGTH, len(tokens)), tokens.dtype)
    starts = offsets[offsets < len(tokens)]
    for prev_lag, lag in zip([tokens, *lagged_tokens], lagged_tokens):
        lag[1:] = prev_lag[:-1]
        lag[starts] = END
    return lagged_tokens.T


@dataclass(frozen=True)
class ClassTree:
    """Hierarchical softmax tree over frequent words and word classes.

    Stores the leaf of each frequent token and the child log priors of each internal node, in breadth-first order.
    The leaves are the most frequent words, then the classes of all other words (starting at ``first_class``),
    then the unknown token.
    """

    frequent: FrequentTokens
    own_leaves: np.ndarray
    log_priors: np.ndarray
    depth: int
    first_class: int
    class_masses: np.ndarray

    @classmethod
    def of(cls, frequent: FrequentTokens) -> ClassTree:
        """Build the tree by binning words by frequency, with priors from the add-one unigram model."""
        n_classes = len(frequent.n_by_class)
        mass = np.zeros(n_classes * _LEAVES_PER_CLASS)
        depth = round(math.log(len(mass), BRANCHING_FACTOR))
        first_class = len(mass) - 1 - n_classes
        top_indices = np.argsort(-frequent.counts, kind="stable")[:first_class]
        own_leaves = np.full(len(frequent.tokens) + 1, -1, np.int32)
        own_leaves[top_indices] = np.arange(len(top_indices))
        mass[: len(top_indices)], mass[-1] = frequent.counts[top_indices] + 1, 1
        top_mass_by_class = np.bincount(
            frequent.tokens[top_indices] % n_classes,
            mass[: len(top_indices)],
            n_classes,
        )
        mass[first_class:-1] = class_masses = (
            frequent.n_by_class + frequent.n_distinct_by_class - top_mass_by_class
        )
        child_masses = np.vstack(
            [
                mass.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(axis=2)
                for level in range(depth)
            ]
        )
        return cls(
            frequent,
            own_leaves,
            _compute_log_priors(child_masses),
            depth,
            first_class,
            class_masses,
        )

    def leaves(self, tokens: np.ndarray, frequent_indices: np.ndarray) -> np.ndarray:
        """Return each token's leaf, given its frequent-token index and assuming it is in the vocabulary."""
        word_leaves = self.own_leaves[frequent_indices]
        return np.where(
            word_leaves >= 0,
            word_leaves,
            self.first_class + (tokens & len(self.class_masses) - 1),
        )

    def new_weights(self, hash_bits: int) -> np.ndarray:
        """Allocate zeroed weights: ``2 ** hash_bits`` rows for word features and half as many for suffix features.

        The few suffix features learn large weights, which unseen words must not pick up through hash collisions.
        """
        return np.zeros((3 << hash_bits - 1, BRANCHING_FACTOR), np.float16)

    def features(self, lagged_tokens: np.ndarray) -> np.ndarray:
        """Return one row of hashes per feature type: word features first, then suffix features."""
        suffix_features = [
            hashes.take(lagged_tokens[n - 1].view(np.int64) & N_ENDINGS - 1)
            for n, hashes in _SUFFIX_HASHES.items()
        ]
        return np.vstack([_hash_context_features(lagged_tokens), *suffix_features])

    def rows(
        self, features: np.ndarray, selection: slice, node: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the weight row index for each feature type and decision."""
        rows = features[:, selection] + node
        n_suffix_rows = n_rows // 3
        word_rows = rows[: len(CONTEXTS)]
        suffix_rows = rows[len(CONTEXTS) :]
        word_rows &= 2 * n_suffix_rows - 1
        suffix_rows &= n_suffix_rows - 1
        suffix_rows += 2 * n_suffix_rows
        return rows

    def paths(self, leaves: np.ndarray) -> Iterator[tuple]:
        """For each level, yield the selection of leaves with a decision there, their nodes and the target children."""
        shifts, node_offsets = _compute_level_layout(self.depth)
        level_indices = leaves >> shifts
        for node, child in zip(
            level_indices[:-1] + node_offsets, level_indices[1:] & BRANCHING_FACTOR - 1
        ):
            yield slice(None), node, child


@dataclass(frozen=True)
class WordTree:
    """Hierarchical softmax subtrees for a set of classes, each deep enough to distinguish all of its words.

    Leaves are indices into the sorted ``tokens``. ``levels`` is ordered bottom-up. Each entry holds the level's
    first node ID and, for each item below it, the parent's index in the level and the item's index in the parent.
    """

    tokens: np.ndarray
    levels: list[tuple[int, np.ndarray, np.ndarray]]
    log_priors: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray, n_classes: int) -> WordTree:
        """Build the tree by binning each class's words by frequency, with priors from the add-one unigram model."""
        classes, mass = tokens % n_classes, counts + 1.0
        levels = []
        log_priors = np.zeros((0, BRANCHING_FACTOR), np.float32)
        order = np.lexsort((-counts, classes))
        while (rank := concat_ranges(0, np.diff(run_offsets(classes[order])))).any():
            parent = np.empty_like(rank)
            child = np.empty_like(rank)
            is_first_child = rank % BRANCHING_FACTOR == 0
            parent[order], child[order] = (
                np.cumsum(is_first_child) - 1,
                rank % BRANCHING_FACTOR,
            )
            child_masses = np.zeros((is_first_child.sum(), BRANCHING_FACTOR))
            child_masses[parent, child] = mass
            levels.append((len(log_priors), parent, child))
            log_priors = np.vstack([log_priors, _compute_log_priors(child_masses)])
            classes = classes[order][is_first_child]
            mass = child_masses.sum(axis=1)
            order = np.arange(len(child_masses))
        return cls(tokens, levels, log_priors)

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's leaf, or -1 if it is out of vocabulary."""
        return HashIndex(self.tokens).places(tokens, missing=-1)

    def features(self, lagged_tokens: np.ndarray) -> np.ndarray:
        """Like ``ClassTree.features``, but without suffix features."""
        return _hash_context_features(lagged_tokens)

    def rows(
        self, features: np.ndarray, selection: np.ndarray, node: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """See ``ClassTree.rows``."""
        rows = features.take(selection, axis=1)
        rows += node
        rows &= n_rows - 1
        return rows

    def paths(self, leaves: np.ndarray) -> Iterator[tuple]:
        """Like ``ClassTree.paths``, but skips nodes with a single child."""
        level_indices = leaves
        for node_offset, parent, child in self.levels:
            level_indices, child_indices = parent[level_indices], child[level_indices]
            node = node_offset + level_indices
            selection = np.flatnonzero(
                self.log_priors.take((node << _CHILD_BITS) + child_indices) < 0
            )
            yield selection, node[selection], child_indices[selection]


def to_float32(weights: np.ndarray) -> np.ndarray:
    """Return a float32 copy of the weights. For float16 input, a lookup table is faster than NumPy's cast."""
    result = _allocate_aligned(len(weights), np.float32)
    if weights.dtype == np.float16:
        for start in range(0, len(weights), _ROWS_PER_LOOKUP):
            chunk = slice(start, start + _ROWS_PER_LOOKUP)
            _FLOAT16_TO_FLOAT32.take(
                weights[chunk].view(np.uint16), out=result[chunk], mode="wrap"
            )
    else:
        result[:] = weights
    return result


def compute_log_gains(
    tree: ClassTree | WordTree,
    weights: np.ndarray,
    leaves: np.ndarray,
    history: np.ndarray,
) -> np.ndarray:
    """Return the natural log of the ratio of each leaf's probability given its history to its unigram probability."""
    dtype = np.promote_types(weights.dtype, np.float32)
    weights = np.ascontiguousarray(weights, dtype)
    log_priors = np.asarray(tree.log_priors, dtype)
    gains = np.zeros(len(leaves))
    row_offsets = np.arange(_TOKENS_PER_BLOCK) << _CHILD_BITS
    buffer = _allocate_aligned(2 * _TOKENS_PER_BLOCK, dtype)
    for batch_slice, selection, node, child, rows in _iter_decisions(
        tree, leaves, history, len(weights), _TOKENS_PER_BLOCK
    ):
        logits, scratch = _compute_logits(weights, rows, rows << _CHILD_BITS, buffer)
        target_logits = logits.take(row_offsets[: len(child)] + child)
        gains[batch_slice][selection] += target_logits - np.log(
            np.einsum(
                "ij->i", _to_unnormalised_probs(logits, log_priors, node, scratch)
            )
        )
    return gains


class Trainer:
    """Stochastic gradient ascent on the log-likelihood, starting from the given weights.

    The gradient of a decision is the one-hot target minus the predicted probabilities. Sampling one child
    from those probabilities gives an unbiased estimate that updates two weights per row instead of all of them.
    ``caution`` is added to the learning rate's denominator to damp early updates, keeping rare features near zero.
    """

    def __init__(
        self,
        tree: ClassTree | WordTree,
        weights: np.ndarray,
        seed: int,
        caution: float = 4.0,
    ) -> None:
        self.weights = to_float32(weights)
        self._tree = tree
        self._caution = caution
        self._n_seen = np.zeros(len(weights), np.uint32)
        self._rng = np.random.default_rng(seed)

    def learn(self, leaves: np.ndarray, history: np.ndarray) -> None:
        """Update the weights with one mini-batch pass over the given leaves and histories.

        A row's learning rate decays with its previous update count, and also with its count within the
        current step, because those updates accumulate.
        """
        flat_weights = self.weights.ravel()
        cumsum_matrix = np.triu(
            np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32)
        )
        buffer = _allocate_aligned(2 * _TOKENS_PER_STEP, np.float32)
        for _, _, node, child, rows in _iter_decisions(
            self._tree, leaves, history, len(self.weights), _TOKENS_PER_STEP
        ):
            learning_rates = self._rates(rows.ravel())
            row_offsets = rows << _CHILD_BITS
            logits, scratch = _compute_logits(self.weights, rows, row_offsets, buffer)
            cum_mass = np.matmul(
                _to_unnormalised_probs(logits, self._tree.log_priors, node, scratch),
                cumsum_matrix,
                out=scratch,
            )
            sampled_child = (
                cum_mass
                < (cum_mass[:, -1] * self._rng.random(len(cum_mass), np.float32))[
                    :, None
                ]
            ).argmin(axis=1)
            np.add.at(
                flat_weights,
                np.add(row_offsets, child, out=rows).ravel(),
                learning_rates,
            )
            np.subtract.at(
                flat_weights,
                np.add(row_offsets, sampled_child, out=rows).ravel(),
                learning_rates,
            )

    def _rates(self, rows: np.ndarray) -> np.ndarray:
        """Increment the update counts of a step's rows and return their learning rates."""
        prev_counts = self._n_seen.take(rows, mode="wrap")
        np.add.at(self._n_seen, rows, np.uint32(1))
        step_counts = self._n_seen.take(rows, mode="wrap")
        step_counts -= prev_counts
        denominator = np.sqrt(prev_counts)
        denominator += self._caution
        denominator += step_counts * 0.5
        return 1 / denominator.astype(np.float32)


def _compute_log_priors(child_masses: np.ndarray) -> np.ndarray:
    """Normalise child masses to log probabilities, clamping empty children to an epsilon to avoid log(0)."""
    child_masses = np.maximum(child_masses, 1e-12)
    return np.log(child_masses / child_masses.sum(axis=1, keepdims=True)).astype(
        np.float32
    )


def _hash_context_features(lagged_tokens: np.ndarray) -> np.ndarray:
    """Hash each context's tokens and index as ``chain`` does, mixing all feature types in a single call."""
    combined = np.empty((len(CONTEXTS), lagged_tokens.shape[1]), np.uint64)
    for feature_idx, (context, row) in enumerate(zip(CONTEXTS, combined)):
        np.multiply(lagged_tokens[context[0] - 1], GOLDEN_GAMMA, out=row)
        for n in context[1:]:
            row += lagged_tokens[n - 1]
            row *= GOLDEN_GAMMA
        row += feature_idx
    return mix64(combined).view(np.int64)


def _allocate_aligned(n_rows: int, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Allocate an uninitialised array, aligned so that each float32 row occupies exactly one cache line."""
    buffer = np.empty(
        n_rows * BRANCHING_FACTOR * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES,
        np.uint8,
    )
    return np.ndarray(
        (n_rows, BRANCHING_FACTOR),
        dtype,
        buffer,
        -buffer.ctypes.data % _CACHE_LINE_BYTES,
    )


@cache
def _compute_level_layout(depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return column vectors of each level's leaf bit shift and each internal level's first node ID in a full tree."""
    levels = np.arange(depth + 1)[:, None]
    return _CHILD_BITS * (depth - levels), (BRANCHING_FACTOR ** levels[:-1] - 1) // (
        BRANCHING_FACTOR - 1
    )


def _compute_logits(
    weights: np.ndarray, rows: np.ndarray, row_offsets: np.ndarray, buffer: np.ndarray
) -> tuple:
    """Sum each decision's weight rows. Return the logits and an equally sized scratch array, both views of ``buffer``.

    ``row_offsets`` holds the flat index of each row's first element. Most rows are not in the CPU cache, so
    reading one element of each prefetches many in parallel, whereas copying whole rows stalls on a few at a time.
    Indices never wrap; ``mode="wrap"`` only stops ``take`` from buffering its output.
    """
    n_decisions = rows.shape[1]
    logits = buffer[:n_decisions]
    scratch = buffer[n_decisions : 2 * n_decisions]
    for feature_idx in range(len(rows)):
        weights.take(row_offsets[feature_idx], mode="wrap")
        weights.take(
            rows[feature_idx],
            axis=0,
            out=scratch if feature_idx else logits,
            mode="wrap",
        )
        if feature_idx:
            logits += scratch
    return logits, scratch


def _to_unnormalised_probs(
    logits: np.ndarray, log_priors: np.ndarray, node: np.ndarray, scratch: np.ndarray
) -> np.ndarray:
    """Add the log priors to the logits and exponentiate in place, giving unnormalised child probabilities."""
    logits += log_priors.take(node, axis=0, out=scratch, mode="wrap")
    return np.exp(logits, out=logits)


def _iter_decisions(
    tree: ClassTree | WordTree,
    leaves: np.ndarray,
    history: np.ndarray,
    n_rows: int,
    batch_size: int,
) -> Iterator[tuple]:
    """Yield (batch slice, selected tokens, nodes, target children, weight rows) per token batch and tree level."""
    for block_start in range(0, len(leaves), _TOKENS_PER_BLOCK):
        features = tree.features(
            history[block_start : block_start + _TOKENS_PER_BLOCK].T.astype(
                np.uint64, order="C"
            )
        )
        for start in range(0, features.shape[1], batch_size):
            batch_slice = slice(block_start + start, block_start + start + batch_size)
            batch_features = features[:, start : start + batch_size]
            for selection, node, child in tree.paths(leaves[batch_slice]):
                yield batch_slice, selection, node, child, tree.rows(
                    batch_features, selection, node, n_rows
                )
