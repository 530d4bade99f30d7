"""A fastText-style quality classifier using subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word, word bigram and character n-gram of a text is hashed to a learned embedding. The mean
embedding feeds a softmax layer, and both are trained jointly with stochastic gradient descent. Case
and punctuation are preserved because they are strong signals of text quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import (
    MemoCache,
    chain,
    segment_sums,
    offsets_to_segment_ids,
    concat_ranges,
    sigmoid,
    hash_to_slots,
)
from pictopic.llm.labelled import SamplingConfig
from pictopic.llm.words import Words, to_code_points, map_text_chunks, text_chunk_slices

# Minimum score for a text to be classified as high quality.
THRESHOLD = 0.5
BUCKET_BITS = 19
CHAR_NGRAM_SIZES = (2, 3, 4)

# This feature occurs once per text, so it carries more weight in shorter texts.
_END_OF_TEXT = 0
# All repeated-word bigrams share one feature, so repetition need not be learned separately for each word.
_REPEATED_WORD = 1
_CACHE_BITS = 20
_FEATURE_CHUNK_BYTES = 1 << 16


def _hash_word_features(
    words: Words, hashes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' word and character n-gram buckets, and each bucket's position in ``indices``."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("<", words.spelled(indices), ">", "")
    )
    code_points, positions = code_points.astype(np.uint64), np.arange(len(indices))
    features = [hashes[indices]]
    word_ids = [positions]
    for n in CHAR_NGRAM_SIZES:
        ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
        starts = concat_ranges(offsets[:-1], ngram_counts)
        features.append(chain(*(code_points[starts + shift] for shift in range(n))))
        word_ids.append(np.repeat(positions, ngram_counts))
    return hash_to_slots(np.concatenate(features), BUCKET_BITS), np.concatenate(
        word_ids
    )


def _hash_bigram_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the bucket of the bigram formed by each word and its predecessor in the same text."""
    previous = np.roll(hashes, 1)
    previous[words.offsets[words.offsets < len(hashes)]] = 0
    return np.where(
        previous == hashes,
        _REPEATED_WORD,
        hash_to_slots(chain(previous, hashes), BUCKET_BITS),
    )


def extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in text_chunk_slices(texts, _FEATURE_CHUNK_BYTES):
        words = Words.of(texts[chunk], lower=False)
        hashes = words.hashes()
        word_text_ids = offsets_to_segment_ids(words.offsets)
        text_ids = np.arange(len(words.offsets) - 1)
        word_buckets, word_ids = _hash_word_features(
            words, hashes, np.arange(len(hashes))
        )
        feature_buckets = np.concatenate(
            [
                word_buckets,
                _hash_bigram_features(words, hashes),
                np.full_like(text_ids, _END_OF_TEXT),
            ]
        )
        feature_text_ids = np.concatenate(
            [word_text_ids[word_ids], word_text_ids, text_ids]
        )
        keys, counts = np.unique(
            feature_text_ids << BUCKET_BITS | feature_buckets, return_counts=True
        )
        split_points = np.searchsorted(keys, text_ids[1:] << BUCKET_BITS)
        for text_buckets, text_counts in zip(
            np.split(keys % (1 << BUCKET_BITS), split_points),
            np.split(counts, split_points),
        ):
            yield text_buckets.astype(np.int32), (
                text_counts / text_counts.sum()
            ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that stores each bucket's embedding projected to the log-odds of label 1.

    Mean pooling and the output layer are both linear, so scores match the full network at an eighth of the size.
    """

    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        dimension: int = 8,
        n_steps: int = 10_000,
        embedding_lr: float = 60.0,
        output_lr: float = 0.3,
    ) -> QualityModel:
        """Train on a bounded sample, one text per step, with learning rates that decay linearly to zero.

        The embeddings need a higher learning rate because each receives only a fraction of a text's gradient.
        With no labelled texts, the model scores every text 0.5.
        """

        def train_log_odds(texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray]:
            learning_rates = embedding_lr, output_lr
            embeddings, output_weights = train_network(
                texts, targets, dimension, n_steps, *learning_rates, sampling.seed
            )
            return (embeddings @ (output_weights[:, 1] - output_weights[:, 0]),)

        return cls(*sampling.train(docs, labels, train_log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed over the full text. A null text is treated as empty."""

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_chunk = partial(
                _scores, self.log_odds, MemoCache(_CACHE_BITS, (np.float32, 2))
            )
            return (map_text_chunks(score_chunk, texts) for texts in batches)

        return quality(text)


def train_network(
    texts: pa.Array,
    targets: np.ndarray,
    dimension: int,
    n_steps: int,
    embedding_lr: float,
    output_lr: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with SGD and return the bucket embeddings and the softmax weights for classes 0 and 1."""
    features = list(extract_features(texts))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimension), np.float32)
    output_weights = rng.normal(0, dimension**-0.5, (dimension, 2)).astype(np.float32)
    for step, example_idx in enumerate(
        np.resize(rng.permutation(len(features)), n_steps if features else 0)
    ):
        (buckets, frequencies), lr_scale = features[example_idx], 1 - step / n_steps
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output_weights
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[int(targets[example_idx])] -= 1
        embeddings[buckets] = (
            vectors
            - frequencies[:, None]
            @ (lr_scale * embedding_lr * output_weights @ grad_logits)[None]
        )
        output_weights -= lr_scale * output_lr * np.outer(mean_embedding, grad_logits)
    return embeddings, output_weights


def _scores(log_odds: np.ndarray, memo: MemoCache, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, lower=False)
    hashes = words.hashes()

    def sum_and_count(indices: np.ndarray) -> np.ndarray:
        buckets, word_ids = _hash_word_features(words, hashes, indices)
        return np.stack(
            [np.bincount(word_ids, log_odds[buckets]), np.bincount(word_ids)], axis=1
        )

    sums, counts = memo.get(hashes, sum_and_count).T.astype(np.float64)
    total = (
        segment_sums(
            sums + log_odds[_hash_bigram_features(words, hashes)], words.offsets
        )
        + log_odds[_END_OF_TEXT]
    )
    return pa.array(sigmoid(total / (segment_sums(counts + 1, words.offsets) + 1)))
