"""Exact corpus-wide token counts, and a frequent-token subset small enough to ship to every task.

A text is tokenized into its words, ASCII-lowercased, followed by an end-of-text token. Each word token is a
64-bit hash whose low bits depend only on the word's last two bytes, so rare words can be grouped by suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictopic.llm.arrays import HashIndex, run_offsets, hash_to_slots
from pictopic.llm.frames import Materializer, durable
from pictopic.llm.words import Words, rebatch_by_text_size

ENDING_BITS = 9
N_ENDINGS = 1 << ENDING_BITS
END = 0
MAX_FREQUENT = 1 << 18

_PORTIONS_PER_COUNT = 32


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and their offsets. A null or empty text yields only ``END``."""
    words = Words.of(texts)
    suffixes = words.content[words.ends - 1].astype(np.uint64) << 8
    suffixes |= words.content[words.ends - 2] * (words.ends - words.starts > 1)
    tokens = words.hashes().view(np.int64) << ENDING_BITS | hash_to_slots(
        suffixes, ENDING_BITS
    )
    return np.insert(tokens, words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


@dataclass(frozen=True)
class FrequentTokens:
    """Up to ``MAX_FREQUENT`` sorted tokens with their counts, plus per-class totals over the full vocabulary."""

    tokens: np.ndarray
    counts: np.ndarray
    n_by_class: np.ndarray
    n_distinct_by_class: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The total number of token occurrences."""
        return int(self.n_by_class.sum())

    @property
    def smoothed_total(self) -> int:
        """The total count after add-one smoothing, including one for the unknown token."""
        return self.n_tokens + int(self.n_distinct_by_class.sum()) + 1

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in ``self.tokens``, or ``len(self.tokens)`` if it is not found."""
        return self._index.places(tokens, missing=len(self.tokens))

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.tokens)


def count_tokens(docs: DataFrame, materialize: Materializer = durable) -> DataFrame:
    """Return the ``count`` of each ``token``. Map-side pre-aggregation keeps frequent words from becoming hot keys."""
    partial_counts = docs.select("text").mapInArrow(_count, "token long, count long")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for token_chunks in batched(
        (tokenize(batch["text"])[0] for batch in rebatch_by_text_size(batches)),
        _PORTIONS_PER_COUNT,
    ):
        tokens = np.concatenate(token_chunks)
        tokens.sort()
        offsets = run_offsets(tokens)
        yield pa.record_batch(
            {"token": tokens[offsets[:-1]], "count": np.diff(offsets)}
        )


def get_frequent_tokens(counts: DataFrame, n_classes: int) -> FrequentTokens:
    """Collect the most frequent tokens and per-class totals. A small histogram gives the cutoff without a global sort.

    A token's class is its low bits: the suffix hash, plus part of the word hash if ``n_classes`` exceeds ``N_ENDINGS``.
    """
    bucket = F.floor(F.log2("count") * 8)
    histogram = counts.groupBy(bucket.alias("level")).agg(
        F.count("*").alias("n"), F.min("count").alias("least")
    )
    cumulative_df = histogram.withColumn(
        "n", F.sum("n").over(Window.orderBy(F.desc("level")))
    )
    min_count = (
        cumulative_df.filter(F.col("n") <= MAX_FREQUENT).agg(F.min("least")).first()[0]
    )
    frequent = (
        counts.filter(F.col("count") >= F.lit(min_count)).toArrow().sort_by("token")
    )
    totals = np.zeros((2, n_classes), np.int64)
    for class_id, *sums in (
        counts.groupBy(F.pmod("token", F.lit(n_classes)))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        totals[:, class_id] = sums
    return FrequentTokens(
        frequent["token"].to_numpy(), frequent["count"].to_numpy(), *totals
    )
