"""Score texts with a maximum-entropy language model trained on the corpus itself.

The model multiplies a token's add-one smoothed unigram probability by a context-dependent factor (see
``maxent``). It is a normalised distribution over the vocabulary plus one unknown token.

The class tree is trained for one epoch, split into rounds, using iterative parameter mixing (McDonald et al.,
2010): in each round, every task runs SGD from the same weights and the updates are averaged. These weights are
shipped to every task. The within-class words and their weights stay in a DataFrame (see ``word_shards``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.llm import word_shards
from pictopic.llm.arrays import segment_sums, offsets_to_segment_ids
from pictopic.llm.frames import durable, sparing_disk
from pictopic.llm.maxent import (
    ClassTree,
    Trainer,
    build_histories,
    compute_log_gains,
    choose_n_classes,
    to_float32,
)
from pictopic.llm.vocabulary import count_tokens, get_frequent_tokens, tokenize
from pictopic.llm.words import rebatch_by_text_size
from pictopic.session import lent_to_tasks
from pictopic.sources.filesystem import scratch_tables

TOKENS_PER_TRAINER = 3_500_000
MIN_HASH_BITS = 17
# Weight updates are averaged slice by slice, with at most this many updates per aggregation group.
FAN_IN = 64

_N_SLICES = 64
_CHANGES = "slice int, n_tokens long, change binary"
_SUMMED = ("n_tokens", "n_known", "log_counts", "log_gain")
_PARTLY_SCORED = "row long, doc_id long, n_tokens long, n_known long, log_counts double, log_gain double"

_Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the class tree, its hashed feature weights, the class-to-shard mapping and the word shards."""

    tree: ClassTree
    weights: np.ndarray
    shard_of: np.ndarray
    shards: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, n_rounds: int = 3, hash_bits: int | None = None
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, including duplicates. With empty input, every token is unknown.

        If ``hash_bits`` is not given, the weight table is sized from the corpus token count.
        """
        spark = docs.sparkSession
        with sparing_disk(spark), scratch_tables(spark) as materialize:
            token_counts = count_tokens(docs, materialize)
            tree = ClassTree.of(
                get_frequent_tokens(
                    token_counts, choose_n_classes(token_counts.count())
                )
            )
            weights = _train_class_weights(
                docs,
                tree,
                n_rounds,
                hash_bits or choose_hash_bits(tree.frequent.n_tokens),
            )
            shard_of = word_shards.assign_classes_to_shards(tree)
            with lent_to_tasks(
                spark, partial(_pack_occurrences, tree, shard_of)
            ) as pack_fn:
                occurrences = (
                    docs.select("text")
                    .filter(F.lit(n_rounds > 0))
                    .mapInArrow(pack_fn, word_shards.PACKS)
                )
                return cls(
                    tree,
                    weights,
                    shard_of,
                    word_shards.fit(tree, shard_of, token_counts, occurrences),
                )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``base_score`` and ``score`` are log10 probabilities of the full text under the add-one unigram model
        and this model, respectively. A null text is treated as empty and has one token. Rows with duplicate or
        null IDs are scored independently. Other columns are ignored, and empty input gives an empty result.
        """
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        frequent = self.tree.frequent
        spark = docs.sparkSession
        with sparing_disk(spark), scratch_tables(spark) as materialize:
            with lent_to_tasks(
                spark, partial(_score_partition, self.tree, self.weights, self.shard_of)
            ) as score_fn:
                partial_scores = materialize(
                    texts.mapInArrow(score_fn, f"{_PARTLY_SCORED}, {word_shards.PACKS}")
                )
            class_scores = partial_scores.filter("shard IS NULL").select(
                "row", "doc_id", *_SUMMED
            )
            word_scores = word_shards.score(
                self.shards,
                len(self.shard_of),
                partial_scores.filter("shard IS NOT NULL"),
            )
            grouped = class_scores.unionByName(
                word_scores, allowMissingColumns=True
            ).groupBy("row")
            totals = grouped.agg(
                F.max("doc_id").alias("doc_id"),
                *(F.sum(name).alias(name) for name in _SUMMED),
            )
            base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
                frequent.smoothed_total
            )
            scored = totals.select(
                "doc_id",
                "n_tokens",
                "n_known",
                F.lit(frequent.n_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (base_score + F.col("log_gain")).alias("score"),
            )
            return durable(scored)


def choose_hash_bits(n_tokens: int) -> int:
    """Return the number of hash bits for the class tree's weight table.

    The table doubles for every 8x increase in tokens. It grows slowly because it is shipped to every task.
    """
    return max(MIN_HASH_BITS, 11 + math.ceil(n_tokens.bit_length() / 3))


def _train_class_weights(
    docs: DataFrame, tree: ClassTree, n_rounds: int, hash_bits: int
) -> np.ndarray:
    """Train the class tree's weights. The cluster holds only one version of them at a time."""
    weights = tree.new_weights(hash_bits)
    # Each task returns a full-size update, so give it more tokens when the weight table is larger.
    tokens_per_trainer = TOKENS_PER_TRAINER << max(0, hash_bits - MIN_HASH_BITS - 2)
    n_trainers = max(
        1, math.ceil(tree.frequent.n_tokens / max(n_rounds, 1) / tokens_per_trainer)
    )
    for round_idx in range(n_rounds):
        round_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_rounds)) == round_idx
        ).select("text")
        with lent_to_tasks(
            docs.sparkSession, partial(_train_partition, tree, weights, round_idx)
        ) as train_fn:
            updates = _tree_average_updates(
                round_docs.coalesce(n_trainers).mapInArrow(train_fn, _CHANGES),
                n_trainers,
            ).toArrow()
        for slice_idx, update in zip(updates["slice"].to_pylist(), updates["change"]):
            weights.reshape(_N_SLICES, -1)[slice_idx] += np.frombuffer(
                update.as_buffer(), np.float16
            )
    return weights


def _tokenize_batches(tree: ClassTree, batches: _Batches) -> Iterator[tuple]:
    """Rebatch by text size and yield each batch with its tokens, their frequent-token indices and the text offsets."""
    for batch in rebatch_by_text_size(batches):
        tokens, offsets = tokenize(batch["text"])
        yield batch, tokens, tree.frequent.places(tokens), offsets


def _train_partition(
    tree: ClassTree, start: np.ndarray, n_earlier_rounds: int, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Train on one partition from the ``start`` weights and yield the weight update in slices.

    Updates from later rounds are scaled down so that all texts contribute about equally.
    """
    trainer = Trainer(tree, start, seed=n_earlier_rounds)
    n_tokens = 0
    for _, tokens, frequent_indices, offsets in _tokenize_batches(tree, batches):
        trainer.learn(
            tree.leaves(tokens, frequent_indices), build_histories(tokens, offsets)
        )
        n_tokens += len(tokens)
    for slice_idx, (new, old) in enumerate(
        zip(np.split(trainer.weights, _N_SLICES), np.split(start, _N_SLICES))
    ):
        update = (
            ((new - old) / math.sqrt(1 + n_earlier_rounds)).astype(np.float16).tobytes()
        )
        if n_tokens:
            yield pa.record_batch(
                {
                    "slice": np.int32([slice_idx]),
                    "n_tokens": [n_tokens],
                    "change": [update],
                }
            )


def _tree_average_updates(updates: DataFrame, n_partitions: int) -> DataFrame:
    """Average the per-task weight updates by tree aggregation, returning one row per slice."""
    averaged = updates.withColumn("part", F.spark_partition_id())
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        grouped = averaged.withColumn("part", F.col("part") % n_partitions).groupBy(
            "part", "slice"
        )
        averaged = grouped.applyInArrow(_average_group, averaged.schema)
    return averaged


def _average_group(group: pa.Table) -> pa.Table:
    n_tokens = group["n_tokens"].to_numpy()
    updates = np.stack(
        [np.frombuffer(update, np.float16) for update in group["change"].to_pylist()]
    )
    mean = np.average(updates, axis=0, weights=n_tokens).astype(np.float16).tobytes()
    return pa.table(
        [group["slice"][:1], [n_tokens.sum()], [mean], group["part"][:1]],
        group.column_names,
    )


def _pack_occurrences(
    tree: ClassTree, shard_of: np.ndarray, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Pack every occurrence of a rare word, i.e. one without its own leaf in the class tree, for the word shards."""
    for _, tokens, frequent_indices, offsets in _tokenize_batches(tree, batches):
        rare_indices = np.flatnonzero(tree.own_leaves[frequent_indices] < 0)
        yield word_shards.pack_occurrences(
            shard_of,
            tokens[rare_indices],
            build_histories(tokens, offsets)[rare_indices],
        )


def _score_partition(
    tree: ClassTree, weights: np.ndarray, shard_of: np.ndarray, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score under a unique ``row`` ID, plus packed rare words for the shards to score."""
    log_counts = np.append(np.log10(tree.frequent.counts + 1), 0) * (
        tree.own_leaves >= 0
    )
    weights = to_float32(weights)
    next_row_id = TaskContext.get().partitionId() << 33
    for batch, tokens, frequent_indices, offsets in _tokenize_batches(tree, batches):
        leaves = tree.leaves(tokens, frequent_indices)
        history = build_histories(tokens, offsets)
        row_ids = next_row_id + np.arange(len(batch))
        rare_indices = np.flatnonzero(leaves >= tree.first_class)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        partial_scores = {
            "row": row_ids,
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": segment_sums(log_counts[frequent_indices], offsets),
            "log_gain": segment_sums(
                compute_log_gains(tree, weights, leaves, history), offsets
            )
            / math.log(10),
        }
        occurrences = word_shards.pack_occurrences(
            shard_of,
            tokens[rare_indices],
            history[rare_indices],
            row_ids[offsets_to_segment_ids(rare_offsets)],
        )
        yield from pa.concat_tables(
            [pa.table(partial_scores), pa.table(occurrences)], promote_options="default"
        ).to_batches()
        next_row_id += len(batch)
