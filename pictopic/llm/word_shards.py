"""The within-class word predictor of the language model, stored as a table of shards.

Each shard holds the counts for a set of whole classes, and a weight table sized in proportion to its training
tokens. Classes share no tree nodes, so shards are trained and scored independently: word occurrences and their
histories are packed and shuffled to the owning shard. No task or broadcast ever holds the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import segment_sums, lengths_to_offsets, run_offsets
from pictopic.llm.frames import durable
from pictopic.llm.maxent import (
    BRANCHING_FACTOR,
    HISTORY_LENGTH,
    ClassTree,
    Trainer,
    WordTree,
    compute_log_gains,
)
from pictopic.llm.words import from_bytes

TOKENS_PER_SHARD = 250_000
TOKENS_PER_ROW = 8
PACKS = "shard int, n_uses long, uses binary"

_MIN_HASH_BITS = 12
# Most features of rare words occur only once, so use a smaller step size than for the class tree.
_CAUTION = 16.0
_USE = np.dtype(
    [("token", np.int64), ("history", np.uint32, HISTORY_LENGTH), ("row", np.int64)]
)
_SHARDS = "shard int, tokens binary, counts binary, weights binary"
_ROWS_PER_BLOCK = 1024
_SUM = np.dtype(
    [
        ("place", np.uint16),
        ("n_known", np.uint32),
        ("log_counts", np.float64),
        ("log_gain", np.float64),
    ]
)
_SUMS = "block long, sums binary"
_SCORED = "row long, n_known long, log_counts double, log_gain double"


def assign_classes_to_shards(tree: ClassTree) -> np.ndarray:
    """Return the shard id of each class, roughly balancing training tokens across shards."""
    return (
        lengths_to_offsets(tree.class_masses.astype(np.int64))[:-1] // TOKENS_PER_SHARD
    ).astype(np.int32)


def pack_occurrences(
    shard_of: np.ndarray,
    tokens: np.ndarray,
    history: np.ndarray,
    row_ids: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Serialize word occurrences into one ``PACKS`` row per shard. History hashes are truncated to 32 bits."""
    occurrences = np.empty(len(tokens), _USE)
    shard_ids = shard_of[tokens & len(shard_of) - 1]
    occurrences["token"], occurrences["history"], occurrences["row"] = (
        tokens,
        history >> 32,
        row_ids,
    )
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_of[-1])), kind="stable"
    )
    offsets = run_offsets(shard_ids[order])
    packed = from_bytes(
        occurrences.take(order).view(np.uint8), offsets * _USE.itemsize
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "n_uses": np.diff(offsets),
            "uses": packed,
        }
    )


def fit(
    tree: ClassTree, shard_of: np.ndarray, counts: DataFrame, packs: DataFrame
) -> DataFrame:
    """Train shards on all occurrences of the counted words that have no leaf of their own in the class tree."""
    words = counts.mapInArrow(
        partial(_assign_words_to_shards, tree, shard_of),
        "shard int, token long, count long",
    )
    train = partial(_train_shard, len(shard_of), TOKENS_PER_ROW)
    cogrouped = words.groupBy("shard").cogroup(packs.groupBy("shard"))
    return durable(
        cogrouped.applyInArrow(
            lambda shard_words, shard_packs: train(shard_words, shard_packs), _SHARDS
        )
    )


def score(shards: DataFrame, n_classes: int, packs: DataFrame) -> DataFrame:
    """Sum the shards' score contributions per ``row``. Hot shards are replicated and their packs salted to avoid skew.

    More shards mean more partial sums per text, so each shard packs its sums for a block of rows into one value.
    """
    replica_counts = packs.groupBy("shard").agg(
        F.ceil(F.sum("n_uses") / (2 * TOKENS_PER_SHARD)).alias("n_copies")
    )
    replica_ids = F.sequence(F.lit(0).cast("long"), F.col("n_copies") - 1)
    replicas = (
        shards.join(F.broadcast(replica_counts), "shard")
        .withColumn("copy", F.explode(replica_ids))
        .drop("n_copies")
    )
    salt = F.pmod(F.xxhash64("uses"), "n_copies").alias("copy")
    salted_packs = packs.join(F.broadcast(replica_counts), "shard").select(
        F.col("shard").alias("shard"), salt, "uses"
    )
    cogrouped = replicas.groupBy("shard", "copy").cogroup(
        salted_packs.groupBy("shard", "copy")
    )
    partial_sums = cogrouped.applyInArrow(
        lambda shard, shard_packs: _score_shard(n_classes, shard, shard_packs), _SUMS
    )
    return partial_sums.groupBy("block").applyInArrow(_sum_block_scores, _SCORED)


def _assign_words_to_shards(
    tree: ClassTree, shard_of: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["token"].to_numpy()
        class_ids = tree.leaves(tokens, tree.frequent.places(tokens)) - tree.first_class
        yield batch.filter(class_ids >= 0).add_column(
            0, "shard", pa.array(shard_of[class_ids[class_ids >= 0]])
        )


def _unpack_occurrences(packs: pa.Table) -> np.ndarray:
    """Deserialize the occurrences in a deterministic order, independent of shuffle order."""
    return np.frombuffer(b"".join(sorted(packs["uses"].to_pylist())), _USE)


def _train_shard(
    n_classes: int, tokens_per_row: int, words: pa.Table, packs: pa.Table
) -> pa.Table:
    words = words.sort_by("token")
    occurrences = _unpack_occurrences(packs)
    tokens = words["token"].to_numpy()
    counts = words["count"].to_numpy()
    tree = WordTree.of(tokens, counts, n_classes)
    hash_bits = max(_MIN_HASH_BITS, int(counts.sum() // tokens_per_row).bit_length())
    trainer = Trainer(
        tree,
        np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32),
        seed=0,
        caution=_CAUTION,
    )
    trainer.learn(tree.leaves(occurrences["token"]), occurrences["history"])
    arrays = {
        "tokens": tokens,
        "counts": counts,
        "weights": trainer.weights.astype(np.float16),
    }
    return pa.table(
        {"shard": words["shard"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _score_shard(n_classes: int, shard: pa.Table, packs: pa.Table) -> pa.Table:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(shard[name].to_pylist()), dtype)

    occurrences = _unpack_occurrences(packs)
    counts = read_array("counts", np.int64)
    tree = WordTree.of(read_array("tokens", np.int64), counts, n_classes)
    weights = (
        read_array("weights", np.float16)
        .astype(np.float32)
        .reshape(-1, BRANCHING_FACTOR)
    )
    leaves = tree.leaves(occurrences["token"])
    occurrences = occurrences.compress(leaves >= 0)
    leaves = leaves[leaves >= 0]
    offsets = run_offsets(occurrences["row"])
    sums, (block_ids, positions) = np.empty(len(offsets) - 1, _SUM), np.divmod(
        occurrences["row"][offsets[:-1]], _ROWS_PER_BLOCK
    )
    sums["place"], sums["n_known"] = positions, np.diff(offsets)
    sums["log_counts"] = segment_sums(np.log10(counts + 1)[leaves], offsets)
    sums["log_gain"] = segment_sums(
        compute_log_gains(tree, weights, leaves, occurrences["history"]), offsets
    ) / math.log(10)
    order = np.argsort(block_ids, kind="stable")
    offsets = run_offsets(block_ids[order])
    packed = from_bytes(sums.take(order).view(np.uint8), offsets * _SUM.itemsize).cast(
        pa.binary()
    )
    return pa.table({"block": block_ids[order[offsets[:-1]]], "sums": packed})


def _sum_block_scores(block: pa.Table) -> pa.Table:
    sums = np.frombuffer(b"".join(sorted(block["sums"].to_pylist())), _SUM)
    positions = sums["place"].astype(np.int64)
    unique_positions = np.flatnonzero(np.bincount(positions))
    n_known, log_counts, log_gain = (
        np.bincount(positions, sums[name])[unique_positions] for name in _SUM.names[1:]
    )
    row_ids = block["block"][0].as_py() * _ROWS_PER_BLOCK + unique_positions
    return pa.table(
        {
            "row": row_ids,
            "n_known": n_known.astype(np.int64),
            "log_counts": log_counts,
            "log_gain": log_gain,
        }
    )
