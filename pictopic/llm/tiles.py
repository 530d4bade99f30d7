"""Skew-tolerant pairwise comparison within hash buckets of any size.

Each bucket is split into blocks, and each pair of blocks forms a tile that any task can process. Pairs exist
only as array indices inside that task, in bounded batches, and are never materialised as DataFrame rows.
Bucket size is not capped: every pair of rows in a bucket is compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import (
    segment_sums,
    offsets_to_segment_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from pictopic.llm.frames import broadcast_if_small, durable, lookup_join

BLOCK_WEIGHT = 512

_PAIRS_AT_ONCE = 1 << 14

# Batches of pairs, each given as arrays of left and right row indices.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_within_buckets(
    members_df: DataFrame,
    identity: str,
    compare_fn: Callable[[pa.RecordBatch, PairBatches], pa.RecordBatch],
    schema: str,
    weight: Column | int = 1,
    known: Column | None = None,
) -> DataFrame:
    """Apply ``compare_fn`` to batches of complete tiles and their pair indices, and return the combined results.

    ``members_df`` needs a long ``bucket`` column and is read twice. Each block's total weight is about
    ``BLOCK_WEIGHT``. Rows flagged as ``known`` to belong together are compared with the rest of their bucket
    but not with each other, so a large group with a few other rows takes linear time.
    """
    tiled_df = _replicate_to_tiles(members_df, identity, F.lit(weight), known)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (compare_fn(batch, _pairs(batch)) for batch in _rebatch_by_tile(batches))

    return (
        tiled_df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(compare_partition, schema)
    )


def _with_block_counts(
    members_df: DataFrame, weight: Column, known: Column | None
) -> DataFrame:
    """Add the block counts of each row's bucket as ``n_open`` and ``n_known``.

    Without ``known``, only the few multi-block buckets need a lookup, which avoids shuffling ``members_df``.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / BLOCK_WEIGHT)

    if known is None:
        large_buckets_df = durable(
            members_df.groupBy("bucket")
            .agg(count_blocks(F.lit(True)).alias("n_open"))
            .filter("n_open > 1")
        )
        joined_df = lookup_join(
            members_df, broadcast_if_small(large_buckets_df), "bucket", how="left"
        )
        return joined_df.fillna({"n_open": 1}).withColumn("n_known", F.lit(0))
    bucket_sizes_df = members_df.groupBy("bucket").agg(
        count_blocks(~known).alias("n_open"),
        count_blocks(known).alias("n_known"),
        F.count("*").alias("n_members"),
    )
    return lookup_join(
        members_df,
        bucket_sizes_df.filter("n_members > 1 AND n_open > 0").drop("n_members"),
        "bucket",
    )


def _replicate_to_tiles(
    members_df: DataFrame, identity: str, weight: Column, known: Column | None
) -> DataFrame:
    """Replicate each row to its tiles. ``side`` is -1 or 1 in a tile of two blocks, and 0 for a block paired with itself."""
    with_counts_df = _with_block_counts(members_df, weight, known)
    n_open = F.col("n_open")
    n_known = F.col("n_known")
    row_hash = F.xxhash64(identity)
    block = F.pmod(row_hash, n_open)
    n_partners = n_open + n_known
    if known is not None:
        block = F.when(known, n_open + F.pmod(row_hash, n_known)).otherwise(block)
        n_partners = F.when(known, n_open).otherwise(n_partners)
    exploded_df = with_counts_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.shiftleft(F.least(block, "partner"), 32) + F.greatest(block, "partner")
    side = F.signum(block - F.col("partner")).cast("byte")
    return exploded_df.select(
        *members_df.columns, tile.alias("tile"), side.alias("side")
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches that end on tile boundaries."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_tile_start = int(_tile_offsets(combined)[-2])
        if last_tile_start:
            yield combined[:last_tile_start]
        buffered = [combined[last_tile_start:]]
    yield from buffered


def _pairs(batch: pa.RecordBatch) -> PairBatches:
    offsets = _tile_offsets(batch)
    side = batch["side"].to_numpy()
    row_idx = np.arange(len(batch))
    tile_ids = offsets_to_segment_ids(offsets)
    tile_end = offsets[1:][tile_ids]
    n_right = segment_sums((side > 0).astype(np.int64), offsets)[tile_ids]
    n_partners = np.select([side < 0, side == 0], [n_right, tile_end - row_idx - 1], 0)
    for chunk in chunk_slices(n_partners, _PAIRS_AT_ONCE):
        yield np.repeat(row_idx[chunk], n_partners[chunk]), concat_ranges(
            tile_end[chunk] - n_partners[chunk], n_partners[chunk]
        )
