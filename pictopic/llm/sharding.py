"""Assign rows to shards by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level every child is scored as ``log(u) / weight``, where ``u`` is a hash of the row's key and
the child's name, and the highest score wins. A child is therefore selected in proportion to its weight,
which is the sum of its shards' weights. Each score depends only on its own child, so a row moves only into
or out of a subtree whose weight changed (Weil et al., "CRUSH", 2006). Everything runs in the JVM.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictopic.llm.frames import unique_column_name

# Each shard is split into this many independently numbered buckets, so that none is too large for one task.
RANGE_BUCKETS_PER_SHARD = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology. A shard with weight zero is drained and receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root of the topology to this shard."""
        return self.region, self.rack, self.number


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region moves
    rows into that region, and some of them land on the region's other shards.
    """
    racks = (shard_id // shards_per_rack for shard_id in range(n_shards))
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def shard_of(key: Column, shards: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Equal keys map to the same shard, as do all null keys."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Shard numbers must be distinct.")
    if not all(0 <= shard.weight < math.inf for shard in shards) or not any(
        shard.weight for shard in shards
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive."
        )
    active_shards = [shard for shard in shards if shard.weight]
    selected_node, parents = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in active_shards:
            weights[shard.path[:depth]] += shard.weight
        children = {parent: [] for parent in parents}
        for node, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"node": node, "name": json.dumps(path), "weight": weight}
            )
        level = _table_literal(
            list(children.values()),
            "array<array<struct<node:int,name:string,weight:double>>>",
        )
        selected_node, parents = _select_by_rendezvous_hash(
            level[selected_node], key, seed
        ), list(weights)
    return _table_literal([path[-1] for path in parents], "array<int>")[selected_node]


def _table_literal(value: list, schema: str) -> Column:
    """Encode a lookup table as a single literal, so the expression tree does not grow with the number of shards."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _select_by_rendezvous_hash(children: Column, key: Column, seed: int) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, child["name"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform) / child["weight"]).alias("draw"),
            child["node"].alias("node"),
        )

    return F.array_max(F.transform(children, score_child))["node"]


def with_slots(df: DataFrame, identity: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``slot``, a contiguous zero-based index within each ``shard``, ordered by a seeded hash of ``identity``.

    Hash buckets are counted first and then numbered in parallel, so no task processes a whole
    shard. Rows with the same identity, including nulls, get consecutive slots. ``df`` is read twice.
    """
    bucket_col = unique_column_name(df, "run")
    offset_col = unique_column_name(df, "start")
    row_hash = F.xxhash64(F.lit(seed), *identity)
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(row_hash, F.lit(RANGE_BUCKETS_PER_SHARD))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, bucket_offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(row_hash, *identity)
    )
    return (
        bucketed_df.join(offsets_df, ["shard", bucket_col])
        .withColumn("slot", F.col(offset_col) + row_number - 1)
        .drop(bucket_col, offset_col)
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    A skewed key is safe, since slots are distributed by ``identity``. Empty input gives empty output.
    """
    return with_slots(
        df.withColumn("shard", shard_of(F.col(key), shards, seed)), identity, seed
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
