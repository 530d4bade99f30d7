"""Near-duplicate document detection with b-bit MinHash.

1. Compute a signature for every text in one pass, and deduplicate identical shingle sets.
2. Select sets that share an LSH bucket as candidates. Only their texts are read again.
3. Compare each candidate with one leader: the best-connected member of any of its buckets. This
   resolves most of a duplicate group, however large, in linear time.
4. Treat a bucket as unresolved if its members do not all have the same leader. Prune members with too
   many unique shingles to match any other, such as documents that only share a passage. Compare the
   rest pairwise in tiles.
5. Compute the connected components of the resulting edges.

Each pair's similarity is first estimated from the packed signatures. An edge is added only if the full
shingle sets confirm the match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import segment_sums, mix64, to_list_array, to_matrix
from pictopic.llm.components import EDGE_SCHEMA, connected_components
from pictopic.llm.frames import (
    Materializer,
    broadcast_if_small,
    durable,
    lookup_join,
    unique_column_name,
)
from pictopic.llm.minhash import MinHash
from pictopic.llm.tiles import PairBatches, compare_within_buckets
from pictopic.llm.words import rebatch_by_text_size, text_chunk_slices
from pictopic.operators.relational import earliest, deduplicate_wide_rows, top_k
from pictopic.sources.filesystem import scratch_tables

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint array<long>, signature array<long>, buckets array<long>"
# When sizing tiles, this many shingles count as one additional row.
_SHINGLES_PER_WEIGHT = 1000

_Batches = Iterable[pa.RecordBatch]


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for every row.

    Texts are compared in full. Rows with a null id, a null text or no words match nothing and are
    kept. Rows that share an id are treated as one document, which can match through any of its
    texts. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            texts.mapInArrow(partial(_compute_signatures, method), _SIGNATURE_SCHEMA)
        )
        is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = materialize(
            earliest(
                signatures.filter(is_eligible), ["fingerprint"], ["doc_id", "text_hash"]
            )
        )
        representatives = distinct_sets.select(
            "fingerprint", F.col("doc_id").alias("root")
        )
        exact_duplicates = lookup_join(
            signatures.filter(is_eligible), representatives, "fingerprint"
        ).filter("doc_id != root")
        edges = exact_duplicates.select("doc_id", "root").union(
            _find_duplicate_edges(
                _find_candidates(distinct_sets, texts, materialize), method, materialize
            )
        )
        roots = connected_components(edges, materialize).toDF("doc_id", "root")
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        with_roots = lookup_join(signatures, roots, "doc_id", how="left")
        return durable(
            with_roots.select(
                "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
            )
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one full row per near-duplicate group: the one with the smallest id, breaking ties by text."""
    components = find_near_duplicates(docs, method).filter("doc_id IS NOT NULL")
    id_counts = components.groupBy("doc_id", "kept").count()
    affected_ids = durable(id_counts.filter("NOT kept OR count > 1").drop("count"))
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(affected_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(docs, "place")
    first_per_id = top_k(
        repeated_id_docs, ["doc_id"], [F.asc_nulls_last("text")], 1, rank_col
    ).drop(rank_col)
    return unaffected_docs.union(first_per_id).select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _compute_signatures(method: MinHash, batches: _Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        values, offsets = method.shingles(batch["text"])
        min_hashes = method.minima(values, offsets)
        fingerprint = np.stack(
            [segment_sums(values, offsets), segment_sums(mix64(values), offsets)],
            axis=1,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "fingerprint": to_list_array(fingerprint),
                "signature": to_list_array(method.signatures(min_hashes)),
                "buckets": to_list_array(method.buckets(min_hashes)),
            }
        )


def _find_candidates(
    distinct_sets: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the sets that share a bucket, with their text, ``shared`` buckets and those buckets' total size."""
    members = distinct_sets.select("text_hash", F.explode("buckets").alias("bucket"))
    collisions = lookup_join(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    shared_buckets = collisions.groupBy("text_hash").agg(
        F.collect_list("bucket").alias("shared"), F.sum("count").alias("reach")
    )
    candidates = materialize(
        distinct_sets.drop("fingerprint").join(shared_buckets, "text_hash")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).drop("doc_id")
    return materialize(
        candidates.join(
            deduplicate_wide_rows(candidate_texts, ["text_hash"]), "text_hash"
        )
    )


def _find_duplicate_edges(
    candidates: DataFrame, method: MinHash, materialize: Materializer
) -> DataFrame:
    """Return enough verified edges to connect every matching pair of candidates."""
    members = candidates.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "reach",
        F.explode("shared").alias("bucket"),
    )
    leader_matches = materialize(_assign_to_leaders(candidates, members, method))
    unresolved = materialize(_find_unresolved_members(members, leader_matches))
    viable_members = _prune_by_overlap_bound(unresolved, candidates, method)
    details = candidates.select("text_hash", "signature", "buckets", "text")
    pairwise_edges = compare_within_buckets(
        materialize(viable_members).join(details, "text_hash"),
        "text_hash",
        partial(_verify_pairs, method),
        EDGE_SCHEMA,
        weight=1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT,
        known=F.col("party") == F.col("main_party"),
    )
    return leader_matches.select("doc_id", "root").union(pairwise_edges)


def _leader_priority() -> Column:
    return F.struct("reach", "text_hash")


def _assign_to_leaders(
    candidates: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Return the candidates that match their leader, with the leader's id as ``root``."""
    with_leaders = lookup_join(
        members,
        members.groupBy("bucket").agg(F.max(_leader_priority()).alias("leader")),
        "bucket",
    )
    assignments = (
        with_leaders.groupBy("text_hash")
        .agg(F.max("leader")["text_hash"].alias("leader"))
        .filter("leader != text_hash")
    )
    details = candidates.select("text_hash", "doc_id", "signature", "text")
    leaders = details.toDF("leader", "root", "leader_signature", "leader_text")
    pairs = lookup_join(details.join(assignments, "text_hash"), leaders, "leader")
    return pairs.mapInArrow(
        partial(_match_leaders, method), "text_hash long, doc_id long, root long"
    )


def _match_leaders(method: MinHash, batches: _Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        likely_pairs = batch.filter(
            method.promising(
                to_matrix(batch["signature"]), to_matrix(batch["leader_signature"])
            )
        )
        is_match = map(
            method.confirms,
            _iter_shingle_sets(method, likely_pairs["text"]),
            _iter_shingle_sets(method, likely_pairs["leader_text"]),
        )
        yield likely_pairs.select(["text_hash", "doc_id", "root"]).filter(
            np.fromiter(is_match, bool)
        )


def _iter_shingle_sets(method: MinHash, texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in text_chunk_slices(texts):
        values, offsets = method.shingles(texts[chunk])
        yield from np.split(values, offsets[1:-1])


def _find_unresolved_members(
    members: DataFrame, leader_matches: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple clusters (``party``: a leader and its matches)."""
    with_roots = members.join(
        leader_matches.select("text_hash", "root"), "text_hash", "left"
    )
    clustered = with_roots.withColumn("party", F.coalesce("root", "doc_id"))
    bucket_stats = clustered.groupBy("bucket").agg(
        (F.min("party") != F.max("party")).alias("disputed"),
        F.max_by("party", _leader_priority()).alias("main_party"),
        F.min("n_shingles").alias("n_fewest"),
    )
    unresolved = lookup_join(clustered, bucket_stats.filter("disputed"), "bucket")
    return unresolved.select(
        "bucket", "text_hash", "n_shingles", "party", "main_party", "n_fewest"
    )


def _prune_by_overlap_bound(
    unresolved: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Drop members that cannot match. ``n_shared``, the count of non-unique shingles, bounds any intersection."""
    texts = candidates.select("text_hash", "text").join(
        unresolved, "text_hash", "left_semi"
    )
    shingles = texts.mapInArrow(
        partial(_explode_shingles, method), "text_hash long, shingle long"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("text_hash").alias("text_hash")
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("text_hash")
        .agg(F.count("*").alias("n_private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    with_bounds = unresolved.join(unique_counts, "text_hash", "left").withColumn(
        "n_shared", n_shared
    )
    return with_bounds.filter(
        method.suffices(
            F.col("n_shared"), F.col("n_shingles"), F.greatest("n_shared", "n_fewest")
        )
    )


def _explode_shingles(method: MinHash, batches: _Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        values, offsets = method.shingles(batch["text"])
        text_hashes = np.repeat(batch["text_hash"].to_numpy(), np.diff(offsets))
        yield pa.record_batch(
            {"text_hash": text_hashes, "shingle": values.view(np.int64)}
        )


def _verify_pairs(
    method: MinHash, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between clusters, checking each pair only in its first shared band."""
    cluster, n_shingles, n_shared, bucket = (
        rows[name].to_numpy() for name in ("party", "n_shingles", "n_shared", "bucket")
    )
    signatures = to_matrix(rows["signature"])
    buckets = to_matrix(rows["buckets"])
    shingle_sets = list(_iter_shingle_sets(method, rows["text"]))
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for left, right in pairs:
        can_match = method.suffices(
            np.minimum(n_shared[left], n_shared[right]),
            n_shingles[left],
            n_shingles[right],
        )
        can_match &= cluster[left] != cluster[right]
        left, right = left[can_match], right[can_match]
        first_shared_bucket = buckets[
            left, (buckets[left] == buckets[right]).argmax(axis=1)
        ]
        is_likely = (first_shared_bucket == bucket[left]) & method.promising(
            signatures[left], signatures[right]
        )
        for i, j in zip(left[is_likely].tolist(), right[is_likely].tolist()):
            pair_roots = find_root(int(cluster[i])), find_root(int(cluster[j]))
            if pair_roots[0] != pair_roots[1] and method.confirms(
                shingle_sets[i], shingle_sets[j]
            ):
                parents[max(pair_roots)] = min(pair_roots)
    nodes, roots = (
        pa.array(list(ids), pa.int64()) for ids in (parents.keys(), parents.values())
    )
    return pa.record_batch({"node": nodes, "root": roots})
