"""Near-duplicate embedding detection using multi-index hashing, with reranking on the original vectors.

Identical vectors are deduplicated first. Candidate search uses only the packed codes, and a full vector
is shuffled for exact cosine similarity only to the hash tables where it has a candidate. Tasks return counts and
a spanning forest instead of pairs, so shuffle size scales with the number of vectors rather than matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.llm.arrays import to_list_array, to_matrix
from pictopic.llm.binary_codes import BinaryEncoder
from pictopic.llm.components import connected_components, compute_star_edges
from pictopic.llm.frames import Materializer, durable, lookup_join
from pictopic.llm.tiles import PairBatches, compare_within_buckets
from pictopic.llm.vectors import (
    inner_products,
    sample_vectors,
    l2_normalise,
    filter_valid_vectors,
)
from pictopic.sources.filesystem import scratch_tables

# Substring width grows with the largest group, so that each bucket holds about this many unrelated vectors.
_VECTORS_PER_BUCKET = 32
_WIDTHS = range(8, 31)
_MATCH_SCHEMA = schemas.struct(
    node=schemas.LONG, root=schemas.LONG, n_linked=schemas.LONG
)


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    within: str | None = None,
    recall: float = 0.9995,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and, when ``within`` names a
    column, they have the same non-null value in it. The encoder is fitted on at most ``sample_size``
    vectors to retrieve ``recall`` of the pairs exactly at the threshold; recall is higher for more similar pairs.

    Rows rejected by ``filter_valid_vectors`` have no links and are kept. Rows with the same id get the
    same result. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    scoped_df = df.select(
        "vec_id", "embedding", (F.col(within) if within else F.lit(0)).alias("scope")
    )
    vectors = filter_valid_vectors(scoped_df.filter("scope IS NOT NULL"), "scope")
    with scratch_tables(df.sparkSession) as materialize:
        by_embedding = vectors.groupBy("scope", "embedding")
        distinct_df = materialize(
            by_embedding.agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
            )
        )
        matches = materialize(
            _find_matches(
                distinct_df, threshold, recall, sample_size, seed, materialize
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
        roots = connected_components(
            matches.filter("node != root").select("node", "root"), materialize
        )
        nodes_df = (
            distinct_df.withColumnRenamed("vec_id", "node")
            .join(link_counts, "node", "left")
            .join(roots, "node", "left")
        )
        linked_df = lookup_join(vectors, nodes_df, "scope", "embedding").select(
            "vec_id",
            (F.coalesce("n_linked", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
        result_df = lookup_join(
            df.select(F.col("vec_id").cast("long")), linked_df, "vec_id", how="left"
        ).fillna({"n_links": 0})
        component_id = F.coalesce("root", "vec_id")
        is_canonical = component_id.eqNullSafe(F.col("vec_id"))
        return durable(
            result_df.select(
                "vec_id",
                "n_links",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def _find_matches(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each matched vector's match count and local component root, per task."""
    sample = sample_vectors(distinct_df, sample_size, seed)
    if sample is None:
        return schemas.empty(distinct_df.sparkSession, _MATCH_SCHEMA)
    max_group_size = distinct_df.groupBy("scope").count().agg(F.max("count")).first()[0]
    width = min(
        max(math.ceil(math.log2(max_group_size / _VECTORS_PER_BUCKET)), _WIDTHS[0]),
        _WIDTHS[-1],
    )
    coder = BinaryEncoder.fit(sample, threshold, width, recall, seed)

    @F.arrow_udf("code array<long>, substrings array<int>")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes = coder.codes(to_matrix(embeddings))
        return pa.StructArray.from_arrays(
            [to_list_array(codes), to_list_array(coder.cut(codes))],
            ["code", "substrings"],
        )

    encoded_df = materialize(
        distinct_df.withColumn("coded", encode("embedding")).select(
            *distinct_df.columns, "coded.*"
        )
    )
    bucket = F.xxhash64("scope", "table", F.col("substrings")[F.col("table")]).alias(
        "bucket"
    )
    index_cols = ["vec_id", "scope", "code", "table", bucket]
    index_df = encoded_df.withColumn(
        "table", F.explode(F.sequence(F.lit(0), F.lit(coder.n_tables - 1)))
    ).select(*index_cols)
    candidates = compare_within_buckets(
        index_df,
        "vec_id",
        partial(_select_candidate_vectors, coder),
        "vec_id long, table int",
    )
    candidate_vectors = materialize(
        encoded_df.join(
            candidates.groupBy("vec_id").agg(F.collect_set("table").alias("tables")),
            "vec_id",
        )
    )
    rerank_df = candidate_vectors.withColumn("table", F.explode("tables")).select(
        *index_cols, "embedding", "n_copies"
    )
    return compare_within_buckets(
        rerank_df, "vec_id", partial(_rerank, coder, threshold), _MATCH_SCHEMA.toDDL()
    )


def _filter_candidate_pairs(
    coder: BinaryEncoder, rows: pa.RecordBatch, pairs: PairBatches
) -> PairBatches:
    """Yield pairs within the Hamming radius. Each pair is emitted once, in the first hash table where it collides."""
    codes = to_matrix(rows["code"]).view(np.uint64)
    table_ids = rows["table"].to_numpy()
    scope_ids = rows["scope"].dictionary_encode().indices.to_numpy()
    substrings = coder.cut(codes)
    for left, right in pairs:
        within_radius = (
            sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.int32)
                for word in codes.T
            )
            <= coder.radius
        )
        left, right = left[within_radius], right[within_radius]
        first_collision = (substrings[left] == substrings[right]).argmax(axis=1)
        should_emit = (
            (table_ids[left] == first_collision)
            & (table_ids[right] == first_collision)
            & (scope_ids[left] == scope_ids[right])
        )
        yield left[should_emit], right[should_emit]


def _select_candidate_vectors(
    coder: BinaryEncoder, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    """Return the ``vec_id`` and hash ``table`` of each row that belongs to a candidate pair."""
    has_candidate = np.zeros(len(rows), bool)
    pending_pairs = (
        (left[mask], right[mask])
        for left, right in pairs
        for mask in [~(has_candidate[left] & has_candidate[right])]
    )
    for left, right in _filter_candidate_pairs(coder, rows, pending_pairs):
        has_candidate[left] = has_candidate[right] = True
    return rows.select(["vec_id", "table"]).filter(has_candidate)


def _rerank(
    coder: BinaryEncoder, threshold: float, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    ids = rows["vec_id"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    vectors = l2_normalise(to_matrix(rows["embedding"]))
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    n_linked = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left, right in _filter_candidate_pairs(coder, rows, pairs):
        is_match = inner_products(vectors, left, vectors, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_linked, row_to_node[left], n_copies[right])
        np.add.at(n_linked, row_to_node[right], n_copies[left])
        left_roots = root[row_to_node[left]]
        right_roots = root[row_to_node[right]]
        old_roots, new_roots = compute_star_edges(
            left_roots[left_roots != right_roots],
            right_roots[left_roots != right_roots],
        )
        root[old_roots] = new_roots
        root = root[root]
    return pa.record_batch([nodes, nodes[root], n_linked], _MATCH_SCHEMA.names).filter(
        n_linked > 0
    )
