"""Inner-product nearest-neighbour search with randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is encoded as the sign bits of its rotated residual from the centroid, plus two correction
scalars. These give an unbiased estimate of any inner product and an error bound. Only vectors whose
upper bound reaches a query's k-th best exact score are reranked at full precision.

Every query block is compared with every index block in a bounded-size task, so recall does not
depend on the data being clustered. Only the small quantizer is sent to all executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.llm.arrays import (
    pack_bits,
    concat_ranges,
    run_offsets,
    to_list_array,
    to_matrix,
    unpack_bits,
)
from pictopic.llm.frames import durable
from pictopic.llm.vectors import (
    inner_products,
    random_rotation,
    sample_vectors,
    l2_normalise,
    filter_valid_vectors,
)
from pictopic.operators.relational import top_k

BLOCK_ROWS = 8192

_QUERIES_AT_ONCE = 64
_HITS = schemas.struct(
    query_id=schemas.LONG, rank=schemas.INT, vec_id=schemas.LONG, score=schemas.DOUBLE
)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a rotation with one output dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Fit a quantizer with at least ``min_bits`` bits, since the error scales as ``1 / sqrt(n_bits)``."""
        n_bits = 64 * math.ceil(max(sample.shape[1], min_bits) / 64)
        return cls(
            sample.mean(axis=0),
            random_rotation(np.random.default_rng(seed), sample.shape[1], n_bits),
        )

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Return the packed ``bits``, ``distance`` from the centroid and residual-to-code cosine (``alignment``)."""
        residuals = vectors - self.centre
        rotated = l2_normalise(residuals) @ self.rotation
        distance = np.linalg.norm(residuals, axis=1)
        alignment = np.where(
            distance > 0, np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]), 1
        )
        fields = [to_list_array(pack_bits(rotated > 0)), distance, alignment]
        return pa.StructArray.from_arrays(fields, ["bits", "distance", "alignment"])


class InnerProductEstimator:
    """Estimates inner products between unit-norm queries and quantized vectors."""

    def __init__(self, quantizer: Quantizer, codes: pa.StructArray) -> None:
        n_bits = quantizer.rotation.shape[1]
        distance = codes.field("distance").to_numpy()
        alignment = codes.field("alignment").to_numpy()
        self._quantizer = quantizer
        self._signs = (
            2 * unpack_bits(to_matrix(codes.field("bits"))).astype(np.float32).T - 1
        )
        self._scale = distance / alignment / math.sqrt(n_bits)
        self.deviation = distance * np.sqrt(
            np.maximum(1 / alignment**2 - 1, 0) / (n_bits - 1)
        )

    def estimate(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return an ``(n_queries, n_vectors)`` matrix. ``deviation`` bounds each column's standard error."""
        rotated = (unit_queries @ self._quantizer.rotation).astype(np.float32)
        return (unit_queries @ self._quantizer.centre)[:, None] + (
            rotated @ self._signs
        ) * self._scale


@dataclass(frozen=True)
class OneBitIndex:
    """Index of valid vectors, stored as ``vec_id``, ``embedding`` and ``code``. An empty index has no quantizer."""

    rows: DataFrame
    quantizer: Quantizer | None

    @classmethod
    def build(
        cls, df: DataFrame, min_bits: int = 256, sample_rows: int = 4096, seed: int = 0
    ) -> OneBitIndex:
        """Index all valid vectors. Only the centroid is fitted, on a sample of at most ``sample_rows`` rows."""
        vectors = filter_valid_vectors(df)
        sample = sample_vectors(vectors, sample_rows, seed)
        if sample is None:
            return cls(vectors, None)
        quantizer = Quantizer.fit(sample, min_bits, seed)

        @F.arrow_udf("bits array<long>, distance double, alignment double")
        def encode(embeddings: pa.Array) -> pa.Array:
            return quantizer.encode(to_matrix(embeddings))

        return cls(durable(vectors.withColumn("code", encode("embedding"))), quantizer)

    def search(self, queries: DataFrame, k: int, confidence: float = 3.0) -> DataFrame:
        """Return up to ``k`` neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Ties go to the smaller id, and a query never matches the row with its own ``vec_id``. Queries
        that fail ``filter_valid_vectors`` or differ from the index in dimension produce no rows. Other
        columns are ignored. The error bound is ``confidence`` standard deviations.
        """
        if self.quantizer is None:
            return schemas.empty(queries.sparkSession, _HITS)
        quantizer = self.quantizer
        valid_queries = filter_valid_vectors(
            queries.filter(F.size("embedding") == len(quantizer.centre))
        ).toDF("query_id", "query")
        query_block, all_query_blocks = _assign_blocks(valid_queries, "query_id")
        index_block, all_index_blocks = _assign_blocks(self.rows, "vec_id")
        left = valid_queries.withColumn("query_block", query_block).withColumn(
            "index_block", all_index_blocks
        )
        right = self.rows.withColumn("query_block", all_query_blocks).withColumn(
            "index_block", index_block
        )

        def search_block(block_queries: pa.Table, block_rows: pa.Table) -> pa.Table:
            return _search_block(quantizer, block_queries, block_rows, k, confidence)

        cogrouped = left.groupBy("query_block", "index_block").cogroup(
            right.groupBy("query_block", "index_block")
        )
        block_hits = cogrouped.applyInArrow(
            search_block, schemas.drop_fields(_HITS, "rank")
        )
        return top_k(
            block_hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
        ).select(*_HITS.names)


def _assign_blocks(df: DataFrame, identity: str) -> tuple[Column, Column]:
    """Return each row's hash block, and a generator column that replicates the other side across all blocks."""
    n_blocks = max(1, math.ceil(df.count() / BLOCK_ROWS))
    return F.pmod(F.hash(identity), F.lit(n_blocks)), F.explode(
        F.sequence(F.lit(0), F.lit(n_blocks - 1))
    )


def _search_block(
    quantizer: Quantizer,
    queries: pa.Table,
    index_rows: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``k`` rows of one index block for each query."""
    query_ids = queries["query_id"].to_numpy()
    vec_ids = index_rows["vec_id"].to_numpy()
    hits = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    if len(queries) and len(index_rows):
        query_vectors, vectors = (
            to_matrix(column).astype(np.float64)
            for column in (queries["query"], index_rows["embedding"])
        )
        estimator = InnerProductEstimator(
            quantizer, index_rows["code"].combine_chunks()
        )
        for start in range(0, len(query_vectors), _QUERIES_AT_ONCE):
            batch = query_vectors[start : start + _QUERIES_AT_ONCE]
            batch_ids = query_ids[start : start + _QUERIES_AT_ONCE]
            upper_bounds = (
                estimator.estimate(l2_normalise(batch))
                + confidence * estimator.deviation
            )
            upper_bounds *= np.linalg.norm(batch, axis=1, keepdims=True)
            upper_bounds[batch_ids[:, None] == vec_ids] = -np.inf
            query_idx, row_idx, scores = _rerank(batch, vectors, upper_bounds, k)
            order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
            top_idx = order[
                concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k
            ]
            hits.append(
                (
                    batch_ids[query_idx[top_idx]],
                    vec_ids[row_idx[top_idx]],
                    scores[top_idx],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )


def _rerank(
    queries: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact score of every pair that may be in the top ``k``.

    The rows with the highest upper bounds are scored first to set each query's pruning threshold.
    """
    shortlist_size = min(2 * k, len(vectors))
    shortlist_rows = np.argpartition(upper_bounds, -shortlist_size, axis=1)[
        :, -shortlist_size:
    ].ravel()
    shortlist_queries = np.repeat(np.arange(len(queries)), shortlist_size)
    shortlist_scores = inner_products(
        queries, shortlist_queries, vectors, shortlist_rows
    )
    shortlist_scores[upper_bounds[shortlist_queries, shortlist_rows] == -np.inf] = (
        -np.inf
    )
    thresholds = np.sort(shortlist_scores.reshape(-1, shortlist_size), axis=1)[
        :, -min(k, shortlist_size)
    ]
    is_candidate = upper_bounds >= thresholds[:, None]
    is_candidate[shortlist_queries, shortlist_rows] = True
    query_idx, row_idx = np.nonzero(is_candidate & (upper_bounds > -np.inf))
    scores = inner_products(queries, query_idx, vectors, row_idx)
    meets_threshold = scores >= thresholds[query_idx]
    return query_idx[meets_threshold], row_idx[meets_threshold], scores[meets_threshold]
