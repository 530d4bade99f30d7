"""Vector validation, bounded sampling for index training, and linear algebra helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.llm.arrays import to_matrix
from pictopic.llm.frames import durable
from pictopic.operators.relational import earliest

_VALUES_PER_CHUNK = 1 << 17


def filter_valid_vectors(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``extra_cols`` for each valid vector.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically smallest vector. Only vectors
    of the most common dimension are returned (the smaller dimension wins a tie).
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding", *extra_cols).filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped_df = durable(earliest(valid_df, ["vec_id"], ["embedding", *extra_cols]))
    mode_row = (
        deduped_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return (
        deduped_df.filter(F.size("embedding") == mode_row.length)
        if mode_row
        else deduped_df
    )


def sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> np.ndarray | None:
    """Return a deterministic uniform sample as a matrix, or None if there are no vectors."""
    sample = (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(max_rows)
        .select("embedding")
        .toArrow()
    )
    return to_matrix(sample["embedding"]).astype(np.float64) if len(sample) else None


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision. Zero rows stay zero."""
    vectors_f64 = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors_f64, axis=1, keepdims=True)
    return vectors_f64 / np.where(norms > 0, norms, 1)


def random_rotation(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    """Return a uniformly random matrix with ``n_in`` orthonormal rows of length ``n_out``."""
    q, r = np.linalg.qr(rng.standard_normal((n_out, n_in)))
    return (q * np.sign(np.diag(r))).T


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. Each depends only on its two vectors, so duplicates tie exactly."""
    products = np.empty(len(left_rows))
    chunk_size = max(1, _VALUES_PER_CHUNK // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products
