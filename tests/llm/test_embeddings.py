"""Tests for nearest-neighbour search and embedding deduplication against brute-force inner products."""

import numpy as np
import pyarrow as pa

from pictopic.llm import neighbours, queries, tiles
from pictopic.llm.binary_codes import BinaryEncoder, learn_rotation
from pictopic.llm.embedding_duplicates import find_embedding_duplicates
from pictopic.llm.neighbours import InnerProductEstimator, OneBitIndex, Quantizer
from pictopic.llm.vectors import l2_normalise
from tests.helpers import (
    assert_rows_equal,
    run_sql,
    get_sample_dir,
    collect_sorted_rows,
)
from tests.llm.helpers import (
    embeddings,
    find_connected_components,
    with_conflicting_columns,
)

DIMENSION = 24
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * DIMENSION,
    [1.0],
    *([1.0] * (DIMENSION - 1) + [invalid] for invalid in (None, np.nan, np.inf)),
]


def test_search_across_blocks_handles_ties_invalid_rows_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0.3, 1, (400, DIMENSION)) * rng.lognormal(0, 0.5, (400, 1))
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    rows = [
        *enumerate(vectors),
        (7, vectors[7]),
        (None, vectors[1]),
        *enumerate(INVALID_EMBEDDINGS, 1000),
    ]
    df = with_conflicting_columns(embeddings(spark, rows))
    expected = []
    for query_id in range(0, 400, 2):
        scores = (vectors.astype(np.float64) * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    assert_rows_equal(
        OneBitIndex.build(df).search(df.filter("vec_id % 2 = 0"), k=5, confidence=5),
        expected,
    )


def test_search_handles_fewer_than_k_candidates_and_empty_index(spark):
    df = embeddings(spark, [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [0.5, 0.5])])
    assert_rows_equal(
        OneBitIndex.build(df).search(df.filter("vec_id = 0"), k=20),
        [(0, 1, 2, 0.5), (0, 2, 1, -2.0)],
    )
    assert OneBitIndex.build(embeddings(spark, [])).search(df, k=20).count() == 0


def test_nearest_neighbours_query_has_high_recall_against_exact_sql(spark):
    sample_dir = get_sample_dir("sf0.1")
    actual = set(
        collect_sorted_rows(
            queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
        )
    )
    exact = set(
        collect_sorted_rows(
            run_sql(sample_dir, queries.EXACT_NEIGHBOURS_SQL).select(
                ["query_id", "vec_id"]
            )
        )
    )
    assert len(actual) == len(exact) and len(actual & exact) >= 0.99 * len(exact)


def test_inner_product_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 2, (500, 64))
    unit_queries = l2_normalise(rng.normal(size=(100, 64)))
    quantizer = Quantizer.fit(vectors, min_bits=256, seed=0)
    codes = quantizer.encode(vectors)
    assert (
        codes.field("bits").type == pa.list_(pa.int64()) and len(codes[0]["bits"]) == 4
    )
    estimator = InnerProductEstimator(quantizer, codes)
    errors = (
        estimator.estimate(unit_queries) - unit_queries @ vectors.T
    ) / estimator.deviation
    assert (
        abs(errors.mean()) < 0.02
        and 0.8 < errors.std() < 1.05
        and (abs(errors) < 3).mean() > 0.995
    )


def test_duplicates_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, DIMENSION))[
        np.maximum(rng.integers(-40, 60, 400), 0)
    ]
    vectors = (
        centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.4, (400, 1))
    ).astype(np.float32)
    vectors[:30] = vectors[30]
    labels = rng.integers(2, size=400)
    rows = [
        (vec_id, vector, int(labels[vec_id])) for vec_id, vector in enumerate(vectors)
    ]
    singletons = [
        (500, vectors[0], None),
        (None, vectors[0], 0),
        *((600 + n, v, 0) for n, v in enumerate(INVALID_EMBEDDINGS * 2)),
    ]

    adjacency = (
        (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = find_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()), roots.get(n, n), roots.get(n, n) == n)
        for n in [*range(400), 5]
    ]
    df = with_conflicting_columns(embeddings(spark, [*rows, rows[5], *singletons]))
    result_df = find_embedding_duplicates(df, 0.93, within="label", recall=0.99999)
    assert_rows_equal(
        result_df, [*expected, *((row[0], 0, row[0], True) for row in singletons)]
    )


def test_embedding_duplicates_query_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.001")
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample_dir),
        collect_sorted_rows(run_sql(sample_dir, queries.EMBEDDING_DUPLICATES_SQL)),
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_embedding_duplicates(embeddings(spark, []), 0.9).count() == 0


def test_learnt_rotation_outperforms_random_and_bits_are_balanced():
    points = np.random.default_rng(3).normal(size=(2000, 16)) * np.geomspace(
        1, 0.05, 16
    )
    initial, learnt = (
        learn_rotation(points, np.random.default_rng(0), n_iterations)
        for n_iterations in (0, 30)
    )
    assert np.abs(points @ learnt).sum() > np.abs(points @ initial).sum()
    encoder = BinaryEncoder.fit(
        points + 0.2, threshold=0.93, max_width=8, recall=0.999, seed=0
    )
    bits = (
        encoder.substrings(points + 0.2)[:, :, None] >> np.arange(encoder.width)
    ) & 1
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1
