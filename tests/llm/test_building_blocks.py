"""Tests for tokenisation, the memo cache, the hash index, tiled pairwise comparison and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pictopic.llm import tiles
from pictopic.llm.arrays import HashIndex, MemoCache
from pictopic.llm.components import connected_components, compute_star_edges
from pictopic.llm.words import Words
from pictopic.session import clone_session
from pictopic.sources.filesystem import scratch_tables
from tests.helpers import assert_rows_equal
from tests.llm.helpers import EDGE_CASE_TEXTS, find_connected_components, split_words

HASHES = (
    st.integers(-(1 << 63), (1 << 63) - 1)
    | st.integers(-5, 5)
    | st.sampled_from([-(1 << 63), (1 << 63) - 1])
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbZ@[É\0 \t\n\x0b\x0e\x1c 😀", max_size=40), max_size=6
    )
)
def test_tokenisation_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
        split_words(text) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_long_words_are_hashed_without_truncation():
    long_word = max(filter(None, EDGE_CASE_TEXTS), key=lambda text: text.count("x"))
    assert (
        len(
            set(
                Words.of(pa.array([f"{long_word}a {long_word}b a{long_word}"])).hashes()
            )
        )
        == 3
    )


def test_memo_cache_returns_correct_values_when_over_capacity():
    cache = MemoCache(3, np.int64)
    rng = np.random.default_rng(0)
    for keys in rng.integers(0, 40, (20, 30)):
        assert (
            cache.get(keys, lambda indices, keys=keys: keys[indices] * 3 + 1)
            == keys * 3 + 1
        ).all()


@settings(deadline=None)
@given(st.sets(HASHES), st.lists(HASHES))
def test_hash_index_lookup_handles_collisions_and_empty_index(keys, probes):
    keys = sorted(keys)
    indices = HashIndex(np.array(keys, np.int64)).places(
        np.array(probes + keys, np.int64), missing=-1
    )
    assert indices.tolist() == [
        keys.index(value) if value in keys else -1 for value in probes + keys
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_star_edges_point_to_smallest_reachable_node(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_connected_components_span_multiple_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((1000, leaf) for leaf in range(100, 400)),
        (2000, 2000),
        (7, 7),
    ]
    with scratch_tables(session) as materialise:
        result_df = connected_components(
            session.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])),
            materialise,
        )
        assert_rows_equal(
            result_df,
            [
                (node, root)
                for node, root in find_connected_components(edges).items()
                if node != root
            ],
        )


def test_pairs_within_bucket_are_compared_once_unless_both_are_known(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 7)
    small_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    )
    bucketed_df = small_batch_session.range(70).withColumn(
        "bucket", F.expr("IF(id < 50, 0, id DIV 3)")
    )

    def list_pairs(rows, pairs):
        ids = rows["id"].to_numpy()
        id_pairs = np.sort(np.hstack([ids[np.stack(pair)] for pair in pairs]), axis=0)
        return pa.record_batch({"one": id_pairs[0], "other": id_pairs[1]})

    pairs_df = tiles.compare_within_buckets(
        bucketed_df, "id", list_pairs, "one long, other long", known=F.col("id") < 30
    )
    same_bucket_pairs = (
        (a, b)
        for a, b in combinations(range(70), 2)
        if b < 50 or (a >= 50 and a // 3 == b // 3)
    )
    assert_rows_equal(pairs_df, [(a, b) for a, b in same_bucket_pairs if b >= 30])
