"""Test near-duplicate detection against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pictopic.llm import queries, tiles
from pictopic.llm.minhash import MinHash
from pictopic.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from pictopic.operators import relational
from tests.helpers import (
    assert_rows_equal,
    run_sql,
    get_sample_dir,
    collect_sorted_rows,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_dicts,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def cluster_by_brute_force(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, doc_shingles)
            for doc_id, doc_shingles in shingle_sets
            if doc_shingles and doc_id is not None
        ],
        2,
    )
    roots = find_connected_components(
        (i, j) for (i, a), (j, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return [
        (
            doc_id,
            len(doc_shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    ]


def edited(rng, words, n_edits):
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = generate_words(rng, 1)[0]
    return edited_words


def make_edge_case_corpus():
    rng = random.Random(1)
    base, prefix, long_doc, short_doc = (
        generate_words(rng, n_words) for n_words in (150, 70, 500, 14)
    )
    variants = [edited(rng, base, rng.randint(0, 7)) for _ in range(120)]
    shared_prefix_docs = [
        prefix + generate_words(rng, rng.randint(1, 60)) for _ in range(80)
    ]
    sliding_windows = [long_doc[start : start + 100] for start in range(0, 400, 9)]
    threshold_docs = [short_doc, short_doc[:12], short_doc[:10]]
    texts = [
        " ".join(words)
        for words in variants + shared_prefix_docs + sliding_windows + threshold_docs
    ]
    texts += [
        "Same  Words",
        "same\nwords",
        "words same",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:3],
        (None, texts[0]),
        (None, texts[0]),
        (900, "first of two"),
        (900, "second of two"),
    ]


def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 8)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_corpus()
    assert_rows_equal(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        cluster_by_brute_force(rows, 5),
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        collect_sorted_rows(run_sql(data_dir, queries.NEAR_DUPLICATES_SQL)),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (2, None),
        (4, None),
        (5, "c"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows).select("text", "doc_id"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row["doc_id"], row["text"], row["_place"])
        for row in collect_dicts(deduplicated_df)
    ]
    assert_rows_equal(actual, [(*row, "mine") for row in rows[2:]])


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("n_common", [0, 100, 160, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, n_common):
    minhash = MinHash(shingle_words=1, bits=bits)

    def compute_signatures(start):
        texts = [
            " ".join(f"{trial}-{word}" for word in range(start, start + 180))
            for trial in range(200)
        ]
        return minhash.signatures(minhash.minima(*minhash.shingles(pa.array(texts))))

    left = compute_signatures(0)
    right = compute_signatures(180 - n_common)
    assert left.shape == (200, 4 * bits)
    assert np.mean(minhash.estimate(left, right)) == pytest.approx(
        n_common / (360 - n_common), abs=0.015
    )
    assert minhash.promising(left, right).all() == (n_common >= 160)
