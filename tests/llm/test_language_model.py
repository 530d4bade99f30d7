"""Test language model counts against a Counter, and check that the model is normalized and learns from context."""

import math
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pictopic.llm import language_model, maxent, queries, vocabulary, word_shards
from pictopic.llm.arrays import chain
from pictopic.llm.language_model import LanguageModel
from tests.helpers import assert_rows_equal, get_sample_dir, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_dicts,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def compute_expected_base_scores(train_rows, rows):
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    n_tokens = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), n_tokens, score


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = collect_dicts(queries.language_model_scores(spark, data_dir))
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in scored],
        compute_expected_base_scores(train_rows, rows),
    )
    held_out = [row for row in scored if row["held_out"]]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.95 * len(
        held_out
    )


def test_averaged_model_is_normalized_and_uses_skip_grams(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_FREQUENT", 20)
    monkeypatch.setattr(language_model, "TOKENS_PER_TRAINER", 6000)
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    rng = random.Random(0)
    fillers = generate_words(rng, 60)
    patterns = ["left {} west", "right {} east"]
    train_rows = [
        *enumerate(
            rng.choice(patterns).format(rng.choice(fillers)) for _ in range(6000)
        ),
        (None, None),
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, train_rows)), n_rounds=1, hash_bits=14
    )

    rows = [
        (-1, "left new west"),
        (-2, "left new east"),
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, fillers[0]),
    ]
    scored = collect_dicts(
        model.score(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in scored],
        compute_expected_base_scores(train_rows, rows),
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert scores[-1] > scores[-2] + 0.5 and all(
        -math.inf < score < 0 for score in scores.values()
    )
    assert total_probability(model, train_rows, context="left new") == pytest.approx(
        1, abs=1e-3
    )


def total_probability(model, train_rows, context):
    """Sum the probabilities of all known words and the end-of-text token, given the context."""
    counts = Counter(
        word for _, text in train_rows for word in [*split_words(text), ""]
    )
    tokens, offsets = vocabulary.tokenize(
        pa.array([f"{context} {word}" for word in counts])
    )
    target_indices = offsets[:-1] + len(context.split())
    tokens, history = (
        tokens[target_indices],
        maxent.build_histories(tokens, offsets)[target_indices],
    )
    leaves = model.tree.leaves(tokens, model.tree.frequent.places(tokens))
    log_gains = maxent.compute_log_gains(model.tree, model.weights, leaves, history)
    occurrences = pa.table(
        word_shards.pack_occurrences(
            model.shard_of, tokens, history, np.arange(len(tokens))
        )
    )
    occurrences = model.shards.sparkSession.createDataFrame(occurrences)
    for row in collect_dicts(
        word_shards.score(model.shards, len(model.shard_of), occurrences)
    ):
        log_gains[row["row"]] += row["log_gain"] * math.log(10)
    total = sum(
        (count + 1) * math.exp(log_gain)
        for count, log_gain in zip(counts.values(), log_gains)
    )
    return total / model.tree.frequent.smoothed_total


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_FREQUENT", 4001)
    monkeypatch.setattr(word_shards, "TOKENS_PER_SHARD", 20_000)
    # Synthetic vocabulary: 4,000 common words, plus rarer words that all share a suffix.
    rng = random.Random(3)
    common_texts = [
        " ".join(f"w{n}" for n in rng.sample(range(4000), 4000)) for _ in range(100)
    ]
    train_rows = [
        *enumerate(
            [
                *common_texts,
                *["leftxy westxy", "rightxy eastxy"] * 60,
                *(f"n{n}xy" for n in range(300)),
            ]
        )
    ]
    model = LanguageModel.fit(documents(spark, train_rows))

    rows = [
        *enumerate(
            ["leftxy westxy", "leftxy eastxy", "rightxy eastxy", "rightxy westxy"]
        )
    ]
    scored = sorted(
        collect_dicts(model.score(documents(spark, rows))),
        key=lambda row: row["doc_id"],
    )
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in scored],
        compute_expected_base_scores(train_rows, rows),
    )
    assert (
        scored[0]["score"] > scored[1]["score"] + 0.5
        and scored[2]["score"] > scored[3]["score"] + 0.5
    )
    assert total_probability(model, train_rows, context="leftxy") == pytest.approx(
        1, abs=1e-3
    )


def test_word_tree_has_unique_paths_and_preserves_class_probability_mass():
    rng = np.random.default_rng(0)
    tokens = np.sort(
        np.concatenate(
            [
                np.arange(size) * 512 + class_id
                for class_id, size in enumerate([1, 16, 17, 5000])
            ]
        )
    )
    counts = rng.integers(1, 50, len(tokens))
    tree = maxent.WordTree.of(tokens, counts, 512)
    weights = rng.normal(size=(1 << 12, maxent.BRANCHING_FACTOR))
    log_gains = maxent.compute_log_gains(
        tree,
        weights,
        tree.leaves(tokens),
        np.ones((len(tokens), maxent.HISTORY_LENGTH), np.uint32),
    )
    assert len(set(log_gains)) == len(tokens)
    class_masses = np.bincount(tokens % 512, (counts + 1) * np.exp(log_gains))
    assert class_masses == pytest.approx(
        np.bincount(tokens % 512, counts + 1), rel=1e-5
    )


@pytest.fixture(params=["classes", "words"])
def walk(request):
    """Return a tree, random weights, and the leaves and histories of enough tokens for several mini-batches."""
    rng = np.random.default_rng(1)
    words = np.sort(rng.integers(-(1 << 63), 1 << 63, 9000))
    word_indices = np.concatenate(
        [np.arange(len(words)), rng.zipf(1.3, 11_000) % len(words)]
    )
    tokens = words[rng.permutation(word_indices)]
    counts = np.bincount(word_indices)
    if request.param == "classes":
        class_totals = np.bincount(tokens % 512), np.bincount(words % 512)
        tree = maxent.ClassTree.of(
            vocabulary.FrequentTokens(words, counts, *class_totals)
        )
        leaves = tree.leaves(tokens, tree.frequent.places(tokens))
        n_rows = len(tree.new_weights(10))
    else:
        tree = maxent.WordTree.of(words, counts, 512)
        leaves, n_rows = tree.leaves(tokens), 1 << 10
    weights = rng.normal(0, 0.1, (n_rows, maxent.BRANCHING_FACTOR)).astype(np.float16)
    return (
        tree,
        weights,
        leaves,
        maxent.build_histories(tokens, np.array([0, 1, 3, 500, len(tokens)])),
    )


def compute_expected_choices(tree, leaves, history):
    for start in range(0, len(leaves), 2048):
        batch = np.arange(start, min(start + 2048, len(leaves)))
        prev_tokens = history[batch].T.astype(np.uint64)
        word_hashes = [
            chain(*(prev_tokens[n - 1] for n in context), context_id)
            for context_id, context in enumerate(maxent.CONTEXTS)
        ]
        suffix_hashes = [
            chain(prev_tokens[n - 1] % 512, n)
            for n in maxent.SUFFIX_CONTEXTS
            if isinstance(tree, maxent.ClassTree)
        ]
        for indices, node, child in tree.paths(leaves[batch]):
            weight_rows = [
                (hashes.view(np.int64)[indices] + node) % 1024 for hashes in word_hashes
            ]
            weight_rows += [
                1024 + (hashes.view(np.int64)[indices] + node) % 512
                for hashes in suffix_hashes
            ]
            yield batch[indices], node, child, np.stack(weight_rows)


def test_training_and_scoring_match_reference_formulas(walk):
    tree, initial_weights, leaves, history = walk
    weights = initial_weights.astype(np.float32)
    n_seen = np.zeros(len(initial_weights))
    rng = np.random.default_rng(7)
    for _, node, child, weight_rows in compute_expected_choices(tree, leaves, history):
        cumulative_mass = np.exp(
            weights[weight_rows].sum(axis=0) + tree.log_priors[node]
        ) @ np.triu(np.ones((16, 16), np.float32))
        sampled_child = (
            cumulative_mass
            >= cumulative_mass[:, -1:]
            * rng.random((len(cumulative_mass), 1), np.float32)
        ).argmax(axis=1)
        batch_counts = np.bincount(weight_rows.ravel(), minlength=len(weights))
        learning_rates = 1 / np.float32(
            4 + np.sqrt(n_seen[weight_rows]) + batch_counts[weight_rows] / 2
        )
        n_seen += batch_counts
        np.add.at(weights, (weight_rows, child), learning_rates)
        np.subtract.at(weights, (weight_rows, sampled_child), learning_rates)
    trainer = maxent.Trainer(tree, initial_weights, seed=7)
    trainer.learn(leaves, history)
    assert np.array_equal(trainer.weights, weights)

    expected_gains = np.zeros(len(leaves))
    for token_indices, node, child, weight_rows in compute_expected_choices(
        tree, leaves, history
    ):
        logits = weights[weight_rows].sum(axis=0, dtype=np.float64)
        expected_gains[token_indices] += logits[
            range(len(child)), child
        ] - np.logaddexp.reduce(logits + tree.log_priors[node], axis=1)
    assert maxent.compute_log_gains(tree, weights, leaves, history) == pytest.approx(
        expected_gains, abs=1e-5
    )


def test_contexts_are_hashed_once_in_large_batches(walk, monkeypatch):
    tree, weights, leaves, history = walk
    original_features = type(tree).features
    batch_sizes = []

    def features_spy(self, prev_tokens, *args):
        batch_sizes.append(prev_tokens.shape[1])
        return original_features(self, prev_tokens, *args)

    monkeypatch.setattr(type(tree), "features", features_spy)
    maxent.Trainer(tree, weights, seed=0).learn(leaves, history)
    maxent.compute_log_gains(tree, weights, leaves, history)
    assert sum(batch_sizes) == 2 * len(leaves) and len(batch_sizes) <= 4


def test_weight_tables_scale_with_token_count(spark):
    def get_weight_sizes(n_texts):
        text = " ".join(f"w{n}" for n in range(10_000))
        model = LanguageModel.fit(
            documents(spark, enumerate([text] * n_texts)), n_rounds=0
        )
        return len(model.weights), sum(
            len(shard["weights"]) for shard in collect_dicts(model.shards)
        )

    small = get_weight_sizes(1)
    large = get_weight_sizes(80)
    assert large[0] > small[0] and large[1] > 10 * small[1]


def test_empty_tables(spark):
    model = LanguageModel.fit(documents(spark, []), n_rounds=1, hash_bits=10)
    assert_rows_equal(
        model.score(documents(spark, [(1, "a b")])).select(*BASE_COLUMNS),
        [(1, 3, 0, 0, 0.0)],
    )
    assert model.score(documents(spark, [])).count() == 0


def test_cleans_up_broadcast_weights_and_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_temp_files():
        broadcast_files = {
            file
            for file in Path(spark.sparkContext._temp_dir).iterdir()
            if file.stat().st_size > 5 << 20
        }
        return broadcast_files | {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs_df = documents(spark, enumerate(["a b c"] * 30))
    files_before = list_temp_files()
    conf_before = spark.conf.getAll
    scored_df = LanguageModel.fit(docs_df).score(docs_df)
    deadline = time.monotonic() + 10
    while list_temp_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_temp_files() - files_before
    assert spark.conf.getAll == conf_before and len(collect_dicts(scored_df)) == 30


def test_scores_aggregate_to_one_row_per_text_across_shards(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_FREQUENT", 1)
    monkeypatch.setattr(word_shards, "TOKENS_PER_SHARD", 50)
    text = " ".join(f"w{n}" for n in range(200))
    model = LanguageModel.fit(documents(spark, [(1, text)]), n_rounds=1, hash_bits=10)
    row_ids = np.array([0, 1023, 1024, 1 << 33])
    tokens, offsets = vocabulary.tokenize(pa.array([text] * len(row_ids)))
    occurrences = word_shards.pack_occurrences(
        model.shard_of,
        tokens,
        maxent.build_histories(tokens, offsets),
        row_ids.repeat(201),
    )
    sums_df = word_shards.score(
        model.shards, len(model.shard_of), spark.createDataFrame(pa.table(occurrences))
    )
    assert len(occurrences) > 5
    assert_rows_equal(
        sums_df.select("row", "n_known", "log_counts"),
        [(n, 201, 201 * math.log10(2)) for n in row_ids.tolist()],
    )
