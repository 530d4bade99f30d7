"""Tests for the quality and toxicity classifiers: held-out accuracy and agreement with the reference formulas.

The low-quality text and the insults in this file are synthetic test data.
"""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pictopic.llm import queries, string_kernel, toxicity
from pictopic.llm.labelled import SamplingConfig
from pictopic.llm.quality import QualityModel, extract_features, train_network
from pictopic.llm.sentences import LabelledSentences
from pictopic.llm.string_kernel import Landmarks, encode_spellings
from pictopic.llm.toxicity import ToxicityModel
from tests.helpers import get_sample_dir, read_table_rows, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_words,
    collect_dicts,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


def generate_prose(rng, n_sentences):
    return " ".join(
        " ".join(generate_words(rng, 8)).capitalize() + "." for _ in range(n_sentences)
    )


def score_texts(spark, model, texts):
    scored_df = with_conflicting_columns(documents(spark, enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("query", "column", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.97),
    ],
)
def test_held_out_accuracy(spark, query, column, accuracy):
    sample_dir = get_sample_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row[column] for row in read_table_rows(sample_dir, "labels")
    }
    scored = collect_dicts(query(spark, sample_dir))
    assert all(0 <= row["score"] <= 1 for row in scored)
    held_out = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert np.mean([predicted == label for predicted, label in held_out]) >= accuracy
    assert all(
        np.mean([predicted == cls for predicted, label in held_out if label == cls])
        > 0.9
        for cls in (0, 1)
    )


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [*enumerate(["x", "x" * 100] * 50), (0, "x"), (None, "y"), (200, "y")]
    )
    labels_df = labels(
        spark,
        [
            *((n, n % 2) for n in range(100)),
            (1, 0),
            (None, 1),
            (200, None),
            (200, 7),
            (300, 1),
        ],
    )
    sample = SamplingConfig(rows_per_class=10, bytes_per_class=250).draw(
        with_conflicting_columns(docs_df), labels_df
    )
    assert Counter(collect_sorted_rows(sample, "text", "label")) == {
        ("x", False): 10,
        ("x" * 100, True): 3,
    }


def test_quality_score_matches_softmax_of_mean_embedding(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_prose(rng, 5)
            if n % 2
            else generate_prose(rng, 5).upper().replace(" ", "!! ")
        )
        for n in range(50)
    ]
    docs_df = documents(spark, enumerate(texts[:40]))
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    embeddings, output_weights = train_network(
        pa.array(texts[:40]), np.arange(40) % 2, 8, 2000, 60.0, 0.3, seed=0
    )
    test_texts = [*texts[40:], *EDGE_CASE_TEXTS]
    mean_embeddings = np.array(
        [
            weights @ embeddings[ids]
            for ids, weights in extract_features(pa.array(test_texts))
        ]
    )
    exp_logits = np.exp((mean_embeddings @ output_weights).astype(np.float64))
    scores = score_texts(
        spark,
        QualityModel(embeddings @ (output_weights[:, 1] - output_weights[:, 0])),
        test_texts,
    )
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4)
    model = QualityModel.fit(docs_df, labels_df, n_steps=2000)
    assert [round(score) for score in score_texts(spark, model, texts[40:])] == [
        0,
        1,
    ] * 5


def test_models_fitted_without_labels_reject_nothing(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    empty_labels_df = labels(spark, [])
    assert set(
        score_texts(spark, QualityModel.fit(docs_df, empty_labels_df), EDGE_CASE_TEXTS)
    ) == {0.5}
    model = ToxicityModel.fit(documents(spark, []), empty_labels_df)
    assert (
        max(score_texts(spark, model, EDGE_CASE_TEXTS)) < toxicity.THRESHOLD
        and score_texts(spark, model, []) == []
    )


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 1)[:-1]} {rng.choice(INSULTS) if n % 2 else ''} {generate_prose(rng, 2)}"
        for n in range(400)
    ]
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, n % 2) for n in range(400)]),
    )
    toxic = [
        "You IDIOT!",
        "an i.d.i.o.t",
        "so s t u p i d.",
        "stuupid",
        "worthxless",
        "pa​thet1ic",
    ]
    toxic.append(f"{generate_prose(rng, 3000)} How pathetic.")
    clean = [
        *EDGE_CASE_TEXTS,
        "A study of idioms is worth the path.",
        generate_prose(rng, 3000),
    ]
    flagged = [
        score >= toxicity.THRESHOLD
        for score in score_texts(spark, model, toxic + clean)
    ]
    assert flagged == [True] * len(toxic) + [False] * len(clean)


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(300)]
    toxic = [f"{generate_prose(rng, 1)[:-1]} {insult}." for insult in insults * 6]
    texts = [*toxic, *(f"{text.rpartition(' ')[0]}." for text in toxic)]
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(len(texts))])
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    assert (
        min(score_texts(spark, model, [f"You {insult}." for insult in insults]))
        >= toxicity.THRESHOLD
    )
    assert (
        max(score_texts(spark, model, [generate_prose(rng, 50)])) < toxicity.THRESHOLD
    )


def test_detects_insult_split_by_space(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 1)[:-1]} {rng.choice(INSULTS) if n % 2 else ''} {generate_prose(rng, 2)}"
        for n in range(400)
    ]
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, n % 2) for n in range(400)]),
    )
    # These obfuscated spellings are synthetic test data.
    toxic = ["so stu pid", "S tupid!", "an idio t", "worth less", "stuu pid"]
    clean = ["Ask Stu. Pid is here.", "ask stu", "pid one", "It is worth a lesson."]
    flagged = [
        score >= toxicity.THRESHOLD
        for score in score_texts(spark, model, toxic + clean)
    ]
    assert flagged == [True] * len(toxic) + [False] * len(clean)


def test_duplicate_toxic_texts_do_not_turn_benign_words_into_cues():
    rng = random.Random(2)
    toxic = [
        f"{generate_prose(rng, 1)} Idiot. {generate_prose(rng, 1)}" for _ in range(100)
    ]
    texts = pa.array(
        [*toxic, *[toxic[0]] * 200, *(generate_prose(rng, 2) for _ in range(300))]
    )
    examples = LabelledSentences.of(texts, np.arange(600) < 300)
    assert (
        examples.spellings[examples.cues].tolist()
        == encode_spellings(pa.array(["idiot"]))[0].tolist()
    )
    assert len(examples.marked) == 300 and len(examples.clean) == 600


def test_string_kernel_matches_brute_force_subsequence_sum():
    def subsequence_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), string_kernel.ORDER):
            if (
                n_gaps := indices[-1] - indices[0] + 1 - len(indices)
            ) <= string_kernel.MAX_GAPS:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**n_gaps
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = [*INSULTS, "stuupid", "idiom", "banana", "aaaaaaa", "no", "a", "ärgerlich"]
    vectors = [subsequence_features(word) for word in words]
    spellings = encode_spellings(pa.array(words))[0]
    expected = np.array(
        [
            [sum(a[key] * b.get(key, 0) for key in a) for b in vectors[:8]]
            for a in vectors
        ]
    )
    landmarks = Landmarks(spellings[:8])
    assert landmarks.similarities(spellings) == pytest.approx(expected, abs=1e-6)
    assert (landmarks.upper_bounds(spellings) >= expected.max(axis=1) - 1e-6).all()
