"""Tests for model training, persistence and scoring, validated against plain MLlib and held-out data."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.text import all_text
from pictopic.learning.features import train_test_split
from pictopic.learning.scoring import TopicModel
from pictopic.learning.training import fit_topic_pipeline, compute_loss_curves, predict
from pictopic.operators.archive import with_weak_labels
from pictopic.plans import training
from pictopic.queries import archive, classifier, messages
from pictopic.queries.dataset import Dataset
from pictopic.sources.models import ModelStore
from pictopic.streaming.consumers import classify_posts
from tests import by_hand
from tests.helpers import (
    TAXONOMY,
    assert_rows_equal,
    make_df,
    records,
    run_sql,
    get_sample_dir,
    read_table_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, odd_dir):
    return get_sample_dir("sf0.01") if request.param == "sample" else odd_dir


@pytest.fixture(scope="module")
def labelled(spark, folder):
    dataset = Dataset(spark, folder)
    return with_weak_labels(dataset.table("archive_posts"), dataset.taxonomy())


@pytest.fixture(scope="module")
def trained(spark, folder, tmp_path_factory):
    dataset = Dataset(spark, folder)
    output_dir = tmp_path_factory.mktemp("trained")
    model_store = ModelStore(spark, output_dir / "model")
    report = training.TrainingReport(spark, output_dir / "report")
    training.train_classifier(
        dataset.path("archive_posts"), dataset.taxonomy(), model_store, report
    )
    return model_store, report


def get_row_numbers_in_draw_range(
    folder: str, min_draw: int, max_draw: int
) -> list[int]:
    split_rows = run_sql(folder, archive.SPLIT_ARCHIVE_SQL).to_pylist()
    return sorted(
        row["row_no"] for row in split_rows if min_draw <= row["draw"] <= max_draw
    )


def get_row_numbers(rows: list[dict]) -> list[int]:
    return sorted(row["row_no"] for row in rows)


def compute_accuracy_over_baseline(
    rows: list[dict], label_col: str = "label", prediction_col: str = "prediction"
) -> float:
    """Return the accuracy minus that of the majority-class baseline."""
    majority_count = max(Counter(row[label_col] for row in rows).values())
    return (
        sum(row[label_col] == row[prediction_col] for row in rows) - majority_count
    ) / len(rows)


def test_predictions_and_error_rate_match_plain_mllib(
    spark, labelled, trained, tmp_path
):
    train_df, test_df = train_test_split(
        labelled.fillna({"selftext": ""}).withColumn("text", all_text())
    )
    stages = [
        Tokenizer(inputCol="text", outputCol="pieces"),
        HashingTF(inputCol="pieces", outputCol="counts", numFeatures=65_536),
        IDF(inputCol="counts", outputCol="features"),
        OneVsRest(classifier=LogisticRegression(maxIter=10), parallelism=4),
    ]
    reference_model = Pipeline(stages=stages).fit(train_df)
    expected_df, (_, report) = reference_model.transform(test_df), trained
    predictions = collect_sorted_rows(
        expected_df.select("row_no", F.col("prediction").cast("int"))
    )
    assert (
        collect_sorted_rows(report.predictions.read(), "row_no", "prediction")
        == predictions
    )
    (metrics,) = records(report.accuracy.read())
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        expected_df
    )
    assert (metrics["error_rate"], metrics["n_rows_read"]) == (
        pytest.approx(1 - accuracy),
        labelled.count(),
    )

    reference_model.save(str(tmp_path / "plain"))
    loaded_model, _ = ModelStore(spark, tmp_path / "plain").load()
    assert (
        collect_sorted_rows(
            loaded_model.score(test_df, F.col("text")), "row_no", "prediction"
        )
        == predictions
    )


def test_reloaded_model_reproduces_predictions_on_mixed_case_raw_posts(
    folder, labelled, trained
):
    (model_store, report), (_, test_df) = trained, train_test_split(labelled)
    mixed_case_df = test_df.withColumn(
        "title", F.translate("title", "aeiost", "AEIOST")
    )
    predictions_df = (
        PipelineModel.load(model_store.path)
        .transform(mixed_case_df)
        .select("row_no", F.col("prediction").cast("int"))
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        report.predictions.read(), "row_no", "prediction"
    )


def test_serving_text_preprocessing_matches_training(folder, labelled, trained):
    (model_store, report), (_, test_df) = trained, train_test_split(labelled)
    model, _ = model_store.load()
    raw_df, filled_df = (
        classify_posts(posts_df, model, None)
        for posts_df in (test_df, test_df.fillna({"selftext": ""}))
    )
    assert collect_sorted_rows(raw_df, "row_no", "prediction") == collect_sorted_rows(
        report.predictions.read(), "row_no", "prediction"
    )
    assert collect_sorted_rows(raw_df, "row_no", "margin_pol") == collect_sorted_rows(
        filled_df, "row_no", "margin_pol"
    )


def test_train_classifier(spark, folder):
    rows = records(classifier.train_classifier(spark, folder))
    assert (
        get_row_numbers(rows) == get_row_numbers_in_draw_range(folder, 80, 99)
        and compute_accuracy_over_baseline(rows) >= 0.2
    )


def test_held_out_rows_do_not_leak_into_exported_weights(
    spark, folder, labelled, trained, tmp_path
):
    train_df, test_df = train_test_split(labelled)
    tampered_df = train_df.union(
        test_df.withColumns({"title": F.lit("leaked"), "label": F.lit(0)})
    )
    weights_df = classifier.export_model_weights(spark, folder)
    assert_rows_equal(
        training.export_model_weights(tampered_df, ModelStore(spark, tmp_path)),
        collect_sorted_rows(weights_df),
    )
    used_buckets_sql = f"SELECT bucket_no, idf FROM ({classifier.INVERSE_DOCUMENT_FREQUENCIES_SQL}) WHERE n_docs > 0"
    assert_rows_equal(
        weights_df.select("bucket_no", "idf"),
        [(-1, 1.0), *collect_sorted_rows(run_sql(folder, used_buckets_sql))],
    )
    scored_df = TopicModel.from_table(weights_df).score(
        test_df.fillna({"selftext": ""}), all_text()
    )
    assert collect_sorted_rows(
        scored_df, "row_no", "prediction"
    ) == collect_sorted_rows(trained[1].predictions.read(), "row_no", "prediction")


def test_train_on_fresh_captions(spark, folder):
    files = by_hand.read_image_files(folder)
    test_row_numbers = set(get_row_numbers_in_draw_range(folder, 80, 99))
    complete_posts = [
        post
        for post in run_sql(folder, archive.COMPLETE_POSTS_SQL).to_pylist()
        if post["row_no"] in test_row_numbers
    ]
    captions = {
        post["row_no"]: by_hand.caption(files.get(post["img_filename"], b""))
        for post in complete_posts
    }
    rows = records(classifier.train_on_fresh_captions(spark, folder))
    assert {row["row_no"]: row["caption_text"] for row in rows} == {
        row_no: text for row_no, text in captions.items() if text
    }
    assert compute_accuracy_over_baseline(rows) >= 0.1


def test_loss_starts_at_label_entropy_and_never_increases(spark, folder):
    points = sorted(
        records(classifier.training_loss_curve(spark, folder)),
        key=lambda point: point["iteration"],
    )
    for label in range(4):
        curve = [point for point in points if point["label"] == label]
        prior = curve[0]["n_positive"] / len(
            get_row_numbers_in_draw_range(folder, 0, 79)
        )
        losses = [point["loss"] for point in curve]
        assert losses[0] == pytest.approx(
            -prior * math.log(prior) - (1 - prior) * math.log(1 - prior), abs=1e-6
        )
        assert (
            len(losses) == 11
            and losses == sorted(losses, reverse=True)
            and 0 <= losses[-1] < losses[0]
        )


def test_political_filter(spark, folder):
    predictions_df = classifier.fit_political_filter(spark, folder)
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    assert (
        auc_evaluator.evaluate(
            predictions_df.withColumn("label", F.col("is_political").cast("int"))
        )
        >= 0.7
    )
    assert get_row_numbers(records(predictions_df)) == get_row_numbers_in_draw_range(
        folder, 80, 99
    )
    assert all(
        row["flagged"] == (row["probability"] > 0.5) for row in records(predictions_df)
    )


def test_tuning_selects_first_candidate_with_highest_accuracy(spark, folder):
    rows = records(classifier.tune_classifier(spark, folder))
    trials = {
        candidate: [row for row in rows if row["candidate"] == candidate]
        for candidate in (1, 2, 3, 4)
    }
    best = max(
        trials, key=lambda candidate: compute_accuracy_over_baseline(trials[candidate])
    )
    assert all(
        get_row_numbers(trial) == get_row_numbers_in_draw_range(folder, 60, 79)
        for trial in trials.values()
    )
    assert [trial[0]["l2_strength"] for trial in trials.values()] == [0, 0.01, 0.1, 1]
    assert (
        all(row["is_best"] == (row["candidate"] == best) for row in rows)
        and compute_accuracy_over_baseline(trials[best]) >= 0.15
    )


def test_every_text_source_beats_majority_class_baseline(spark, folder, trained):
    comparison_df = classifier.compare_text_sources(spark, folder)
    for source in ("post", "ocr", "caption", "all"):
        rows = records(comparison_df.filter(F.col("text_source") == source))
        assert (
            get_row_numbers(rows) == get_row_numbers_in_draw_range(folder, 80, 99)
            and compute_accuracy_over_baseline(rows) > 0
        )
    all_text_predictions = collect_sorted_rows(
        comparison_df.filter("text_source = 'all'"), "row_no", "prediction"
    )
    assert all_text_predictions == collect_sorted_rows(
        trained[1].predictions.read(), "row_no", "prediction"
    )


def test_model_generalises_to_unseen_communities(spark, folder):
    communities = sorted(
        read_table_rows(folder, "communities"),
        key=lambda community: community["list_pos"],
    )
    unseen_subreddits = {
        community["label"]: community["subreddit"] for community in communities
    }.values()
    rows = records(classifier.unseen_community_test(spark, folder))
    expected = [
        post
        for post in read_table_rows(folder, "archive_posts")
        if post["subreddit"] in unseen_subreddits
    ]
    assert (
        get_row_numbers(rows) == get_row_numbers(expected)
        and compute_accuracy_over_baseline(rows) >= 0.1
    )


def test_model_swap_scores_each_message_exactly_once(spark, folder):
    rows = by_hand.deduplicate(
        records(scored_df := messages.swap_model_stream(spark, folder)),
        "offset_no",
        "partition_no",
    )
    assert scored_df.count() == len(rows)
    for row, post in zip(
        rows, by_hand.read_decoded_messages(folder, "post_messages"), strict=True
    ):
        assert (row["id"], row["model_version"]) == (
            post["id"],
            1 if post["broker_ts"] < messages.RETRAINED_AT else 2,
        )
        if row["model_version"] == 1:
            assert row["predicted_category"] == by_hand.predicted_category(
                folder, by_hand.all_text(post)
            )
    retrained_rows = [row for row in rows if row["model_version"] == 2]
    assert (
        compute_accuracy_over_baseline(
            retrained_rows, "ground_truth_category", "predicted_category"
        )
        >= 0.15
    )


@pytest.mark.parametrize("labels", [(0, 2), (3,), (0,)])
def test_topics_without_training_rows_are_never_predicted(spark, labels):
    schema = schemas.struct(schemas.ARCHIVE, label=schemas.INT)
    posts_df = make_df(
        spark,
        schema,
        *(
            {"title": f"word{label} {n}", "label": label}
            for label in labels
            for n in range(3)
        ),
    )
    pipeline = fit_topic_pipeline(posts_df)
    model = TopicModel.from_pipeline(pipeline)
    for scored_df in (predict(pipeline, posts_df), model.score(posts_df, all_text())):
        assert all(
            label == prediction
            for label, prediction in collect_sorted_rows(
                scored_df, "label", "prediction"
            )
        )
    assert np.isfinite(collect_sorted_rows(model.to_table(spark))).all()
    assert compute_loss_curves(posts_df).count() == (22 if len(labels) == 2 else 0)


def test_training_rejects_malformed_or_empty_csv_archive(spark, tmp_path):
    outputs = ModelStore(spark, tmp_path / "model"), training.TrainingReport(
        spark, tmp_path / "report"
    )
    for record, expected_error in [
        ("a,b,c,4.0" + "," * 10, "refused as malformed"),
        ("", "no training rows"),
    ]:
        (tmp_path / "posts.csv").write_text(
            f"{','.join(by_hand.ARCHIVE_COLUMNS)}\n{record}"
        )
        with pytest.raises(Exception, match=expected_error):
            training.train_classifier(
                str(tmp_path / "posts.csv"), TAXONOMY, *outputs, from_csv=True
            )
    assert not (tmp_path / "model").exists()


def test_model_without_weights_breaks_tie_with_first_topic(spark):
    model = TopicModel.from_table(make_df(spark, schemas.MODEL_WEIGHT))
    scored_df = model.score(
        make_df(spark, schemas.ARCHIVE, {"title": "goal"}, {"title": " "}, {}),
        F.col("title"),
    )
    assert (
        collect_sorted_rows(scored_df, "margin_oth", "predicted_category")
        == [(0.0, "sport")] * 3
    )
