"""Training jobs. Each takes labelled posts, and writes its predictions and their accuracy."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.learning.evaluation import accuracy
from pictopic.learning.features import train_test_split
from pictopic.learning.scoring import TopicModel
from pictopic.learning.training import (
    build_binary_classifier,
    check_labels,
    fit_pipelines,
    fit_topic_pipeline,
    predict,
    build_topic_classifier,
)
from pictopic.operators.archive import drop_incomplete_posts, with_weak_labels
from pictopic.operators.assets import attach_captions
from pictopic.operators.pictures import ModelLoader
from pictopic.operators.relational import collect_small_table
from pictopic.session import run_concurrently
from pictopic.sources.archive import Archive, assign_row_numbers, read_csv
from pictopic.sources.filesystem import scratch_tables, repartition_if_few_files
from pictopic.sources.models import ModelStore
from pictopic.sources.tables import Table
from pictopic.taxonomy import CATEGORIES, Taxonomy

log = logging.getLogger(__name__)

L2_CANDIDATES = (0.0, 0.01, 0.1, 1.0)
TUNING_FIT_PERCENT = 60
TEXT_SOURCES = {
    "post": ("title", "selftext"),
    "ocr": ("ocr_text",),
    "caption": ("caption_text",),
    "all": schemas.TEXT_FIELDS,
}


class TrainingReport:
    """A folder with the ``predictions`` and ``accuracy`` tables of the latest training run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.predictions = Table(spark, f"{folder}/predictions")
        self.accuracy = Table(spark, f"{folder}/accuracy")

    def record(
        self, predictions: DataFrame, *group_columns: str, **run_stats: int
    ) -> list[Row]:
        """Write the predictions, then write, log and return the accuracy per group along with ``run_stats``."""
        scores = accuracy(self.predictions.replace(predictions), *group_columns)
        metrics = scores.withColumns(
            {name: F.lit(value).cast("long") for name, value in run_stats.items()}
        )
        rows = collect_small_table(self.accuracy.replace(metrics))
        for row in rows:
            log.info("Held-out result: %s", row.asDict())
        return rows


def train_and_evaluate(
    labelled: DataFrame, models: ModelStore, report: TrainingReport, *extra_columns: str
) -> None:
    """Fit the topic classifier on the training split, save it, and evaluate it on the held-out split."""
    training, held_out = train_test_split(labelled)
    pipeline = fit_topic_pipeline(training)

    def evaluate() -> None:
        predictions = predict(pipeline, held_out).select(
            "row_no", "id", *extra_columns, "label", "prediction"
        )
        report.record(predictions, n_rows_read=labelled.count())

    run_concurrently(models.spark, evaluate, partial(models.save_pipeline, pipeline))


def train_classifier(
    archive_path: str,
    taxonomy: Taxonomy,
    models: ModelStore,
    report: TrainingReport,
    from_csv: bool = False,
) -> None:
    """Train on the archive at ``archive_path``. In a CSV archive, any malformed record fails the job."""
    spark = models.spark
    with scratch_tables(spark) as materialize:
        if from_csv:
            # Materializing all columns validates every field, and multi-line CSV is too slow to read twice.
            posts = materialize(assign_row_numbers(read_csv(spark, archive_path)))
        else:
            posts = Archive(spark, archive_path).read_existing()
        train_and_evaluate(
            with_weak_labels(repartition_if_few_files(posts), taxonomy), models, report
        )


def train_on_fresh_captions(
    labelled: DataFrame,
    files: DataFrame,
    captioner: ModelLoader,
    models: ModelStore,
    report: TrainingReport,
) -> None:
    """Regenerate captions from the stored images, and train on the complete posts that receive one."""
    with scratch_tables(models.spark) as materialize:
        captioned = attach_captions(drop_incomplete_posts(labelled), files, captioner)
        posts = materialize(
            captioned.select("row_no", "id", "label", *schemas.TEXT_FIELDS)
        )
        train_and_evaluate(posts, models, report, "caption_text")


def export_model_weights(labelled: DataFrame, models: ModelStore) -> DataFrame:
    """Train on the training split, and save and return the model as a table of weights."""
    training, _ = train_test_split(labelled)
    return models.save_weights(TopicModel.from_pipeline(fit_topic_pipeline(training)))


def fit_topic_filter(
    labelled: DataFrame, category: str, models: ModelStore, report: TrainingReport
) -> None:
    """Train and save a binary classifier for one topic. Its ``label`` and ``prediction`` are 1 for that topic."""
    binary_label = (F.col("label") == CATEGORIES.index(category)).cast("int")
    training, held_out = train_test_split(labelled)
    check_labels(training)
    (pipeline,) = fit_pipelines(
        training.withColumn("label", binary_label), [build_binary_classifier()]
    )
    prob = vector_to_array("probability")[1]
    predictions = pipeline.transform(held_out).select(
        "row_no",
        binary_label.alias("label"),
        prob.alias("probability"),
        (prob > 0.5).cast("int").alias("prediction"),
    )
    run_concurrently(
        models.spark,
        partial(report.record, predictions),
        partial(models.save_pipeline, pipeline),
    )


def tune_classifier(
    labelled: DataFrame,
    models: ModelStore,
    report: TrainingReport,
    l2_strengths: Sequence[float] = L2_CANDIDATES,
) -> int:
    """Fit one model per L2 strength, save the most accurate on validation, and return its 1-based candidate number.

    Validation rows are taken from the training split, so the test rows stay unseen.
    """
    training, validation = train_test_split(
        train_test_split(labelled)[0], TUNING_FIT_PERCENT
    )
    check_labels(training)
    pipelines = fit_pipelines(
        training, [build_topic_classifier(strength) for strength in l2_strengths]
    )
    trials = [
        predict(pipeline, validation)
        .withColumns(
            {"candidate": F.lit(candidate), "l2_strength": F.lit(float(strength))}
        )
        .select("candidate", "row_no", "l2_strength", "label", "prediction")
        for candidate, (strength, pipeline) in enumerate(
            zip(l2_strengths, pipelines), 1
        )
    ]
    n_correct = {
        row.candidate: row.n_correct
        for row in report.record(reduce(DataFrame.union, trials), "candidate")
    }
    best = max(
        range(1, len(pipelines) + 1), key=lambda candidate: n_correct.get(candidate, 0)
    )
    models.save_pipeline(pipelines[best - 1])
    return best


def compare_text_sources(
    labelled: DataFrame,
    report: TrainingReport,
    sources: Mapping[str, Sequence[str]] = TEXT_SOURCES,
) -> None:
    """Train one model per ``text_source``, to measure how much OCR text and captions contribute."""
    training, held_out = train_test_split(labelled)
    check_labels(training)

    def run_trial(source: str) -> DataFrame:
        (pipeline,) = fit_pipelines(
            training, [build_topic_classifier()], sources[source]
        )
        return predict(pipeline, held_out).select(
            F.lit(source).alias("text_source"), "row_no", "label", "prediction"
        )

    trials = run_concurrently(
        labelled.sparkSession, *(partial(run_trial, source) for source in sources)
    )
    report.record(reduce(DataFrame.union, trials), "text_source")


def evaluate_held_out_communities(
    labelled: DataFrame, communities: Sequence[str], report: TrainingReport
) -> None:
    """Evaluate on communities excluded from training, to check that the model generalises across a topic."""
    subreddit = F.col("subreddit")
    is_held_out = subreddit.isNotNull() & subreddit.isin(list(communities))
    predictions = predict(
        fit_topic_pipeline(labelled.filter(~is_held_out)), labelled.filter(is_held_out)
    )
    report.record(
        predictions.select("row_no", "subreddit", "label", "prediction"), "subreddit"
    )
