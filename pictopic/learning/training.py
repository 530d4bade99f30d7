"""Logistic regression training on hashed TF-IDF features with MLlib."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.learning.features import TOKEN_COUNTS, build_preprocessing_pipeline
from pictopic.operators.relational import cached, collect_small_table
from pictopic.session import run_concurrently
from pictopic.taxonomy import CATEGORIES

log = logging.getLogger(__name__)

MAX_ITERATIONS = 10
TOLERANCE = 1e-6
# Each partition's gradient is 0.5 MB; a treeAggregate depth of 3 keeps merges small even with a million partitions.
AGGREGATION_DEPTH = 3

_LOSS_CURVE_SCHEMA = schemas.struct(
    label=schemas.INT,
    iteration=schemas.INT,
    n_train=schemas.LONG,
    n_positive=schemas.LONG,
    loss=schemas.DOUBLE,
)


def build_binary_classifier(l2_strength: float = 0.0) -> LogisticRegression:
    """Build a logistic regression estimator with an intercept and feature standardisation."""
    return LogisticRegression(
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=l2_strength,
        aggregationDepth=AGGREGATION_DEPTH,
    )


def build_topic_classifier(l2_strength: float = 0.0) -> OneVsRest:
    """Build a one-vs-rest estimator that fits one binary classifier per topic in parallel."""
    return OneVsRest(
        classifier=build_binary_classifier(l2_strength), parallelism=len(CATEGORIES)
    )


def fit_pipelines(
    training: DataFrame,
    classifiers: Sequence[Estimator],
    fields: Sequence[str] = schemas.TEXT_FIELDS,
    check: Callable[[DataFrame], object] = lambda df: None,
) -> list[PipelineModel]:
    """Fit classifiers to ``label`` concurrently. Text is read and hashed once; ``check`` runs on the cached counts."""
    preprocessor = build_preprocessing_pipeline(fields)
    with cached(
        preprocessor.transform(training).select("label", TOKEN_COUNTS)
    ) as counts:
        check(counts)
        idf_model = IDF(inputCol=TOKEN_COUNTS, outputCol="features").fit(counts)
        with cached(
            idf_model.transform(counts).select("label", "features")
        ) as features:
            models = run_concurrently(
                training.sparkSession,
                *(partial(classifier.fit, features) for classifier in classifiers),
            )
    return [PipelineModel([*preprocessor.stages, idf_model, model]) for model in models]


def check_labels(training: DataFrame) -> dict[int, int]:
    """Return the row count per label. Raise on empty input or unknown labels, and warn about missing topics."""
    rows_per_label = dict(collect_small_table(training.groupBy("label").count()))
    if not rows_per_label:
        raise ValueError("There are no training rows.")
    if unknown_labels := rows_per_label.keys() - range(len(CATEGORIES)):
        raise ValueError(f"The labels {unknown_labels} name no topic.")
    if missing_topics := [
        name for label, name in enumerate(CATEGORIES) if label not in rows_per_label
    ]:
        log.warning(
            "No training rows for %s, which the model will never predict.",
            ", ".join(missing_topics),
        )
    return rows_per_label


def fit_topic_pipeline(training: DataFrame) -> PipelineModel:
    """Fit the four-topic classification pipeline, including text preprocessing, on posts with a ``label``."""
    return fit_pipelines(training, [build_topic_classifier()], check=check_labels)[0]


def predict(pipeline: PipelineModel, posts: DataFrame) -> DataFrame:
    """Apply a fitted pipeline to posts, adding the predicted label as the integer column ``prediction``."""
    return pipeline.transform(posts).withColumn(
        "prediction", F.col("prediction").cast("int")
    )


def compute_loss_curves(training: DataFrame) -> DataFrame:
    """Compute each binary model's mean training loss per iteration, forward-filled after an early stop."""
    rows_per_label = check_labels(training)
    n_train = sum(rows_per_label.values())
    binary_models = (
        fit_pipelines(training, [build_topic_classifier()])[0].stages[-1].models
    )
    loss_rows = []
    for label, n_positive in rows_per_label.items():
        if n_positive < n_train:
            history = binary_models[label].summary.objectiveHistory
            losses = history + history[-1:] * (MAX_ITERATIONS + 1 - len(history))
            loss_rows += [
                (label, iteration, n_train, n_positive, loss)
                for iteration, loss in enumerate(losses)
            ]
    return schemas.create_small_dataframe(
        training.sparkSession, loss_rows, _LOSS_CURVE_SCHEMA
    )
