"""Batch and streaming text scoring with a fitted one-vs-rest model.

MLlib's ``OneVsRestModel`` cannot be built from a weights table or applied to a stream.
Here the weights (a fixed 2 MB) are serialized with the tasks, and scoring runs as a projection in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.feature import ElementwiseProduct, IDFModel, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic.learning.features import (
    MODEL_TEXT,
    N_BUCKETS,
    TOKEN_COUNTS,
    TOKENS,
    build_hashing_tf,
    build_tokenizer,
)
from pictopic.taxonomy import CATEGORIES, category_name

INTERCEPT_BUCKET = -1
WEIGHT_COLUMNS = tuple(f"w_{name}" for name in CATEGORIES)
MARGIN_COLUMNS = tuple(f"margin_{name}" for name in CATEGORIES)

# Finite substitute for the infinite intercept of a topic whose training rows were all positive or all negative.
_SATURATED_MARGIN = 1e12


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Linear topic classifier with an IDF per hash bucket, a weight per topic and bucket, and an intercept per topic.

    A model built from a pipeline also keeps the ``text_stage`` that assembled its training text.
    """

    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    used_buckets: np.ndarray
    text_stage: SQLTransformer | None = None

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> TopicModel:
        """Load a table of ``bucket_no``, ``idf`` and one weight per topic; missing buckets get zero weight."""
        valid_df = weights_df.filter(
            F.col("bucket_no").between(INTERCEPT_BUCKET, N_BUCKETS - 1)
        )
        arrow_table = (
            valid_df.select("bucket_no", "idf", *WEIGHT_COLUMNS)
            .limit(N_BUCKETS + 2)
            .toArrow()
        )
        buckets, *values = (column.to_numpy() for column in arrow_table.columns)
        if len(np.unique(buckets)) < len(buckets):
            raise ValueError(
                "A table of model weights may have only one row per bucket."
            )
        # The intercept bucket, -1, indexes the extra last column of the dense matrix.
        dense = np.zeros((len(values), N_BUCKETS + 1))
        dense[:, buckets] = values
        return cls(
            dense[0, :-1],
            dense[1:, :-1],
            dense[1:, -1],
            np.sort(buckets[buckets != INTERCEPT_BUCKET]),
        )

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> TopicModel:
        """Extract the model parameters from a fitted pipeline that ends in IDF and one-vs-rest stages."""
        first_stage, (*_, idf_model, classifier) = pipeline.stages[0], pipeline.stages
        if not (
            isinstance(idf_model, IDFModel) and isinstance(classifier, OneVsRestModel)
        ):
            raise ValueError(
                "A topic pipeline must end in an IDF and a one-against-the-rest model."
            )
        weights = np.zeros((len(CATEGORIES), N_BUCKETS))
        intercepts = np.full(len(CATEGORIES), -np.inf)
        for label, binary_model in enumerate(classifier.models):
            weights[label], intercepts[label] = (
                binary_model.coefficients.toArray(),
                binary_model.intercept,
            )
        finite_intercepts = intercepts.clip(-_SATURATED_MARGIN, _SATURATED_MARGIN)
        text_stage = (
            first_stage
            if isinstance(first_stage, SQLTransformer)
            and MODEL_TEXT in first_stage.getStatement()
            else None
        )
        return cls(
            idf_model.idf.toArray(),
            weights,
            finite_intercepts,
            np.flatnonzero(idf_model.docFreq),
            text_stage,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model in ``from_table`` format: the intercept row, then the buckets seen in training."""
        buckets = self.used_buckets
        columns = {
            "bucket_no": np.r_[INTERCEPT_BUCKET, buckets].astype(np.int64),
            "idf": np.r_[1.0, self.idf[buckets]],
        }
        for weight_col, intercept, weights in zip(
            WEIGHT_COLUMNS, self.intercepts, self.weights
        ):
            columns[weight_col] = np.r_[intercept, weights[buckets]]
        return spark.createDataFrame(pa.table(columns))

    def score_posts(self, posts: DataFrame) -> DataFrame:
        """Score posts using the training-time ``text_stage``, or the ``all_text`` column if there is none."""
        if self.text_stage is None:
            return self.score(posts, F.col("all_text"))
        return self.score(self.text_stage.transform(posts), F.col(MODEL_TEXT))

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add each topic's margin, and the highest-scoring topic as ``prediction`` and ``predicted_category``.

        Null text is treated as empty, and ties resolve to the lowest label.
        """
        scored = build_hashing_tf().transform(
            build_tokenizer().transform(
                df.withColumn(MODEL_TEXT, F.coalesce(text, F.lit("")))
            )
        )
        margin_exprs = {}
        for margin_col, intercept, weights in zip(
            MARGIN_COLUMNS, self.intercepts, self.weights
        ):
            scaler = ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf * weights), inputCol=TOKEN_COUNTS
            )
            scored = scaler.setOutputCol(margin_col).transform(scored.drop(margin_col))
            margin_exprs[margin_col] = F.aggregate(
                F.unwrap_udt(margin_col)["values"],
                F.lit(float(intercept)),
                lambda acc, x: acc + x,
            )
        margins = F.array(*MARGIN_COLUMNS)
        predicted_label = (F.array_position(margins, F.array_max(margins)) - 1).cast(
            "int"
        )
        return (
            scored.withColumns(margin_exprs)
            .withColumn("prediction", predicted_label)
            .withColumn("predicted_category", category_name(F.col("prediction")))
            .drop(MODEL_TEXT, TOKENS, TOKEN_COUNTS)
        )
